"""Strict date parsing. All timestamps are naive, so the session time zone never affects results."""

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

BUSINESS_ZONE = ZoneInfo("Asia/Baku")

# Spark's casts also accept partial dates, padding and the year 0, so validate the format first.
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}"


def parse_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null for any other format or an invalid date."""
    return F.when(text.rlike(_ISO_DATE_PATTERN + r"\z"), text.try_cast("date"))


def parse_date_prefix(text: Column | str) -> Column:
    """Parse the first ten characters of an untrimmed timestamp as a date; null if invalid."""
    return parse_iso_date(F.substring(text, 1, 10))


def iso_or_dotted_day(text: Column | str) -> Column:
    """Trim spaces and parse a ``yyyy-MM-dd`` or ``dd.MM.yyyy`` date; null if invalid."""
    return parse_iso_date(
        F.regexp_replace(F.trim(text), r"\A(\d{2})\.(\d{2})\.(\d{4})\z", "$3-$2-$1")
    )


def is_real_time(text: Column) -> Column:
    """Check for a valid ``yyyy-MM-ddTHH:mm:ss``, allowing a space for T and trailing spaces."""
    well_formed = text.rlike(_ISO_DATE_PATTERN + r"[T ]\d{2}:\d{2}:\d{2} *\z")
    return well_formed & text.try_cast("timestamp_ntz").isNotNull()


def month_start(column: str) -> Column:
    """Truncate a date or timestamp column to the first day of the month."""
    return F.trunc(F.col(column).cast("date"), "month")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, avoiding ``F.lit``'s system-to-session time zone shift."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def business_now() -> datetime:
    """Return the current time in the business time zone as a naive datetime."""
    return datetime.now(BUSINESS_ZONE).replace(tzinfo=None)


def load_time() -> Column:
    """Return the current time as a literal, constant across a load and its task retries."""
    return timestamp_ntz_literal(business_now())

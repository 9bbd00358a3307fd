"""Normalization of ids and codes, and string formatting for surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_LENGTH = 50


def clean_id(text: Column | str) -> Column:
    """Trim spaces, then truncate to the width of the warehouse's id columns."""
    return F.substring(F.trim(text), 1, ID_LENGTH)


def clean_code(text: Column | str) -> Column:
    """Trim spaces and upper-case a code such as a status, segment or currency."""
    return F.upper(F.trim(text))


def strip_whitespace(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace, unlike ``trim``, which only removes spaces."""
    return F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def plain_decimal(number: Column) -> Column:
    """Format a positive double without an exponent or trailing zeros: 5, 19.9, 0.0004."""
    text = number.cast("string")
    digits = F.regexp_replace(text, r"\.|0*E.*", "")
    decimal_pos = F.substring_index(text, "E", -1).try_cast("int") + 1
    return (
        F.when(
            (number == F.rint(number)) & (number < 1e16),
            number.cast("long").cast("string"),
        )
        # Spark only uses scientific notation outside this range.
        .when((number >= 1e-3) & (number < 1e7), text)
        .when(
            decimal_pos <= 0,
            F.concat(F.lit("0."), F.repeat(F.lit("0"), -decimal_pos), digits),
        )
        .when(decimal_pos >= F.length(digits), F.rpad(digits, decimal_pos, "0"))
        .otherwise(F.overlay(digits, F.lit("."), decimal_pos + 1, 0))
    )


def concat_key_parts(*parts: Column) -> Column:
    """Concatenate the parts with ``-``. Nulls become empty strings to preserve their position."""
    return F.concat_ws(
        "-", *[F.coalesce(part.cast("string"), F.lit("")) for part in parts]
    )


def surrogate_key(*parts: Column) -> Column:
    """Return the hex MD5 digest of the parts joined by ``concat_key_parts``."""
    return F.md5(concat_key_parts(*parts))

"""Exact decimal arithmetic for prices, exchange rates and report metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORTING_CURRENCY = "AZN"

PRICE_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(18,6)"
AMOUNT_TYPE = "decimal(38,2)"


def parse_price(text: Column | str) -> Column:
    """Parse a plain decimal, rounding half up to cents; null for other formats or on overflow."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"\A[+-]?\d+(\.\d+)?\z"), trimmed.try_cast(PRICE_TYPE))


def inverse_rate(rate: Column) -> Column:
    """Return ``1 / rate`` rounded half even to six places; 0 if rate <= 0, null on overflow."""
    return F.when(rate > 0, F.bround(1 / rate, 6)).otherwise(0).try_cast(RATE_TYPE)


def to_reporting_currency(price: Column, currency: Column, rate: Column) -> Column:
    """Convert to the reporting currency, rounding to cents; null without a rate or on overflow."""
    return F.when(currency == REPORTING_CURRENCY, price).otherwise(
        (price * rate).try_cast(PRICE_TYPE)
    )


def line_amount(price_col: str = "unit_price_azn") -> Column:
    """Multiply the quantity by the given unit price column."""
    return F.col("quantity") * F.col(price_col)


def sum_amounts(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(AMOUNT_TYPE)


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return F.coalesce(amount, F.lit(0)).cast(AMOUNT_TYPE)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide by a positive denominator, rounding once, half away from zero, to two places.

    High-precision decimal division already rounds to six places, and double rounding can be off
    by a cent. Subtracting the remainder first makes the division exact.
    """
    divisor = F.nullif(denominator.cast("decimal(22,2)") * 2, F.lit(0))
    doubled_cents = F.abs(numerator.cast(AMOUNT_TYPE)) * 200 + denominator
    magnitude = (doubled_cents - doubled_cents % divisor) / (divisor * 100)
    return F.when(numerator < 0, -magnitude).otherwise(magnitude).cast(AMOUNT_TYPE)


def percent(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, from 0.00 to 100.00."""
    return rounded_ratio(count * 100, total).cast("decimal(5,2)")

"""Exact integer division of columns, avoiding the cast to double that ``/`` performs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide two non-negative integers, rounding down."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide two non-negative integers, rounding up."""
    return floor_div(dividend + divisor - 1, divisor)

"""Gap filling and trailing window aggregation for daily time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.storage.scratch import materialize

DAYS_PER_RUN = 100


def fill_calendar(
    daily: DataFrame, date_col: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Fill each group's missing dates over the table's full range; added rows have null values."""
    daily = materialize(daily, "daily")
    # Distribute the range in chunks, since one mistyped year can make it millions of days long.
    starts = F.sequence(
        F.min(date_col), F.max(date_col), F.make_dt_interval(F.lit(DAYS_PER_RUN))
    )
    span = daily.agg(
        F.struct(starts.alias("starts"), F.max(date_col).alias("last")).alias("_span")
    )
    if groups:
        span = daily.select(*groups).distinct().withColumn("_span", span.scalar())
    end_date = F.col("_span.last").alias("_last")
    chunks = span.select(*groups, end_date, F.explode("_span.starts").alias("_start"))
    chunks = chunks.repartition(daily.sparkSession.sparkContext.defaultParallelism)
    dates = F.sequence(
        "_start", F.least(F.date_add("_start", DAYS_PER_RUN - 1), "_last")
    )
    return join_lookup(
        chunks.select(*groups, F.explode(dates).alias(date_col)),
        daily,
        [*groups, date_col],
    )


def aggregate_trailing_days(
    daily: DataFrame, date_col: str, lookback_days: int, *agg_exprs: Column
) -> DataFrame:
    """For each date in the range, aggregate that day and the preceding ``lookback_days`` days.

    ``agg_exprs`` can reference the ``age`` column, the lag in days, which is 0 for the date itself.
    Each row is replicated to the windows containing it, so no task has to hold the whole series.
    """
    age = F.col("age")
    return (
        fill_calendar(daily, date_col)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(lookback_days))))
        .groupBy(F.date_add(date_col, age).alias(date_col))
        .agg(F.bool_or(age == 0).alias("_in_range"), *agg_exprs)
        .filter("_in_range")
        .drop("_in_range")
    )

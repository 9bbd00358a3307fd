"""Approximate metrics from fixed-size sketches, for dashboards where exact counts are too slow."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.calendar import aggregate_trailing_days
from tillhouse.operators.merge import collect_distinct_days
from tillhouse.reports.revenue import order_amounts, order_month
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Table

# 2^13 HyperLogLog registers: at most 8 KB per sketch, for a standard error of about 1%.
SKETCH_BITS = 13

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50_azn": 0.5, "p90_azn": 0.9, "p99_azn": 0.99}

# A frequent value's count error is at most 3.5 / TRACKED_VALUES of the total row count.
TRACKED_VALUES = 10_000

# Each scan task builds a sketch. This many tasks merge them before the final single-task merge.
NUM_MERGE_TASKS = 1000


def store_daily_reach(summary_table: Table, lines: DataFrame) -> None:
    """Write mergeable sketches per day and ``category``, overwriting the days in ``lines``.

    Summaries are small, so the table is partitioned by ``order_month``.
    """
    daily = lines.groupBy(order_month(), "order_date", "category").agg(
        F.count("*").alias("line_count"),
        _distinct_sketch("order_id").alias("orders"),
        _distinct_sketch("customer_id").alias("customers"),
    )
    if summary_table.exists():
        daily = materialize(daily, "daily-reach")
        existing = summary_table.read(collect_distinct_days(daily, "order_month"))
        daily = daily.unionByName(existing.join(daily, "order_date", "left_anti"))
    summary_table.replace_partitions(daily)


def monthly_reach(summaries: DataFrame) -> DataFrame:
    """Return line counts and approximate distinct orders and customers per category and month.

    Rows with a null month are category totals across all months.
    """
    grouping_sets = [["category", "order_month"], ["category"]]
    return summaries.groupingSets(grouping_sets, "category", "order_month").agg(
        F.sum("line_count").alias("line_count"),
        _estimate_distinct_count(F.col("orders")).alias("approx_orders"),
        _estimate_distinct_count(F.col("customers")).alias("approx_customers"),
    )


def rolling_customers(lines: DataFrame) -> DataFrame:
    """Estimate distinct customers over trailing 7-day and 30-day windows for each calendar day."""
    daily = lines.groupBy("order_date").agg(
        _distinct_sketch("customer_id").alias("customers")
    )
    customers = F.col("customers")
    return aggregate_trailing_days(
        daily,
        "order_date",
        29,
        _estimate_distinct_count(F.when(F.col("age") < 7, customers)).alias(
            "approx_week_customers"
        ),
        _estimate_distinct_count(customers).alias("approx_month_customers"),
    )


def order_value_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of order value per month, over priced orders."""
    monthly_stats = (
        order_amounts(fact)
        .filter(F.isnotnull("amount"))
        .groupBy("order_month")
        .agg(
            F.count("*").alias("order_count"),
            F.percentile_approx(
                "amount", [*QUANTILES.values()], QUANTILE_ACCURACY
            ).alias("found"),
            F.min("amount").alias("least"),
            F.max("amount").alias("greatest"),
        )
    )
    # Clamp to the true range: the sketch stores doubles, so very large amounts can round outside it.
    estimates = [
        F.least(F.greatest(F.col("found")[index], "least"), "greatest").alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return monthly_stats.select("order_month", "order_count", *estimates)


def hot_keys(df: DataFrame, columns: list[str], min_share: float = 0.005) -> DataFrame:
    """Find the trimmed values in each column that occur in at least ``min_share`` of all rows.

    Only sketches are shuffled. The threshold is lowered by the sketch's maximum error, so there
    are no false negatives.
    """
    error = 3.5 / TRACKED_VALUES
    sketch_size = F.lit(TRACKED_VALUES)
    if min_share <= 3 * error:
        raise ValueError(
            f"shares up to {3 * error:.2%} are too small for the sketch to tell"
        )
    max_candidates = F.lit(int(1 / (min_share - 2 * error)) + 1)

    def apply_to_columns(function_name: str, size: Column) -> list[Column]:
        return [
            F.call_function(function_name, name, size).alias(name) for name in columns
        ]

    return (
        df.select([F.trim(name).alias(name) for name in columns])
        .groupBy(F.spark_partition_id() % NUM_MERGE_TASKS)
        .agg(
            F.count("*").alias("_rows"),
            *apply_to_columns("approx_top_k_accumulate", sketch_size),
        )
        # Without a grouping key, a task with no input would emit an empty sketch and fail the job.
        .groupBy(F.lit(True))
        .agg(
            F.sum("_rows").alias("_rows"),
            *apply_to_columns("approx_top_k_combine", sketch_size),
        )
        .select("_rows", *apply_to_columns("approx_top_k_estimate", max_candidates))
        .unpivot("_rows", columns, "column_name", "leaders")
        .select(
            "column_name",
            "_rows",
            F.inline("leaders").alias("key_value", "approx_rows"),
        )
        .filter(F.isnotnull("key_value"))
        .filter(F.col("approx_rows") >= F.col("_rows") * (min_share - error))
        .drop("_rows")
    )


def _distinct_sketch(column: str) -> Column:
    # Hash the value first because the sketch skips empty strings, which are valid ids.
    return F.hll_sketch_agg(F.xxhash64(column), SKETCH_BITS)


def _estimate_distinct_count(sketches: Column) -> Column:
    return F.zeroifnull(F.hll_sketch_estimate(F.hll_union_agg(sketches)))

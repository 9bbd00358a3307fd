"""Write-audit-publish: readers only see daily fact partitions that pass the quality checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize
from tillhouse.warehouse.quality import ACCEPTED_STATUSES

MAX_FAILING_PERCENT = 10


def evaluate_daily_quality(
    fact: DataFrame, dim_customer: DataFrame, max_failing_percent: int
) -> DataFrame:
    """Return the line count, failing line count and ``published`` flag for each day.

    A line fails if its customer or status is unknown.
    """
    known_customers = dim_customer.select(
        "customer_id", F.lit(True).alias("known")
    ).distinct()
    is_failing = F.isnull("known") | ~F.col("order_status").isin(*ACCEPTED_STATUSES)
    within_threshold = (
        F.col("failing_count") * 100 <= F.col("line_count") * max_failing_percent
    )
    return (
        join_lookup(fact, known_customers, ["customer_id"])
        .groupBy("order_date")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_failing).alias("failing_count"),
        )
        .withColumn("published", within_threshold)
    )


def publish_passing_days(
    lake: Lake,
    fact: DataFrame,
    dim_customer: DataFrame,
    max_failing_percent: int = MAX_FAILING_PERCENT,
) -> DataFrame:
    """Route each daily partition of ``fact`` to either the published or the held table.

    The audited files are published directly, without a copy. A partition previously in the other
    table is removed from it. Returns the result of ``evaluate_daily_quality``.
    """
    published = lake.published_fact
    held = lake.held_fact
    staged = published.stage(fact)
    results = materialize(
        evaluate_daily_quality(staged.read(), dim_customer, max_failing_percent), "days"
    )
    passed = dict(results.select("order_date", "published").collect())
    passing_days = [day for day in passed if passed[day]]
    failing_days = [day for day in passed if not passed[day]]
    held.replace_partitions(
        staged.only(failing_days).read(), clear=passing_days, rebalance=False
    )
    published.publish(staged.only(passing_days), clear=failing_days)
    return results

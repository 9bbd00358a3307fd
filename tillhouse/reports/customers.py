"""Customer reports: top spenders, cohort retention, RFM scores and segment transitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import (
    AMOUNT_TYPE,
    line_amount,
    zero_if_null,
    percent,
    sum_amounts,
)
from tillhouse.operators.running import sum_preceding, with_running_aggregates
from tillhouse.reports.revenue import order_month
from tillhouse.storage.scratch import materialize

SCORE_LEVELS = 5


def top_spenders(fact: DataFrame, customers: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top customers by spend. Null totals (no priced lines) rank first."""
    sort_order = (F.desc_nulls_first("total_spent_azn"), F.asc("customer_id"))
    totals = fact.groupBy("customer_id").agg(
        sum_amounts(line_amount()).alias("total_spent_azn"),
        F.count_distinct("order_id").alias("orders_count"),
    )
    return (
        totals.orderBy(*sort_order)
        .limit(top_n)
        .join(customers, "customer_id", "left")
        .select(
            "customer_id",
            "customer_name",
            "country_code",
            "total_spent_azn",
            "orders_count",
        )
        .orderBy(*sort_order)
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first order month."""
    first_month = F.min("order_month").over(Window.partitionBy("customer_id"))
    months_since = F.months_between("order_month", "cohort_month").cast("int")
    # Every customer is active in their first month, so the maximum count equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        fact.groupBy("customer_id", order_month())
        .agg(F.sum(line_amount()).alias("amount"))
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"), F.sum("amount").alias("amount"))
        .withColumn("cohort_size", cohort_size)
        .withColumn(
            "retention_pct", percent(F.col("active_customers"), F.col("cohort_size"))
        )
        .withColumn("revenue_azn", zero_if_null("amount"))
        .drop("amount")
    )


def customer_activity(fact: DataFrame) -> DataFrame:
    """Return recency in days, order count and spend per customer, as of the last day in ``fact``."""
    activity = materialize(
        fact.groupBy("customer_id").agg(
            F.max("order_date").alias("last_order"),
            F.count_distinct("order_id").alias("order_count"),
            zero_if_null(F.sum(line_amount())).alias("spend_azn"),
        ),
        "customer-activity",
    )
    as_of_date = F.lit(activity.agg(F.max("last_order")).first()[0])
    recency = F.datediff(as_of_date, "last_order").alias("recency_days")
    return activity.select("customer_id", recency, "order_count", "spend_azn")


def rfm_scores(activity: DataFrame) -> DataFrame:
    """Score recency, frequency and spend from 1 to 5 by the share of customers ranked lower.

    Scores are monotonic in their metric, so only the lower threshold of each score is needed.
    Customers are then scored against these thresholds without a sort or a join.
    """
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "spend_score": F.col("spend_azn"),
    }
    value_counts = (
        activity.select(
            [metric.cast(AMOUNT_TYPE).alias(name) for name, metric in metrics.items()]
        )
        .unpivot([], list(metrics), "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    ranked = with_running_aggregates(
        value_counts, ["measure"], ["merit"], worse=sum_preceding(F.col("count"))
    )
    score = F.expr(f"1 + {SCORE_LEVELS} * worse div {max(activity.count(), 1)}")
    thresholds = ranked.groupBy("measure", score).agg(F.min("merit")).collect()

    scores = dict.fromkeys(metrics, F.lit(1))
    for name, level, threshold in sorted(thresholds):
        scores[name] = F.when(metrics[name] >= threshold, level).otherwise(scores[name])
    return activity.withColumns(scores)


def segment_transitions(history: DataFrame) -> DataFrame:
    """Count monthly segment transitions in the customer history, treating null as a segment."""
    version_window = Window.partitionBy("customer_id").orderBy("valid_from")
    from_segment = F.col("previous.customer_segment")
    to_segment = F.col("customer_segment")
    return (
        history.withColumn(
            "previous", F.lag(F.struct("customer_segment")).over(version_window)
        )
        .filter(F.isnotnull("previous") & ~to_segment.eqNullSafe(from_segment))
        .groupBy(
            month_start("valid_from").alias("change_month"),
            from_segment.alias("from_segment"),
            to_segment.alias("to_segment"),
        )
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
    )

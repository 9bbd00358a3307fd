"""Order status funnel and transition reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import percent
from tillhouse.functions.text import clean_code
from tillhouse.operators.running import with_previous_row
from tillhouse.operators.skew import (
    MAX_ROWS_PER_GROUP,
    GroupTransform,
    apply_by_group_size,
)
from tillhouse.sources.topic import MESSAGE_SORT_COLUMNS, parse_messages
from tillhouse.storage.scratch import materialize


def orders_per_status(lines_df: DataFrame) -> DataFrame:
    """Count distinct orders per status, with a grand total row flagged ``is_total``."""
    return lines_df.rollup("order_status").agg(
        (F.grouping("order_status") == 1).alias("is_total"),
        F.count_distinct("order_id").alias("unique_orders"),
    )


def build_status_funnel(counts_df: DataFrame) -> DataFrame:
    """Add the grand total and percentage of total to each status from ``orders_per_status``."""
    # The unpartitioned window holds only one row per status, and the total is the largest count.
    return (
        counts_df.withColumn(
            "grand_total", F.max("unique_orders").over(Window.partitionBy())
        )
        .filter(~F.col("is_total"))
        .select("order_status", "unique_orders", "grand_total")
        .withColumn("rate_pct", percent(F.col("unique_orders"), F.col("grand_total")))
    )


def status_funnel(lines_df: DataFrame) -> DataFrame:
    """Count orders per status, largest first. An order counts toward every status it has had."""
    return build_status_funnel(orders_per_status(lines_df)).orderBy(
        F.desc("unique_orders"), "order_status"
    )


def status_transitions(
    messages_df: DataFrame, max_per_task: int = MAX_ROWS_PER_GROUP
) -> DataFrame:
    """Return the count and the mean and max duration in seconds of each status transition.

    A status lasts from its first message to the first message of the next, by producer time. Skewed
    keys with more than ``max_per_task`` messages are split across multiple tasks.
    """
    statuses_df = (
        parse_messages(messages_df.filter(F.isnotnull("message_key")))
        .select(
            "message_key",
            *MESSAGE_SORT_COLUMNS,
            clean_code("order.status").alias("status")
        )
        .filter(F.isnotnull("status"))
    )
    transitions_df = apply_by_group_size(
        materialize(statuses_df, "statuses"),
        ["message_key"],
        lambda rows: _detect_transitions(rows, _with_previous_by_window),
        lambda rows: _detect_transitions(rows.distinct(), _with_previous_by_slices),
        max_per_task,
    )
    duration_micros = F.timestamp_diff(
        "MICROSECOND", "previous.produced_at", "produced_at"
    )
    group_columns = (
        F.col("previous.status").alias("from_status"),
        F.col("status").alias("to_status"),
    )
    return transitions_df.groupBy(*group_columns).agg(
        F.count("*").alias("transition_count"),
        (F.sum(duration_micros.cast("decimal(20,0)")) / (F.count("*") * 1e6)).alias(
            "mean_seconds"
        ),
        (F.max(duration_micros) / 1e6).alias("max_seconds"),
    )


def _detect_transitions(
    statuses_df: DataFrame, add_previous: GroupTransform
) -> DataFrame:
    """Return status changes, with the first message of the preceding status as ``previous``."""
    is_status_change = ~F.col("status").eqNullSafe(F.col("previous.status"))
    changes_df = add_previous(statuses_df).filter(is_status_change).drop("previous")
    return add_previous(changes_df).filter(F.isnotnull("previous"))


def _with_previous_by_window(rows: DataFrame) -> DataFrame:
    window = Window.partitionBy("message_key").orderBy(*MESSAGE_SORT_COLUMNS)
    return rows.withColumn(
        "previous", F.lag(F.struct(*MESSAGE_SORT_COLUMNS, "status")).over(window)
    )


def _with_previous_by_slices(rows: DataFrame) -> DataFrame:
    return with_previous_row(rows, ["message_key"], MESSAGE_SORT_COLUMNS, ["status"])

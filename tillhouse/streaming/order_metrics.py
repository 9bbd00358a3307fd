"""Dashboard metrics updated incrementally from the order topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_in_parallel
from tillhouse.functions.money import line_amount, sum_amounts
from tillhouse.functions.text import surrogate_key
from tillhouse.operators.dedup import deduplicate_by_key
from tillhouse.operators.keyed_log import KeyedLog
from tillhouse.operators.merge import merge_small_batch
from tillhouse.reports.statuses import build_status_funnel, orders_per_status
from tillhouse.sources.topic import explode_message_lines
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import cached, materialize
from tillhouse.streaming.runner import StreamJob
from tillhouse.warehouse.fact import build_fact_lines
from tillhouse.warehouse.orders import (
    KEY,
    clean_lines,
    content_key,
    has_ambiguous_key,
    precedence,
)

_RANK = "precedence"


class HourlyRevenue(StreamJob):
    """Aggregates paid revenue by hour and currency, recomputing only the hours a batch affects."""

    def __init__(self, lake: Lake, rates: DataFrame):
        self.paid = lake.table("state", "paid_lines", "order_date")
        self.hours = lake.table("gold", "hourly_revenue", "order_date")
        self.rates = materialize(rates, "rates")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self._paid_lines(batch)) as lines:
            hours = [
                row.hour_start
                for row in lines.select("hour_start").distinct().collect()
            ]
            days = sorted({hour.date() for hour in hours})
            merge_small_batch(self.paid, lines, KEY, F.col(_RANK), days)
        hour_literals = ", ".join(f"TIMESTAMP_NTZ '{hour}'" for hour in hours)
        is_affected_hour = F.expr(f"hour_start IN ({hour_literals or 'NULL'})")
        hourly_totals = (
            self.paid.read(days)
            .filter(is_affected_hour)
            .groupBy("order_date", "hour_start", "currency_code")
            .agg(
                F.count("*").alias("line_count"),
                F.sum("quantity").alias("units"),
                sum_amounts(line_amount()).alias("revenue_azn"),
            )
        )
        if self.hours.folders(days):
            hourly_totals = hourly_totals.unionByName(
                self.hours.read(days).filter(~is_affected_hour)
            )
        self.hours.replace_partitions(hourly_totals)

    def result(self) -> DataFrame:
        return self.hours.read().drop("order_date")

    def _paid_lines(self, messages: DataFrame) -> DataFrame:
        paid_lines = clean_lines(explode_message_lines(messages)).filter(
            F.col("order_status") == "PAID"
        )
        day_start = F.col("order_date").cast("timestamp_ntz")
        return build_fact_lines(paid_lines, self.rates).select(
            KEY,
            precedence().alias(_RANK),
            "order_date",
            (day_start + F.make_dt_interval(hours=F.hour("order_ts"))).alias(
                "hour_start"
            ),
            "currency_code",
            "quantity",
            "unit_price_azn",
        )


class StatusFunnel(StreamJob):
    """Maintains exact status funnel counts by applying deltas for the orders in each batch.

    The counts are committed with the batch id before the lines they were derived from. A retried
    batch therefore either finds both unchanged or detects that it has already been counted.
    """

    def __init__(self, lake: Lake):
        self.seen = KeyedLog(lake.table("state", "funnel_lines"), "order_id")
        self.counts = lake.table("state", "funnel_counts")
        self.funnel = lake.table("gold", "live_status_funnel")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with (
            cached(_deduplicate_status_lines(batch)) as lines,
            cached(self._seen_before(lines)) as existing_lines,
        ):
            merged_lines = deduplicate_by_key(
                lines.unionByName(existing_lines), [KEY], [F.desc(_RANK)]
            )
            if self.counts.notes.get("batch_id") != batch_id:
                self._count(existing_lines, merged_lines, notes={"batch_id": batch_id})
            run_in_parallel(
                batch.sparkSession,
                lambda: self.seen.put(merged_lines),
                lambda: self.funnel.replace(build_status_funnel(self.counts.read())),
            )

    def result(self) -> DataFrame:
        return self.funnel.read()

    def _seen_before(self, lines: DataFrame) -> DataFrame:
        return self.seen.rows_for(lines) if self.seen.table.exists() else lines.limit(0)

    def _count(
        self, existing_lines: DataFrame, merged_lines: DataFrame, notes: dict
    ) -> None:
        """Subtract the previous counts of the batch's orders and add their updated counts."""
        order_count = F.col("unique_orders")
        retractions = orders_per_status(existing_lines).withColumn(
            "unique_orders", -order_count
        )
        partial_counts = orders_per_status(merged_lines).union(retractions)
        if self.counts.exists():
            partial_counts = partial_counts.union(self.counts.read())
        counts = partial_counts.groupBy("order_status", "is_total").agg(
            F.sum(order_count).alias("unique_orders")
        )
        self.counts.replace(counts.filter(order_count > 0), notes)


def _deduplicate_status_lines(messages: DataFrame) -> DataFrame:
    """Deduplicate lines by order, status and date.

    Only lines that another line could supersede keep their own key.
    """
    group_columns = ("order_id", "order_status", "order_date")
    group_key = surrogate_key(*map(F.col, group_columns))
    return (
        clean_lines(
            explode_message_lines(messages),
            F.when(has_ambiguous_key(), content_key()).alias("own_key"),
        )
        .groupBy("own_key", *group_columns)
        .agg(
            F.max(F.when(F.isnotnull("own_key"), precedence()).otherwise(0)).alias(
                _RANK
            )
        )
        .select(F.coalesce("own_key", group_key).alias(KEY), _RANK, *group_columns)
    )

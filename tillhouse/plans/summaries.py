"""An incrementally refreshed monthly revenue summary that restates months for late-arriving data."""

from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import line_amount, zero_if_null
from tillhouse.operators.dedup import deduplicate_by_key
from tillhouse.operators.merge import append_unseen
from tillhouse.storage.lake import Lake
from tillhouse.warehouse import orders
from tillhouse.warehouse.fact import build_fact_lines

_DAY_COLUMNS = ("order_month", "order_date")


class RevenueSummary:
    """A summary table with one row per order month, refreshed from a table of line arrivals.

    Both tables are partitioned by order month, so a refresh only reads and rewrites the months
    that received new lines.
    """

    def __init__(self, lake: Lake):
        self.table = lake.table("gold", "monthly_revenue_summary", "order_month")
        self.arrivals = lake.table(
            "state", "line_arrivals", *_DAY_COLUMNS, "arrival_month"
        )

    def add_loads(self, order_loads: DataFrame, rates: DataFrame) -> None:
        """Append new lines, using the month of each line's first load as its arrival month.

        The loads are scanned once and staged. Days that cannot duplicate an existing line are
        published directly; the rest are deduplicated against existing keys for the loaded days.
        The operation is idempotent, so it is safe to retry after a partial failure.
        """
        earliest_load_first = [F.asc("loaded_at"), orders.precedence().desc()]
        observation = Observation()
        cleaned = (
            orders.clean_lines_with_load_time(
                order_loads, orders.has_embedded_timestamp().alias("ambiguous")
            )
            .withColumn("order_month", month_start("order_date"))
            .observe(
                observation,
                _distinct_days_where(F.lit(True)).alias("days"),
                _distinct_days_where(F.col("ambiguous")).alias("ambiguous_days"),
            )
        )
        lines = deduplicate_by_key(cleaned, [orders.KEY], earliest_load_first)
        arrivals = build_fact_lines(lines, rates, "loaded_at", "order_month").select(
            orders.KEY,
            "order_id",
            line_amount().alias("amount"),
            *_DAY_COLUMNS,
            month_start("loaded_at").alias("arrival_month"),
        )
        staged = self.arrivals.stage(arrivals)
        if not staged.partitions:
            # Spark may drop the observation from a plan that has no rows.
            self.arrivals.publish(staged)
            return
        days = set(map(tuple, observation.get["days"]))
        existing_days = days & {
            partition[: len(_DAY_COLUMNS)] for partition in self.arrivals.partitions()
        }
        days_to_dedup = existing_days | set(
            map(tuple, observation.get["ambiguous_days"])
        )
        self.arrivals.publish(staged.only(days - days_to_dedup))
        append_unseen(
            self.arrivals,
            staged.only(days_to_dedup).read(),
            [orders.KEY],
            list(existing_days),
        )

    def refresh(self, month: date) -> DataFrame:
        """Recompute and return the rows for order months that received new lines in ``month``.

        The write is skipped if ``month`` is earlier than the last refreshed month.
        """
        affected_months = self._months_gaining_in(month)
        if str(month) >= self.table.notes.get("refreshed", ""):
            added_amount = F.when(F.col("arrival_month") == month, F.col("amount"))
            totals = (
                self.arrivals.read(affected_months)
                .filter(F.col("arrival_month") <= month)
                .groupBy(F.lit(month).alias("refresh_month"), "order_month")
                .agg(
                    zero_if_null(F.sum("amount")).alias("total_revenue_azn"),
                    F.count_distinct("order_id").alias("total_orders"),
                    zero_if_null(F.sum(added_amount)).alias("added_revenue_azn"),
                )
            )
            self.table.replace_partitions(
                totals, notes={"refreshed": str(month)}, rebalance=False
            )
        return self.table.read(affected_months)

    def _months_gaining_in(self, month: date) -> set[str]:
        partitions = self.arrivals.partitions()
        return {
            order_month
            for order_month, _, arrival_month in partitions
            if arrival_month == str(month)
        }


def _distinct_days_where(condition: Column) -> Column:
    """Collect the distinct ``_DAY_COLUMNS`` values of matching rows as partition value strings."""
    return F.collect_set(F.when(condition, F.array(*_DAY_COLUMNS))).cast(
        "array<array<string>>"
    )

"""Streaming jobs that ingest the order topic into bronze, silver and fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_in_parallel
from tillhouse.functions.dates import parse_date_prefix, load_time
from tillhouse.operators.dedup import deduplicate_by_key
from tillhouse.operators.joins import is_broadcastable, semi_join_on_keys
from tillhouse.operators.merge import (
    append_unseen,
    collect_distinct_days,
    merge_small_batch,
)
from tillhouse.sources import topic
from tillhouse.sources.json_shapes import ITEM_SCHEMA, ORDER_FIELDS, explode_order_lines
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import cached, materialize
from tillhouse.storage.table import Table
from tillhouse.streaming.runner import StreamJob
from tillhouse.warehouse.bronze import with_audit_columns
from tillhouse.warehouse.fact import build_fact_with_load_time
from tillhouse.warehouse.labels import with_current_labels
from tillhouse.warehouse.orders import KEY, clean_lines, precedence, get_rejected_lines
from tillhouse.warehouse.star import StarSchema

SOURCE_NAME = "order-topic"


class BronzeOrders(StreamJob):
    """Appends each message's lines exactly once and sends malformed messages to a dead-letter table.

    A redelivered message keeps its original producer timestamp, so only that date's partition is
    checked for duplicates.
    """

    def __init__(self, lake: Lake):
        self.lines = lake.table("bronze", "bronze_order_messages", "produced_on")
        self.dead_letters = lake.table("quarantine", "dead_letters", "produced_on")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        produced_on = F.col("produced_at").cast("date").alias("produced_on")
        days = collect_distinct_days(batch, produced_on)

        def append_new_rows(table: Table, df: DataFrame) -> None:
            with_audit = with_audit_columns(
                df.select("*", produced_on), F.lit(SOURCE_NAME)
            )
            append_unseen(table, with_audit, topic.MESSAGE_ID_COLUMNS, days)

        deduplicated = deduplicate_by_key(
            batch, topic.MESSAGE_ID_COLUMNS[::-1], [F.asc("produced_at")]
        )
        malformed_payload = F.when(topic.is_unreadable(), F.col("message_value"))
        with cached(
            topic.parse_messages(deduplicated).withColumn(
                "message_value", malformed_payload
            )
        ) as parsed:
            malformed = parsed.filter(F.isnotnull("message_value")).drop("order")
            run_in_parallel(
                batch.sparkSession,
                lambda: append_new_rows(
                    self.lines, explode_order_lines(parsed, *topic.MESSAGE_SORT_COLUMNS)
                ),
                lambda: append_new_rows(self.dead_letters, malformed),
            )

    def result(self) -> DataFrame:
        columns = (
            *topic.MESSAGE_ID_COLUMNS,
            "item_pos",
            "produced_at",
            *ORDER_FIELDS,
            *ITEM_SCHEMA.names,
        )
        return self.lines.read().select(*columns)


class SilverOrders(StreamJob):
    """Upserts the topic's order lines into silver orders, using the same rules as the daily run.

    Rejected lines are quarantined with their message id and deduplicated across redeliveries.
    """

    def __init__(self, lake: Lake):
        self.silver = lake.silver_orders
        self.quarantine = lake.table(
            "quarantine", "rejected_message_lines", "produced_on"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(topic.explode_message_lines(batch)) as lines:
            days = collect_distinct_days(lines, parse_date_prefix("order_ts"))
            valid_lines = clean_lines(lines, load_time().alias("_ingested_silver"))
            run_in_parallel(
                batch.sparkSession,
                lambda: merge_small_batch(
                    self.silver, valid_lines, KEY, precedence(), days
                ),
                lambda: self._set_aside(get_rejected_lines(lines)),
            )

    def result(self) -> DataFrame:
        return self.silver.read().drop("_ingested_silver")

    def _set_aside(self, rejected_lines: DataFrame) -> None:
        with_date = rejected_lines.withColumn(
            "produced_on", F.col("produced_at").cast("date")
        )
        with_audit = with_audit_columns(with_date.distinct(), F.lit(SOURCE_NAME))
        append_unseen(
            self.quarantine,
            with_audit,
            topic.MESSAGE_ID_COLUMNS,
            collect_distinct_days(with_date, "produced_on"),
        )


class StreamingFact(StreamJob):
    """Maintains an order-line fact, enriched with the rates and labels in ``star`` at startup."""

    def __init__(self, lake: Lake, star: StarSchema):
        self.fact = lake.table("gold", "live_order_items", "order_date")
        self.rates, self.customers, self.products = run_in_parallel(
            lake.spark,
            lambda: materialize(star.rates, "rates"),
            lambda: materialize(
                star.customers.select("customer_id", "country_code"), "customers"
            ),
            lambda: materialize(
                star.products.select("product_id", "category"), "products"
            ),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            build_fact_with_load_time(
                clean_lines(topic.explode_message_lines(batch)), self.rates
            )
        ) as lines:
            days = collect_distinct_days(lines, "order_date")
            customers = _prune_dimension(lines, self.customers, "customer_id")
            products = _prune_dimension(lines, self.products, "product_id")
            enriched = with_current_labels(lines, customers, products)
            merge_small_batch(self.fact, enriched, KEY, precedence(), days)

    def result(self) -> DataFrame:
        return self.fact.read().drop("_ingested_gold")


def _prune_dimension(
    lines: DataFrame, dimension: DataFrame, join_key: str
) -> DataFrame:
    """Filter a large dimension to the batch's join keys to avoid shuffling it on every batch."""
    return (
        dimension
        if is_broadcastable(dimension)
        else semi_join_on_keys(dimension, lines, [join_key])
    )

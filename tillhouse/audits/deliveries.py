"""Source data audits: schema drift, column profiling and topic delivery."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.operators.running import max_preceding, with_running_aggregates
from tillhouse.sources import topic
from tillhouse.sources.csv_pieces import header_names
from tillhouse.sources.order_feed import is_due
from tillhouse.sources.page_chains import PageChains, parse_pages
from tillhouse.storage.scratch import materialize


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile nulls, blanks, padding and cardinality of non-audit string columns in one scan."""
    value, row_count = F.col("value"), F.col("rows")
    trimmed = F.trim(value)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, row_count).otherwise(0))

    group_keys = ("table_name", "column_name")
    return (
        reduce(
            DataFrame.union,
            [_unpivot_text_columns(name, df) for name, df in tables.items()],
        )
        .groupBy(*group_keys, "value")
        .agg(F.sum(row_count).alias("rows"))
        .groupBy(*group_keys)
        .agg(
            F.sum(row_count).alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(trimmed == "").alias("blank_count"),
            count_rows_where(trimmed != value).alias("padded_count"),
            F.count(value).alias("distinct_count"),
            F.count_distinct(F.upper(trimmed)).alias("clean_distinct_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def count_field_presence(csv_files: DataFrame, order_pages: DataFrame) -> DataFrame:
    """Count the CSV headers, orders or items that contain each field, per file."""
    group_keys = ["file_name", "field_level"]
    headers = csv_files.select(
        "file_name",
        F.lit("header").alias("field_level"),
        header_names("body").alias("fields"),
    )
    valid_pages = parse_pages(order_pages).filter(F.isnotnull("page"))
    objects = valid_pages.select("file_name", _explode_json_objects())
    # There are few distinct schemas, so aggregate by schema before exploding the fields.
    schema_counts = materialize(
        headers.union(objects).groupBy(*group_keys, "fields").count(), "layouts"
    )
    field_counts = (
        schema_counts.withColumn("field_name", F.explode(F.array_distinct("fields")))
        .groupBy(*group_keys, "field_name")
        .agg(F.sum("count").alias("present_count"))
    )
    return join_lookup(
        field_counts,
        schema_counts.groupBy(group_keys).agg(F.sum("count").alias("object_count")),
        group_keys,
    )


def find_unloaded_orders(order_pages: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return orders on parseable pages that a load of ``days`` skips, with the first ``reason``."""

    def classify_order(order: Column) -> Column:
        is_outside_days = ~is_due(order["order_ts"], days).eqNullSafe(True)
        reason = F.when(is_outside_days, "outside_days").when(
            order["items"].isNull(), "no_items"
        )
        return F.struct(
            order["order_id"], order["order_ts"], reason.alias("order_reason")
        )

    chains = PageChains(
        order_pages, F.transform("data", classify_order).alias("orders")
    )
    return (
        chains.pages.join(chains.skipped_pages(), "page_id", "left")
        .select(
            "page_id", "page_reason", F.posexplode("orders").alias("index", "order")
        )
        .select(
            "page_id",
            (F.col("index") + 1).alias("order_pos"),
            "order.order_id",
            "order.order_ts",
            F.coalesce("page_reason", "order.order_reason").alias("reason"),
        )
        .filter(F.isnotnull("reason"))
    )


def audit_topic_delivery(messages: DataFrame, late_minutes: int = 10) -> DataFrame:
    """Count redeliveries, tombstones, missing offsets, malformed and late messages per partition.

    A message is late if one with a lower offset was produced more than ``late_minutes`` after it.
    """
    unique_messages = (
        topic.parse_messages(messages)
        .groupBy(*topic.MESSAGE_ID_COLUMNS)
        .agg(
            F.count("*").alias("deliveries"),
            F.max("produced_at").alias("produced_at"),
            F.bool_or(topic.is_tombstone()).alias("deletion"),
            F.bool_or(topic.is_unreadable()).alias("unreadable"),
        )
    )
    produced_at = F.col("produced_at")
    is_late = produced_at + F.make_dt_interval(mins=F.lit(late_minutes)) < F.col(
        "clock"
    )
    missing_offsets = F.max("topic_offset") - F.min("topic_offset") - (F.count("*") - 1)
    return (
        with_running_aggregates(
            unique_messages,
            ["topic_partition"],
            ["topic_offset"],
            clock=max_preceding(produced_at),
        )
        .groupBy("topic_partition")
        .agg(
            F.sum("deliveries").alias("delivery_count"),
            F.count("*").alias("message_count"),
            F.count_if("deletion").alias("deletion_count"),
            F.count_if("unreadable").alias("unreadable_count"),
            missing_offsets.alias("missing_offsets"),
            F.count_if(is_late).alias("late_count"),
        )
    )


def _unpivot_text_columns(table_name: str, df: DataFrame) -> DataFrame:
    columns = [
        column for column, dtype in df.dtypes if dtype == "string" and column[0] != "_"
    ]
    # Add a zero-weight placeholder row so an empty table's columns still appear in the profile.
    placeholder = df.sparkSession.range(1).select(F.lit(0).alias("rows"))
    return (
        df.select(*columns, F.lit(1).alias("rows"))
        .unionByName(placeholder, allowMissingColumns=True)
        .withColumn("table_name", F.lit(table_name))
        .unpivot(["table_name", "rows"], columns, "column_name", "value")
    )


def _explode_json_objects() -> Column:
    """Explode a page body into one (``field_level``, ``fields``) row per order and item."""
    orders = F.from_json("body", "data array<map<string,string>>")["data"]
    item_lists = F.from_json(
        "body", "data array<struct<items array<map<string,string>>>>"
    )["data"]

    def extract_field_names(objects: Column, level: str) -> Column:
        level_col = F.lit(level).alias("field_level")
        return F.transform(
            objects, lambda x: F.struct(level_col, F.map_keys(x).alias("fields"))
        )

    items = F.flatten(F.array_compact(item_lists["items"]))
    return F.inline(
        F.concat(
            extract_field_names(orders, "order"), extract_field_names(items, "item")
        )
    )

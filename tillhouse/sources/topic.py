"""Parse the order topic. Each message holds a full order as JSON, or null for a tombstone."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import BUSINESS_ZONE, timestamp_ntz_literal
from tillhouse.sources.json_shapes import (
    ORDER_SCHEMA,
    explode_order_lines,
    with_parsed_json,
)

MESSAGE_ID_COLUMNS = ("topic_partition", "topic_offset")
MESSAGE_SORT_COLUMNS = ("produced_at", *MESSAGE_ID_COLUMNS)


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Convert batch or streaming Kafka source records to the ``order_messages`` schema."""
    epoch = timestamp_ntz_literal(datetime(1970, 1, 1))
    utc_time = F.timestamp_add("MICROSECOND", F.unix_micros("timestamp"), epoch)
    return kafka_df.select(
        F.col("offset").alias("topic_offset"),
        F.col("partition").cast("long").alias("topic_partition"),
        F.convert_timezone(F.lit("UTC"), F.lit(BUSINESS_ZONE.key), utc_time).alias(
            "produced_at"
        ),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("message_value"),
    )


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Add the struct ``order``, which is null for tombstones and malformed messages."""
    return with_parsed_json(messages_df, "message_value", ORDER_SCHEMA, "order")


def is_tombstone() -> Column:
    """Return whether a message is a tombstone, marking its order as deleted."""
    return F.isnull("message_value")


def is_unreadable() -> Column:
    """Return whether a parsed message has a non-null value that isn't a valid order."""
    return F.isnull("order") & ~is_tombstone()


def explode_message_lines(messages_df: DataFrame) -> DataFrame:
    """Explode valid messages into one row per item, without deduplicating or cleaning values."""
    return explode_order_lines(
        parse_messages(messages_df), *MESSAGE_ID_COLUMNS, "produced_at"
    )

"""The raw input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

_AUDIT = "_batch_id string, _ingested_at timestamp_ntz, _source_name string"

SCHEMAS = {
    "order_loads": f"""{_AUDIT}, order_id string, customer_id string, order_ts string,
        status string, currency string, product_id string, quantity bigint, unit_price double""",
    "customer_loads": f"""{_AUDIT}, customer_id string, full_name string, country string,
        segment string, signup_date string""",
    "product_loads": f"""{_AUDIT}, product_id string, product_name string, category string,
        unit_price string, currency string""",
    "csv_files": "piece_id bigint, delivered_on date, file_name string, body string",
    "order_pages": "page_id bigint, file_name string, feed_id bigint, body string",
    "order_messages": """topic_offset bigint, topic_partition bigint, produced_at timestamp_ntz,
        message_key string, message_value string""",
    "rate_documents": "fetched_at timestamp_ntz, body string",
    "source_registry": "target_table string, file_type string, file_name string",
    "landing_files": """file_id bigint, landed_on date, shop_id bigint, file_name string,
        body string""",
}


class MissingSourceError(LookupError):
    """Raised when a source required by a load has not been delivered."""


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")

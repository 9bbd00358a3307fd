"""Bronze ingestion: raw source data stored with audit columns for its source and load time."""

from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_in_parallel
from tillhouse.functions.dates import (
    parse_date_prefix,
    load_time,
    timestamp_ntz_literal,
)
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.sources import rates
from tillhouse.sources.evolving_feed import (
    EvolvingFeed,
    discover_fields,
    flatten_extras,
)
from tillhouse.sources.extracts import Extract
from tillhouse.sources.order_feed import OrderFeed
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Table

RATE_SOURCE_NAME = "exchange-rates"


def with_audit_columns(df: DataFrame, source_name: Column) -> DataFrame:
    """Prepend audit columns: a new batch id and load time shared by all rows, and the source name."""
    return df.select(
        F.lit(str(uuid4())).alias("_batch_id"),
        load_time().alias("_ingested_at"),
        source_name.alias("_source_name"),
        "*",
    )


def load_extract(
    lake: Lake, target: Table, extract: Extract, file_name: str, day: date
) -> None:
    """Overwrite ``target`` with a full extract and quarantine its overlong records."""
    run_in_parallel(
        lake.spark,
        lambda: target.replace(with_audit_columns(extract.rows, F.lit(file_name))),
        lambda: lake.quarantine(target.name).record(str(day), extract.overlong),
    )


def load_orders(lake: Lake, target: Table, feed: OrderFeed, day: date) -> None:
    """Overwrite one date partition of ``target`` with the feed's order lines.

    A day with no orders leaves existing data unchanged. Malformed feeds are skipped and quarantined.
    """
    lines = with_audit_columns(feed.lines(day), F.col("file_name")).drop("file_name")
    run_in_parallel(
        lake.spark,
        # Rebalancing by date would limit this write and the downstream cleaning to very few tasks.
        lambda: target.replace_partitions(lines.hint("rebalance"), rebalance=False),
        lambda: lake.quarantine(target.name).record(str(day), feed.broken_feeds),
    )


def load_evolving_orders(
    lake: Lake, target: Table, feed: EvolvingFeed, day: date
) -> None:
    """Like ``load_orders``, but with schema evolution: each new field adds a column to ``target``.

    Partitions written before a column was added return null for it and are not rewritten.
    """
    lines = feed.lines(day)
    fields = discover_fields(feed, lines, known=target.notes.get("fields", {}))
    with_audit = with_audit_columns(
        flatten_extras(lines, fields), F.col("file_name")
    ).drop("file_name")
    run_in_parallel(
        lake.spark,
        lambda: target.replace_partitions(with_audit, notes={"fields": fields}),
        lambda: lake.quarantine(target.name).record(str(day), feed.broken_feeds),
    )


def load_rates(lake: Lake, rate_documents: DataFrame, day: date) -> None:
    """Overwrite the currency table with the latest valid rate document as of ``day``.

    Invalid documents fetched after it are quarantined. If none is valid, existing rates are kept.
    """
    documents = rates.validate_documents(
        rate_documents.filter(rates.fetch_day() <= day)
    )
    latest_valid_ts = (
        documents.filter(F.col("outcome") == "usable")
        .agg(F.max("fetched_at"))
        .first()[0]
    )
    rejected = (
        documents.filter(F.col("fetched_at") > timestamp_ntz_literal(latest_valid_ts))
        if latest_valid_ts
        else documents
    )
    target = lake.bronze_currency
    lake.quarantine(target.name).record(str(day), rejected.drop("rates"))
    if latest_valid_ts or not target.exists():
        store_rates(lake, rates.get_rates_as_of(rate_documents, day))


def store_rates(lake: Lake, current_rates: DataFrame) -> None:
    """Overwrite the currency table with the rates from a single document."""
    lake.bronze_currency.replace(
        with_audit_columns(current_rates, F.lit(RATE_SOURCE_NAME))
    )


def with_order_date(order_loads: DataFrame) -> DataFrame:
    """Prepend ``order_date``, parsed from the date prefix of ``order_ts`` (null if invalid)."""
    return order_loads.select(parse_date_prefix("order_ts").alias("order_date"), "*")


def newest_loads(order_loads: DataFrame) -> DataFrame:
    """Return the latest ``_ingested_at`` and a ``reloaded`` flag for each ``order_date``."""
    min_ts = F.min("_ingested_at")
    max_ts = F.max("_ingested_at")
    by_date = with_order_date(order_loads).groupBy("order_date")
    latest_loads = by_date.agg(
        max_ts.alias("_ingested_at"), (max_ts > min_ts).alias("reloaded")
    )
    return materialize(latest_loads, "newest-loads").filter(F.isnotnull("order_date"))


def filter_to_loads(order_loads: DataFrame, selected_loads: DataFrame) -> DataFrame:
    """Add ``order_date`` and keep the rows whose date and load time are in ``selected_loads``."""
    with_date = with_order_date(order_loads)
    join_keys = ["order_date", "_ingested_at"]
    return with_date.join(
        broadcast_if_small(selected_loads), join_keys, "left_semi"
    ).select(with_date.columns)


def replace_order_days(lake: Lake, order_loads: DataFrame, run: str) -> None:
    """Apply loads with audit columns to bronze orders, overwriting only the dates they contain.

    Later loads supersede earlier ones, so only the latest load for each date is written.
    """
    latest_rows = filter_to_loads(order_loads, newest_loads(order_loads))
    undated_rows = order_loads.filter(parse_date_prefix("order_ts").isNull())
    run_in_parallel(
        lake.spark,
        lambda: lake.bronze_orders.replace_partitions(latest_rows),
        lambda: lake.quarantine("undated_orders").record(run, undated_rows),
    )

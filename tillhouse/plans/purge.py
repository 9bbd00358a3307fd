"""Purge order lines withdrawn at the source, since merges never delete rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.operators.merge import append_unseen, collect_distinct_days
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Table
from tillhouse.warehouse.orders import KEY, content_key, is_valid


def get_purge_audit_table(lake: Lake) -> Table:
    """Return the audit table that records every purged order line."""
    return lake.table("audit", "purged_order_lines")


def purge_withdrawn(lake: Lake, latest_loads: DataFrame) -> DataFrame:
    """Delete lines missing from their day's latest load from silver and the fact table.

    ``latest_loads`` contains the latest bronze load for each ``order_date`` to check; other days
    are ignored. Returns the deleted lines, with ``reason`` set to 'line_superseded' if the order
    still exists on that day and 'order_withdrawn' otherwise. The audit table is written first and
    silver last, so every deletion is recorded and an interrupted purge finds the same lines on retry.
    """
    silver = lake.silver_orders
    source_keys = (
        latest_loads.filter(is_valid()).select(content_key().alias(KEY)).distinct()
    )
    existing = silver.read(collect_distinct_days(latest_loads, "order_date"))
    withdrawn = materialize(existing.join(source_keys, KEY, "left_anti"), "withdrawn")
    days = collect_distinct_days(withdrawn, "order_date")
    retained = silver.stage(silver.read(days).join(withdrawn, KEY, "left_anti"))
    deleted = materialize(_with_purge_reason(withdrawn, retained.read()), "purged")
    append_unseen(get_purge_audit_table(lake), deleted, [KEY, "_ingested_silver"])
    if lake.fact.folders(days):
        lake.fact.replace_partitions(
            lake.fact.read(days).join(withdrawn, KEY, "left_anti"), clear=days
        )
    silver.publish(retained, clear=days)
    return deleted


def _with_purge_reason(withdrawn: DataFrame, retained: DataFrame) -> DataFrame:
    join_keys = ["order_id", "order_date"]
    retained_orders = retained.select(
        *join_keys, F.lit("line_superseded").alias("reason")
    ).distinct()
    return join_lookup(withdrawn, retained_orders, join_keys).fillna(
        {"reason": "order_withdrawn"}
    )

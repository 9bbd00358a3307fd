"""Erase the names of customers deleted at the source from every table in a lake.

Rows, keys and validity ranges are preserved, so report totals are unchanged. Each table is updated
atomically and tables with nothing to erase are skipped, so an interrupted erasure is safe to rerun.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.functions.text import clean_id
from tillhouse.operators.joins import join_lookup
from tillhouse.plans import export
from tillhouse.plans.run_log import RunLog
from tillhouse.sources.extracts import split_fields
from tillhouse.storage.files import Folder
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Table
from tillhouse.warehouse.star import StoredStarSchema

NAME_COLUMNS = ("full_name", "customer_name")


def present_ids(bronze_customers: DataFrame) -> DataFrame:
    """Return the distinct cleaned ``id`` values in the latest extract, including invalid rows."""
    latest_ts = bronze_customers.agg(F.max("_ingested_at")).first()[0]
    is_latest = (
        F.col("_ingested_at") == timestamp_ntz_literal(latest_ts)
        if latest_ts
        else F.lit(False)
    )
    ids = bronze_customers.filter(is_latest).select(clean_id("customer_id").alias("id"))
    return materialize(ids.dropna().distinct(), "present-ids")


def cleaned_id(df: DataFrame) -> Column:
    """Return ``customer_id``, cleaning it only for bronze rows (identified by ``full_name``).

    Other layers are already clean, and a truncated id may legitimately end in a space.
    """
    return (
        clean_id("customer_id") if "full_name" in df.columns else F.col("customer_id")
    )


def with_departed_flag(df: DataFrame, active_ids: DataFrame) -> DataFrame:
    """Add a ``departed`` flag, true when a non-null ``customer_id`` is not in ``active_ids``."""
    lookup = active_ids.select(F.col("id").alias("_id"), F.lit(True).alias("_present"))
    joined = join_lookup(df.withColumn("_id", cleaned_id(df)), lookup, ["_id"])
    is_departed = F.isnotnull("_id") & F.isnull("_present")
    return joined.withColumn("departed", is_departed).drop("_id", "_present")


def erase_departed(lake: Lake) -> list[str]:
    """Null out the names of customers missing from the latest extract and refresh any export.

    An empty extract is treated as a failed delivery and erases nothing. Returns the superseded
    directories that may still contain names; the erasure is complete once they are deleted.
    """
    with RunLog(lake):
        if lake.bronze_customers.read().isEmpty():
            return []
        active_ids = present_ids(lake.bronze_customers.read())
        affected_tables = []
        for table in lake.stored_tables().values():
            df = table.read()
            for column in NAME_COLUMNS:
                if {"customer_id", column} <= set(df.columns):
                    _nullify_departed(
                        table, with_departed_flag(table.read(), active_ids), column
                    )
                    affected_tables.append(table)
        quarantine = lake.quarantine(lake.bronze_customers.name).table
        if quarantine.exists():
            _nullify_departed(
                quarantine,
                _records_without_present_id(quarantine.read(), active_ids),
                "record",
            )
            affected_tables.append(quarantine)
        if Folder(lake.spark, lake.root).has(f"export/{export.NAME}"):
            export.export_wide(lake, StoredStarSchema(lake))
        return lake.retire(affected_tables) + export.unused_exports(lake)


def _nullify_departed(table: Table, flagged: DataFrame, column: str) -> None:
    if not flagged.filter(F.col("departed") & F.isnotnull(column)).isEmpty():
        erased = flagged.withColumn(column, F.when(~F.col("departed"), F.col(column)))
        table.replace(erased.drop("departed"), table.notes)


def _records_without_present_id(records: DataFrame, active_ids: DataFrame) -> DataFrame:
    """Flag quarantined records as ``departed`` unless one of their fields is an active id.

    These records have too many fields, so the id could be in any position.
    """
    fields = F.explode(F.transform(split_fields(F.col("record")), clean_id))
    matched = records.select("record", fields.alias("id")).join(
        active_ids, "id", "left_semi"
    )
    active_records = matched.select("record", F.lit(False).alias("departed")).distinct()
    return join_lookup(records, active_records, ["record"]).fillna({"departed": True})

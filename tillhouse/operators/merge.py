"""Idempotent key-based merge operations for tables partitioned by day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.day_parts import DaySizes, first_per_key_by_day, measure_days
from tillhouse.operators.dedup import deduplicate_by_key
from tillhouse.operators.joins import semi_join_on_keys
from tillhouse.storage.scratch import cached
from tillhouse.storage.table import Table

# Up to this size, rewriting partitions is cheaper than scanning for keys and appending a file.
MAX_REWRITE_BYTES = 16 * 2**20


def collect_distinct_days(rows: DataFrame, day: Column | str) -> list[date | None]:
    """Return the distinct values of a date column. Low cardinality makes them safe to collect."""
    return [row[0] for row in rows.select(day).distinct().collect()]


def delete_insert(
    table: Table,
    batch: DataFrame,
    key: str,
    days: Sequence[date],
    rebalance: bool = True,
) -> None:
    """Write a batch with unique keys to its ``days``, replacing existing rows with matching keys."""
    if table.folders(days):
        batch = batch.unionByName(table.read(days).join(batch, key, "left_anti"))
    table.replace_partitions(batch, rebalance=rebalance)


def merge_within_days(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column] = (),
    days: Sequence[date] | None = None,
) -> None:
    """Merge rows whose key determines their day, reading and rewriting only the batch's partitions.

    Keeps the first row per key by ``order_by``, with incoming rows taking precedence on ties.
    Existing rows with other keys are preserved. Intended for a single day or a small batch; if
    ``days`` is omitted, computes the batch's partition sizes and delegates to ``merge_in_bulk``.
    """
    (day,) = table.partition_by
    if days is None:
        merge_in_bulk(table, batch, keys, order_by, measure_days(batch, day, keys))
        return
    deduped_df = deduplicate_by_key(
        _union_with_stored_rows(table, batch, days),
        [*keys, day],
        [*order_by, F.asc("_stored")],
    )
    # The shuffle by key already distributes a single day's rows evenly across its files.
    table.replace_partitions(deduped_df.drop("_stored"), rebalance=len(days) > 1)


def merge_in_bulk(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    sizes: DaySizes,
) -> None:
    """Merge like ``merge_within_days``, in one shuffle for any number of days of known ``sizes``."""
    (day,), days = table.partition_by, list(sizes.rows)
    if table.folders(days):
        sizes = sizes.plus(table.read(days), day)
    sort_order = [*order_by, F.asc("_stored")]
    deduped_df = first_per_key_by_day(
        _union_with_stored_rows(table, batch, days), day, keys, sort_order, sizes
    )
    table.replace_partitions(deduped_df.drop("_stored"), rebalance=False)


def _union_with_stored_rows(
    table: Table, batch: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Union the batch with the existing rows for ``days``, flagging the latter with ``_stored``."""
    incoming_df = batch.withColumn("_stored", F.lit(False))
    if not table.folders(days):
        return incoming_df
    return incoming_df.unionByName(table.read(days).withColumn("_stored", F.lit(True)))


def merge_small_batch(
    table: Table, batch: DataFrame, key: str, rank: Column, days: Sequence[date]
) -> None:
    """Merge a small cached batch into possibly large partitions, keeping each key's max ``rank``.

    For large partitions, only the key and rank are read, and rows with new keys are appended. A
    large partition is rewritten only in the rare case that an incoming row outranks an existing one.
    """
    if table.size(days) <= MAX_REWRITE_BYTES:
        merge_within_days(table, batch, [key], [rank.desc()], days)
        return
    (day,) = table.partition_by
    deduped_df = deduplicate_by_key(batch, [key], [rank.desc()])
    incoming_ranks_df = batch.groupBy(key).agg(F.max(rank).alias("_offered"))
    with cached(
        table.read(days)
        .select(key, day, rank.alias("_held"))
        .join(incoming_ranks_df, key)
    ) as matched_df:
        days_to_rewrite = collect_distinct_days(
            matched_df.filter(F.col("_offered") > F.col("_held")), day
        )
        needs_rewrite = F.col(day).isin(days_to_rewrite)
        if days_to_rewrite:
            merge_within_days(
                table,
                deduped_df.filter(needs_rewrite),
                [key],
                [rank.desc()],
                days_to_rewrite,
            )
        table.append(
            deduped_df.filter(~needs_rewrite)
            .join(matched_df, key, "left_anti")
            .select(batch.columns)
        )


def append_unseen(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    days: Sequence[date] | None = None,
) -> None:
    """Append rows whose key is not yet in the table, checking only the batch's ``days`` if given."""
    if table.folders(days):
        # Semi-join on the batch's keys first so Spark scans existing rows without shuffling them.
        matched_df = semi_join_on_keys(table.read(days), batch, keys)
        batch = batch.join(matched_df, list(keys), "left_anti").select(batch.columns)
    table.append(batch)


def _read_matching_rows(
    table: Table, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read the existing rows, across all partitions, whose key appears in the batch.

    IDs tend to increase over time, so a range filter on the batch's first key column is pushed
    down to the scan, where Parquet statistics let Spark skip files in older partitions.
    """
    min_key, max_key = batch.agg(F.min(keys[0]), F.max(keys[0])).first()
    in_range_df = table.read().filter(F.col(keys[0]).between(min_key, max_key))
    return semi_join_on_keys(in_range_df, batch, keys)


def _union_with_affected_days(
    table: Table, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, list[date]]:
    """Return a cached batch unioned with all existing rows of the affected days, and those days.

    A key may move between day partitions, so the affected days include both the batch's own days
    and those that currently contain its keys.
    """
    (day,) = table.partition_by
    if not table.exists():
        return batch, []
    days = collect_distinct_days(
        _read_matching_rows(table, batch, keys).select(day).union(batch.select(day)),
        day,
    )
    return batch.unionByName(table.read(days)), days


def upsert(
    table: Table, batch: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> None:
    """Upsert the batch, keeping the first row per key by ``order_by`` across all partitions."""
    if not table.exists():
        table.replace(deduplicate_by_key(batch, keys, order_by))
        return
    with cached(batch):
        combined_df, days = _union_with_affected_days(table, batch, keys)
        table.replace_partitions(
            deduplicate_by_key(combined_df, keys, order_by), clear=days
        )

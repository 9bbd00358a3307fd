"""Small-file compaction for tables written by appends."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import broadcast_if_small, join_lookup
from tillhouse.operators.merge import collect_distinct_days
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Table
from tillhouse.warehouse.bronze import with_order_date

MIN_FILE_BYTES = 128 * 2**20
MAX_FILE_BYTES = 512 * 2**20

ROWS_PER_LOAD_FILE = 1_000_000


def append_loads(table: Table, order_loads: DataFrame) -> None:
    """Append archived loads in one job, writing each to its own files as if appended separately."""
    num_files = F.ceil(F.count("*") / ROWS_PER_LOAD_FILE).alias("files")
    plan = materialize(order_loads.groupBy("_ingested_at").agg(num_files), "file-plan")
    dated_loads = with_order_date(order_loads)
    table.append(
        _repartition_by_file_plan(dated_loads, plan, "_ingested_at"), rebalance=False
    )


def is_partitioned_by_day(table: Table) -> bool:
    """Return whether an existing table is partitioned by one date column, as compaction needs."""
    types = dict(table.read([]).dtypes)
    return [types[name] for name in table.partition_by] == ["date"]


def file_sizes(table: Table) -> DataFrame:
    """Return the partition day and size in ``bytes`` of each data file, without opening any."""
    (day,) = table.partition_by
    if not table.folders():
        return table.read().select(day, F.lit(0).cast("long").alias("bytes"))
    files = table.spark.read.load(table.folders(), "binaryFile", basePath=table.path)
    return files.select(F.col(day).cast("date"), F.col("length").alias("bytes"))


def compact(
    table: Table, min_bytes: int = MIN_FILE_BYTES, max_bytes: int = MAX_FILE_BYTES
) -> list[date | None]:
    """Rewrite the partitions whose files are too small or too large, and return their days.

    The files are replaced atomically, so an interrupted run leaves the table unchanged.
    """
    (day,) = table.partition_by
    size = F.col("bytes")
    partitions_to_compact = (
        file_sizes(table)
        .groupBy(day)
        .agg(
            F.count("*").alias("present"),
            F.greatest(F.floor(F.sum(size) / (max_bytes / 2)), F.lit(1)).alias("files"),
            F.bool_and(size.between(min_bytes, max_bytes)).alias("well_sized"),
        )
        .filter(~F.col("well_sized") & (F.col("present") != F.col("files")))
    )
    plan = materialize(partitions_to_compact.select(day, "files"), "file-plan")
    days = collect_distinct_days(plan, day)
    if days:
        table.replace_partitions(
            _repartition_by_file_plan(table.read(days), plan, day), rebalance=False
        )
    return days


def _repartition_by_file_plan(df: DataFrame, plan: DataFrame, key: str) -> DataFrame:
    """Distribute each key's rows evenly across ``plan.files`` dedicated Spark partitions."""
    num_partitions = plan.agg(F.sum("files")).first()[0] or 1
    # The unpartitioned window holds only one row per day or load.
    last_partition_id = F.sum("files").over(Window.orderBy(key)) - 1
    partition_ranges = plan.select(
        key, F.col("files").alias("_files"), last_partition_id.alias("_last_task")
    )
    partition_id = F.col("_last_task") - F.pmod("_place", "_files")
    return (
        join_lookup(
            df.withColumn("_place", _deterministic_row_salt()),
            broadcast_if_small(partition_ranges),
            [key],
        )
        .repartitionById(num_partitions, partition_id.cast("int"))
        .select(df.columns)
    )


def _deterministic_row_salt() -> Column:
    """Return a salt that varies across identical rows and, unlike a random one, is retry-safe."""
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")

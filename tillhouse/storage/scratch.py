"""Materialize or cache reused intermediate results. Every approach tolerates executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local
from tillhouse.storage.files import NO_SUCCESS_MARKER, TempFolder

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    return f"{_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def scratch_folder(spark: SparkSession, prefix: str) -> TempFolder:
    """Like ``scratch_path``, but return a ``TempFolder`` that the caller can delete."""
    return TempFolder(spark, _scratch_root(spark), prefix)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame to Parquet in the shared scratch directory and read it back.

    This truncates lineage like a checkpoint, and also lets downstream steps prune columns and
    choose join strategies based on the actual data size.
    """
    return _write_and_read_back(rows, scratch_path(rows.sparkSession, prefix))


class Workspace:
    """Context manager for scratch tables that are deleted on exit.

    A table's shuffle files are cleaned up as soon as it is written, so a multi-step job only
    needs enough disk space for its largest step.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, TempFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.free(*self._folders)

    def store(self, rows: DataFrame, prefix: str) -> DataFrame:
        """Materialize a DataFrame for use within the ``with`` block."""
        folder = scratch_folder(self._spark, prefix)
        with _shuffle_cleanup_enabled(self._spark):
            table = _write_and_read_back(rows, folder.path)
        self._folders[table] = folder
        return table

    def replace(self, table: DataFrame, rows: DataFrame, prefix: str) -> DataFrame:
        """Materialize ``rows`` for the next iteration and delete the previous ``table``."""
        new_table = self.store(rows, prefix)
        self.free(table)
        return new_table

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a table from cleanup so that it can be returned as a result."""
        del self._folders[table]
        return table

    def free(self, *tables: DataFrame) -> None:
        """Delete scratch tables without waiting for the context to exit."""
        for table in tables:
            self._folders.pop(table).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of a ``with`` block; lost partitions are recomputed.

    Unlike ``materialize``, this leaves no files behind, which suits streaming micro-batches.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    With concurrent jobs, only the one that enabled the setting disables it again.
    """
    was_disabled = spark.conf.get(SHUFFLE_CLEANUP_CONF) == "false"
    if was_disabled:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, "false")


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/tillhouse-{sc.applicationId}"


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.options(**NO_SUCCESS_MARKER).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

"""A Parquet table with atomic commits.

Overwriting Parquet in place leaves a window in which the old files are deleted and the new ones
don't exist yet. Instead, Spark writes each change to a new folder, and a small pointer file then
lists the folders that make up the table::

    silver_orders/_pointer/0000000002.json
    silver_orders/_write=w3f.../order_date=2026-01-01/part-....parquet
    silver_orders/_write=w9c.../order_date=2026-01-02/part-....parquet

As a result, a job can read the table it is overwriting, a failed write has no effect, and
unaffected partitions keep their files. Files are never deleted: see ``Table.unused_folders``.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.storage.files import NO_SUCCESS_MARKER, Folder, Journal

# A value of the first partition column, or a tuple of values of the leading partition columns.
Partition = date | str | None | tuple

# The metadata columns that a ``KeyedLog`` adds, and the ``notes`` entry listing its key columns.
LOG_COLUMNS = SERIAL, BUCKET, GONE = ("_serial", "_bucket", "_gone")
LOG_KEYS = "log_keys"

_WRITE_COLUMN = "_write"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MissingTableError(LookupError):
    """Raised when a table is read before its first write."""


@dataclass(frozen=True)
class Files:
    """A set of table files, mapping each partition folder to the writes that contain its data.

    ``version`` is the pointer version that the files were read from or staged against.
    """

    table: "Table"
    version: int
    schema: StructType
    partitions: dict[str, list[str]]

    def only(self, partitions: Iterable[Partition] | None) -> "Files":
        """Return the files in the given partitions, or all files if ``partitions`` is None."""
        if partitions is None:
            return self
        prefixes = tuple(
            _partition_path(partition, self.table.partition_by)
            for partition in partitions
        )
        matching = [
            folder for folder in self.partitions if f"{folder}/".startswith(prefixes)
        ]
        return replace(
            self, partitions={folder: self.partitions[folder] for folder in matching}
        )

    def folders(self) -> list[str]:
        """Return the paths of the folders that contain the files."""
        return [
            f"{self.table.path}/{write_dir}/{folder}".rstrip("/")
            for folder, write_dirs in sorted(self.partitions.items())
            for write_dir in write_dirs
        ]

    def read(self) -> DataFrame:
        """Read the files into a DataFrame."""
        spark, schema = self.table.spark, self.schema
        if not self.partitions:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return spark.range(1).select(null_columns).limit(0)
        reader = spark.read.schema(schema).option("basePath", self.table.path)
        return reader.parquet(*self.folders()).selectExpr(*map(quoted, schema.names))


class Table:
    """A table at ``path`` whose partition values are dates or strings that need no escaping.

    Writes to a partitioned table are rebalanced first to produce well-sized files. Pass
    ``rebalance=False`` to skip the shuffle when the data is small or already partitioned.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = self.path.rsplit("/", 1)[-1]
        self.partition_by = tuple(partition_by)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open the table at ``path`` with the partition columns it was written with."""
        _, commit = cls(spark, path)._pointer.latest()
        return cls(spark, path, commit.get("partition_by", ()))

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return self._pointer.latest()[0] > 0

    @property
    def notes(self) -> dict:
        """Metadata that writers committed with their data, such as the last applied batch id."""
        return self._pointer.latest()[1].get("notes", {})

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        snapshot = self._stored()
        if not snapshot.version:
            raise MissingTableError(f"{self.path} has not been written yet")
        rows = snapshot.only(partitions).read()
        return (
            resolve_log_entries(rows, self.notes[LOG_KEYS])
            if SERIAL in snapshot.schema.names
            else rows
        )

    def is_log(self) -> bool:
        """Return whether the table stores ``KeyedLog`` entries instead of plain rows."""
        return SERIAL in self._stored().schema.names

    def writes(self, write_slice: slice) -> DataFrame:
        """Read a slice of an unpartitioned table's writes without resolving log entries."""
        snapshot = self._stored()
        return replace(
            snapshot, partitions={"": snapshot.partitions[""][write_slice]}
        ).read()

    def last_writes(self, count: int) -> DataFrame:
        """Read the raw rows of the latest ``count`` writes."""
        return self.writes(slice(-count, None))

    def replace_writes(
        self, keep_count: int, dfs: Sequence[DataFrame], notes: dict
    ) -> None:
        """Keep an unpartitioned table's oldest ``keep_count`` writes and add one per DataFrame."""
        staged = [self.stage(df) for df in dfs]
        write_dirs = (
            self._stored_beside(staged[0]).partitions[""][:keep_count]
            if keep_count
            else []
        )
        write_dirs += [
            write_dir for files in staged for write_dir in files.partitions[""]
        ]
        self._point_at(staged[0], {"": write_dirs}, notes)

    def partitions(self) -> list[tuple[str, ...]]:
        """Return each partition's values as they appear in its folder path."""
        folders = self._stored().partitions
        return [
            tuple(segment.partition("=")[2] for segment in folder.split("/"))
            for folder in folders
        ]

    def folders(self, partitions: Iterable[Partition] | None = None) -> list[str]:
        """Return the data folders of the whole table or of the given partitions."""
        return self._stored().only(partitions).folders()

    def size(self, partitions: Iterable[Partition] | None = None) -> int:
        """Return the size in bytes of the whole table or of the given partitions."""
        return sum(
            Folder(self.spark, folder).size() for folder in self.folders(partitions)
        )

    def replace(
        self, rows: DataFrame, notes: dict | None = None, rebalance: bool = True
    ) -> None:
        """Overwrite the whole table with ``rows``."""
        staged = self.stage(rows, rebalance)
        self._point_at(staged, staged.partitions, notes or {})

    def replace_partitions(
        self,
        rows: DataFrame,
        clear: Iterable[Partition] = (),
        notes: dict | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the partitions present in ``rows`` and drop any others listed in ``clear``."""
        self.publish(self.stage(rows, rebalance), clear, notes)

    def append(self, rows: DataFrame, rebalance: bool = True) -> None:
        """Append ``rows`` to the table."""
        staged = self.stage(rows, rebalance)
        partitions = dict(self._stored_beside(staged).partitions)
        for folder, write_dirs in staged.partitions.items():
            partitions[folder] = partitions.get(folder, []) + write_dirs
        self._point_at(staged, partitions, self.notes)

    def stage(self, rows: DataFrame, rebalance: bool = True) -> Files:
        """Write ``rows`` to a new folder that readers won't see until it is published."""
        version = self._pointer.latest()[0]
        write_dir = f"{_WRITE_COLUMN}=w{uuid4().hex}"
        if self.partition_by and rebalance:
            # A small partition gets one file, and a large one is split over many tasks.
            rows = rows.hint("rebalance", *self.partition_by)
        write_path = f"{self.path}/{write_dir}"
        rows.write.options(**NO_SUCCESS_MARKER).partitionBy(*self.partition_by).parquet(
            write_path
        )
        folders = _list_partition_folders(self.spark, write_path, self.partition_by)
        return Files(
            self, version, rows.schema, {folder: [write_dir] for folder in folders}
        )

    def publish(
        self, staged: Files, clear: Iterable[Partition] = (), notes: dict | None = None
    ) -> None:
        """Commit staged partitions, replacing existing ones, and drop any others in ``clear``."""
        snapshot = self._stored_beside(staged)
        dropped = snapshot.only(clear).partitions
        retained = {
            folder: dirs
            for folder, dirs in snapshot.partitions.items()
            if folder not in dropped
        }
        self._point_at(staged, retained | staged.partitions, self.notes | (notes or {}))

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders, which are safe to delete while no job is running."""
        all_folders = _list_partition_folders(
            self.spark, self.path, (_WRITE_COLUMN, *self.partition_by)
        )
        return sorted(
            {f"{self.path}/{folder}" for folder in all_folders} - set(self.folders())
        )

    @cached_property
    def _pointer(self) -> Journal:
        return Journal(self.spark, f"{self.path}/_pointer")

    def _stored(self) -> Files:
        version, commit = self._pointer.latest()
        schema = StructType.fromJson(commit["schema"]) if version else StructType()
        return Files(self, version, schema, commit.get("partitions", {}))

    def _stored_beside(self, staged: Files) -> Files:
        """Return the current snapshot after checking that the staged schema matches or extends it."""
        snapshot = self._stored()
        staged_fields = {field.simpleString() for field in staged.schema}
        for field in snapshot.schema:
            if field.simpleString() not in staged_fields:
                raise ValueError(
                    f"rows for {self.name} lack its column {field.simpleString()}"
                )
        return snapshot

    def _point_at(self, staged: Files, partitions: dict, notes: dict) -> None:
        commit = {
            "schema": staged.schema.jsonValue(),
            "partition_by": self.partition_by,
            "partitions": partitions,
            "notes": notes,
        }
        self._pointer.add(commit, after=staged.version)


def resolve_log_entries(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest rows for each key of a ``KeyedLog``, excluding tombstones."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(SERIAL)))
    latest = entries.withColumn("_age", rank).filter(F.col("_age") == 1)
    return latest.filter(F.isnull(GONE)).drop("_age", *LOG_COLUMNS)


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def _partition_path(partition: Partition, columns: Sequence[str]) -> str:
    values = partition if isinstance(partition, tuple) else (partition,)
    path_values = [_NULL_PARTITION if value is None else value for value in values]
    return "".join(f"{column}={value}/" for column, value in zip(columns, path_values))


def _list_partition_folders(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> list[str]:
    """List the partition folders relative to ``path``, or just the root if it is unpartitioned."""
    return (
        Folder(spark, path).find("/".join(f"{name}=*" for name in columns))
        if columns
        else [""]
    )

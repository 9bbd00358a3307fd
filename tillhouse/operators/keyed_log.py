"""Log-structured keyed streaming state, whose update cost scales with batch size, not state size.

Changes are appended, and readers take the latest entries for each key. Recent writes are
periodically compacted with older ones of similar size, so a row is rewritten a logarithmic number
of times. Files are sorted by a hash bucket of the key, so Parquet statistics let a small batch
skip unrelated buckets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup, semi_join_on_keys
from tillhouse.storage.files import Folder
from tillhouse.storage.table import (
    BUCKET,
    GONE,
    LOG_KEYS,
    SERIAL,
    Table,
    resolve_log_entries,
)

NUM_BUCKETS = 1024
MAX_WRITES = 16


class KeyedLog:
    """An unpartitioned table with upserts by ``keys`` and lookups by the first key."""

    def __init__(self, table: Table, *keys: str):
        self.table = table
        self.keys = list(keys)

    def rows_for(self, batch: DataFrame) -> DataFrame:
        """Return current rows whose first key occurs in a cached batch. The table must exist."""
        entries = self.table.last_writes(len(self.table.folders()))
        lookup_keys = self.keys[:1]
        if SERIAL not in entries.columns:
            return semi_join_on_keys(entries, batch, lookup_keys)
        buckets = [row[0] for row in batch.select(self._bucket()).distinct().collect()]
        if len(buckets) < NUM_BUCKETS:
            entries = entries.filter(
                f"{BUCKET} IN ({', '.join(map(str, buckets)) or 'NULL'})"
            )
        return resolve_log_entries(
            semi_join_on_keys(entries, batch, lookup_keys), self.keys
        )

    def with_stored(self, batch: DataFrame) -> DataFrame:
        """Union a cached batch in the table's schema with its stored rows from ``rows_for``."""
        return batch.unionByName(self.rows_for(batch)) if self.table.exists() else batch

    def put(self, rows: DataFrame, clear: DataFrame | None = None) -> None:
        """Upsert ``rows`` by key, deleting any other rows in ``rows_for(clear)``."""
        if self.table.exists():
            if not self.table.is_log():
                self._write(self.table.read(), replacing=len(self.table.folders()))
            if clear is not None:
                tombstones = self.rows_for(clear).select(
                    *self.keys, F.lit(True).alias(GONE)
                )
                rows = rows.unionByName(tombstones, allowMissingColumns=True)
        self._write(rows, replacing=0)
        if len(self.table.folders()) > MAX_WRITES:
            self._merge_newest()

    def _merge_newest(self) -> None:
        sizes = [
            Folder(self.table.spark, folder).size() for folder in self.table.folders()
        ]
        count = 2
        while count < len(sizes) and sizes[-count - 1] <= 2 * sum(sizes[-count:]):
            count += 1
        if count == len(sizes):
            self._write(self.table.read(), replacing=count)
            return
        # Retain tombstones while an older write may still contain their keys.
        entries = self.table.last_writes(count)
        latest_serials = entries.groupBy(self.keys).agg(F.max(SERIAL).alias(SERIAL))
        self._write(
            join_lookup(entries, latest_serials, [*self.keys, SERIAL], "left_semi"),
            replacing=count,
        )

    def _write(self, rows: DataFrame, replacing: int) -> None:
        serial = self.table.notes.get("serial", 0) + 1
        is_deleted = (
            F.col(GONE) if GONE in rows.columns else F.lit(None).cast("boolean")
        )
        metadata_cols = {
            GONE: is_deleted,
            SERIAL: F.lit(serial).cast("long"),
            BUCKET: self._bucket(),
        }
        entries = rows.withColumns(metadata_cols)
        if replacing:
            entries = entries.repartitionByRange(BUCKET, *self.keys)
        num_retained = len(self.table.folders()) - replacing
        notes = self.table.notes | {LOG_KEYS: self.keys, "serial": serial}
        self.table.replace_writes(
            num_retained, [entries.sortWithinPartitions(BUCKET)], notes
        )

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(NUM_BUCKETS)).cast("int")

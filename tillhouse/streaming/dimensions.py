"""Streaming dimension updates, applied as bronze rows arrive instead of once a day."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_in_parallel
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.operators.dedup import deduplicate_by_key
from tillhouse.operators.history import build_history, update_history
from tillhouse.operators.keyed_log import KeyedLog
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import cached
from tillhouse.streaming.runner import StreamJob
from tillhouse.warehouse.master_data import Entity, applied_through

_LOADED_AT = "bronze_ingested_at"


class StreamingDimension(StreamJob):
    """Maintains an entity's history and dimension from bronze rows that may arrive out of order.

    The highest-ranked row so far for each id and extract is kept as state. For the ids in a batch,
    the history is rolled back to the batch's earliest extract and replayed; no other ids are
    rewritten. The stream can extend a history created by batch jobs, but can't correct their
    extracts because those rows aren't in its state.
    """

    time_column = "_ingested_at"

    def __init__(self, lake: Lake, entity: Entity):
        self.lake = lake
        self.entity = entity
        self.source = f"{entity.name}_loads"
        extracts_table = lake.table("state", f"{entity.name}_extracts")
        self.winners = KeyedLog(extracts_table, entity.key, _LOADED_AT)
        self.history = KeyedLog(entity.tables(lake).history, entity.key)
        self.dimension = KeyedLog(entity.tables(lake).dimension, entity.key)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        entity, history = self.entity, self.history.table
        since = batch.agg(F.min("_ingested_at")).first()[0] or datetime.max
        if since <= applied_through(history):
            raise ValueError(
                f"a batch job has taken {history.name} past the rows of {since}"
            )
        if history.exists() and not self.dimension.table.exists():
            entity.store_dimension(self.lake)
        with (
            cached(entity.clean(batch)) as cleaned,
            cached(self._winners(cleaned, since)) as deduplicated,
            cached(self._versions(cleaned, deduplicated, since)) as versions,
        ):
            self.history.put(versions, clear=cleaned)
            run_in_parallel(
                batch.sparkSession,
                lambda: self.dimension.put(entity.dimension(versions), clear=cleaned),
                lambda: self.winners.put(deduplicated),
            )

    def result(self) -> DataFrame:
        return self.dimension.table.read()

    def _winners(self, cleaned: DataFrame, since: datetime) -> DataFrame:
        candidates = self.winners.with_stored(cleaned).filter(
            F.col(_LOADED_AT) >= timestamp_ntz_literal(since)
        )
        return deduplicate_by_key(
            candidates, self.winners.keys, self.entity.preference()
        )

    def _versions(
        self, cleaned: DataFrame, deduplicated: DataFrame, since: datetime
    ) -> DataFrame:
        entity = self.entity
        valid_rows = deduplicated.filter(entity.is_acceptable()).withColumnRenamed(
            _LOADED_AT, "seen_at"
        )
        if not self.history.table.exists():
            return build_history(valid_rows, entity.key, entity.tracked)
        return update_history(
            self.history.rows_for(cleaned),
            valid_rows,
            entity.key,
            entity.tracked,
            since,
        )

"""Build customer and product silver tables, SCD2 histories and dimensions from full extracts."""

import logging
from abc import ABC, abstractmethod
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_in_parallel
from tillhouse.functions.dates import (
    iso_or_dotted_day,
    load_time,
    timestamp_ntz_literal,
)
from tillhouse.functions.money import parse_price
from tillhouse.functions.text import clean_code, clean_id, surrogate_key
from tillhouse.operators import settled_rows
from tillhouse.operators.dedup import deduplicate_by_key
from tillhouse.operators.history import build_history, update_history
from tillhouse.storage.lake import Lake
from tillhouse.storage.table import Table

log = logging.getLogger(__name__)

# Maps lowercase country names to country codes.
COUNTRY_CODES = {
    "azerbaijan": "AZ",
    "turkey": "TR",
    "russia": "RU",
    "united states": "US",
    "usa": "US",
    "germany": "DE",
    "georgia": "GE",
}

# The product name that the catalogue uses to flag a duplicate row.
DUPLICATE_MARKER = "DUPLICATE ROW"

# The sentinel end date for current versions in a dimension.
OPEN_VALID_TO = datetime(9999, 12, 31)


class EntityTables(NamedTuple):
    """An entity's table in each layer."""

    bronze: Table
    silver: Table
    history: Table
    dimension: Table


class Entity(ABC):
    """A master data entity. Subclasses define its cleaning and deduplication rules."""

    name: str
    file_name: str
    source_columns: tuple[str, ...]
    key: str
    tracked: tuple[str, ...]

    @abstractmethod
    def tables(self, lake: Lake) -> EntityTables:
        """Return the entity's table in each layer."""

    @abstractmethod
    def columns(self) -> list[Column]:
        """Return the column expressions that clean a bronze row."""

    @abstractmethod
    def is_unreadable(self) -> Column:
        """Return whether a bronze row has a value that can't be parsed."""

    @abstractmethod
    def preference(self) -> list[Column]:
        """Return the sort order for deduplicating cleaned rows. Only identical rows may tie."""

    def is_acceptable(self) -> Column:
        """Return whether a deduplicated row is valid for publishing."""
        return F.lit(True)

    def clean(self, bronze: DataFrame) -> DataFrame:
        """Clean bronze rows, dropping those with a null id or an unparseable value."""
        parseable = bronze.filter(F.isnotnull(self.key) & ~self.is_unreadable())
        return parseable.select(
            *self.columns(), F.col("_ingested_at").alias("bronze_ingested_at")
        )

    def silver(self, bronze: DataFrame) -> DataFrame:
        """Return the top-ranked row per id. If that row is invalid, the id is dropped entirely."""
        deduplicated = deduplicate_by_key(
            self.clean(bronze), [self.key], self.preference()
        )
        return deduplicated.filter(self.is_acceptable())

    def load_winners(self, loads: DataFrame) -> DataFrame:
        """Return the top-ranked cleaned row per id and load, without applying ``is_acceptable``."""
        return deduplicate_by_key(
            self.clean(loads), [self.key, "bronze_ingested_at"], self.preference()
        )

    def sightings(self, loads: DataFrame) -> DataFrame:
        """Return a silver snapshot of each individual load, with its load time as ``seen_at``."""
        snapshots = self.load_winners(loads).filter(self.is_acceptable())
        return snapshots.withColumnRenamed("bronze_ingested_at", "seen_at")

    def history(self, loads: DataFrame) -> DataFrame:
        """Build the SCD2 history by applying all loads in chronological order."""
        return build_history(self.sightings(loads), self.key, self.tracked)

    def current(self, loads: DataFrame) -> DataFrame:
        """Return each id's current version from its latest snapshot, without building history."""
        latest = deduplicate_by_key(
            self.sightings(loads), [self.key], [F.desc("seen_at")]
        )
        return latest.select(self.key, *self.tracked)

    def dimension(self, history: DataFrame) -> DataFrame:
        """Return the history with a surrogate key, a non-null ``valid_to`` and a current flag."""
        return history.select(
            surrogate_key(F.col(self.key), F.col("valid_from")).alias(
                f"{self.name}_sk"
            ),
            self.key,
            *self.tracked,
            "valid_from",
            F.coalesce("valid_to", timestamp_ntz_literal(OPEN_VALID_TO)).alias(
                "valid_to"
            ),
            F.isnull("valid_to").alias("is_current"),
        )

    def store_silver(self, lake: Lake, bronze: DataFrame, run: str) -> None:
        """Overwrite the silver table and quarantine the rows that can't be parsed."""
        target = self.tables(lake).silver
        silver_rows = self.silver(bronze).withColumn("_ingested_silver", load_time())
        malformed_rows = bronze.filter(self.is_unreadable())
        run_in_parallel(
            lake.spark,
            lambda: target.replace(silver_rows),
            lambda: lake.quarantine(target.name).record(run, malformed_rows),
        )

    def store_history(
        self, target: Table, loads: DataFrame, close_missing: bool = False
    ) -> None:
        """Overwrite a history table with the history of all ``loads``."""
        load_times = get_load_times(loads) if close_missing else None
        history = build_history(
            self.sightings(loads), self.key, self.tracked, load_times
        )
        target.replace(
            history, _watermark_metadata(loads.agg(F.max("_ingested_at")).first()[0])
        )

    def apply_loads(
        self, target: Table, loads: DataFrame, close_missing: bool = False
    ) -> None:
        """Apply loads incrementally to a stored history.

        A late-arriving load (older than the watermark) must be passed with all subsequent loads.
        """
        min_load_time, max_load_time = loads.agg(
            F.min("_ingested_at"), F.max("_ingested_at")
        ).first()
        if min_load_time is None:
            return
        if applied_through(target) > max_load_time:
            raise ValueError(
                f"{target.name} is past {max_load_time}: pass the later loads as well"
            )
        load_times = get_load_times(loads) if close_missing else None
        history = update_history(
            target.read(),
            self.sightings(loads),
            self.key,
            self.tracked,
            min_load_time,
            load_times,
        )
        target.replace(history, _watermark_metadata(max_load_time))

    def snapshot_silver(self, lake: Lake, as_of: datetime) -> None:
        """Apply a snapshot of silver to the history, unless its watermark is past ``as_of``.

        Versions closed by earlier snapshots are finalized, so later ones don't rewrite their files.
        """
        tables = self.tables(lake)
        if applied_through(tables.history) > as_of:
            log.warning("%s is past %s and stays as it is", tables.history.name, as_of)
            return
        snapshot = tables.silver.read().withColumn(
            "seen_at", timestamp_ntz_literal(as_of)
        )
        if not tables.history.exists():
            tables.history.replace(
                build_history(snapshot, self.key, self.tracked),
                _watermark_metadata(as_of),
            )
            return
        settled_rows.finalize_and_update(
            tables.history,
            settles=F.col("valid_to") < timestamp_ntz_literal(as_of),
            step=lambda versions: update_history(
                versions, snapshot, self.key, self.tracked, as_of
            ),
            notes=_watermark_metadata(as_of),
        )

    def store_dimension(self, lake: Lake) -> None:
        """Refresh the dimension table from the stored history."""
        tables = self.tables(lake)
        settled_rows.refresh_derived_table(
            tables.dimension, tables.history, self.dimension
        )


class Customers(Entity):
    """Customers, deduplicated by latest signup date. A null date counts as the latest."""

    name = "customer"
    file_name = "customers.csv"
    source_columns = ("customer_id", "full_name", "country", "segment", "signup_date")
    key = "customer_id"
    tracked = ("customer_name", "country_code", "customer_segment")

    def tables(self, lake: Lake) -> EntityTables:
        return EntityTables(
            lake.bronze_customers,
            lake.silver_customers,
            lake.snap_customers,
            lake.dim_customer,
        )

    def columns(self) -> list[Column]:
        return [
            clean_id("customer_id").alias("customer_id"),
            F.trim("full_name").alias("customer_name"),
            country_code("country").alias("country_code"),
            clean_code("segment").alias("customer_segment"),
            iso_or_dotted_day("signup_date")
            .cast("timestamp_ntz")
            .alias("signup_date_ts"),
        ]

    def is_unreadable(self) -> Column:
        return F.isnotnull("signup_date") & iso_or_dotted_day("signup_date").isNull()

    def preference(self) -> list[Column]:
        return [
            F.desc_nulls_first("signup_date_ts"),
            *map(F.desc_nulls_last, ("bronze_ingested_at", *self.tracked)),
        ]

    def current(self, loads: DataFrame) -> DataFrame:
        # No rows are rejected after deduplication, so one ranking finds the top row of each id's
        # latest load.
        newest_first = [F.desc("bronze_ingested_at"), *self.preference()]
        latest = deduplicate_by_key(self.clean(loads), [self.key], newest_first)
        return latest.select(self.key, *self.tracked)


class Products(Entity):
    """Products, deduplicated by preferring the latest row that isn't flagged as a duplicate.

    The selected row must have a positive price.
    """

    name = "product"
    file_name = "products.csv"
    source_columns = (
        "product_id",
        "product_name",
        "category",
        "unit_price",
        "currency",
    )
    key = "product_id"
    tracked = ("product_name", "category", "unit_price", "currency_code")

    def tables(self, lake: Lake) -> EntityTables:
        return EntityTables(
            lake.bronze_products,
            lake.silver_products,
            lake.snap_products,
            lake.dim_product,
        )

    def columns(self) -> list[Column]:
        return [
            clean_id("product_id").alias("product_id"),
            F.trim("product_name").alias("product_name"),
            F.trim("category").alias("category"),
            parse_price("unit_price").alias("unit_price"),
            clean_code("currency").alias("currency_code"),
        ]

    def is_unreadable(self) -> Column:
        return F.isnotnull("unit_price") & parse_price("unit_price").isNull()

    def preference(self) -> list[Column]:
        return [
            F.upper("product_name").eqNullSafe(DUPLICATE_MARKER).asc(),
            *map(F.desc_nulls_last, ("bronze_ingested_at", *self.tracked)),
        ]

    def is_acceptable(self) -> Column:
        return F.col("unit_price") > 0


CUSTOMERS = Customers()
PRODUCTS = Products()
ENTITIES = (CUSTOMERS, PRODUCTS)


def country_code(country: Column | str) -> Column:
    """Map a known country name to its code. Trim and uppercase any other value."""
    code_map = F.create_map(
        *[F.lit(value) for pair in COUNTRY_CODES.items() for value in pair]
    )
    return F.coalesce(code_map[F.lower(F.trim(country))], clean_code(country))


def get_load_times(loads: DataFrame) -> DataFrame:
    """Return the time of every load as ``seen_at``, including loads with no valid rows."""
    return loads.select(F.col("_ingested_at").alias("seen_at"))


def applied_through(history: Table) -> datetime:
    """Return a history table's watermark: the time of the latest load applied by a batch job."""
    watermark = history.notes.get("applied_through")
    return datetime.fromisoformat(watermark) if watermark else datetime.min


def _watermark_metadata(watermark: datetime | None) -> dict:
    return {"applied_through": watermark.isoformat()} if watermark else {}

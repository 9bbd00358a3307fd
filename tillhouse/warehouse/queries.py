"""Standalone jobs that build each warehouse table in a scratch lake and return it as stored."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.history import build_change_records, diff_history
from tillhouse.operators.joins import join_as_of
from tillhouse.periods import FIRST_DAY, LAST_DAY, LOAD_DAYS
from tillhouse.sources.inputs import read_input
from tillhouse.storage.lake import Lake
from tillhouse.warehouse import bronze, fact, orders, quality
from tillhouse.warehouse.master_data import CUSTOMERS, PRODUCTS, Entity, get_load_times
from tillhouse.warehouse.star import (
    ArchiveStarSchema,
    open_star_schema,
    split_recent_loads,
)

# Order loads are applied in two batches: the bulk of the archive, then its last week.
_LAST_WEEK = timedelta(days=7)

_LOAD_AUDIT_COLUMNS = ("_batch_id", "_ingested_at")


def ingest_currency_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid rate document into bronze, with direct and inverse rates."""
    lake = Lake.scratch(spark)
    bronze.load_rates(lake, read_input(spark, data_dir, "rate_documents"), LAST_DAY)
    return lake.bronze_currency.read().drop(*_LOAD_AUDIT_COLUMNS, "_source_name")


def bronze_day_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze orders from all archived loads and reloads, keeping each day's latest load."""
    lake = Lake.scratch(spark)
    earlier, recent = split_recent_loads(
        read_input(spark, data_dir, "order_loads"), _LAST_WEEK
    )
    bronze.replace_order_days(lake, earlier, run="earlier")
    bronze.replace_order_days(lake, recent, run="recent")
    return lake.bronze_orders.read()


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per customer, deduplicated across all archived extracts."""
    return _build_silver_entity(
        CUSTOMERS, read_input(spark, data_dir, "customer_loads")
    )


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned, priced row per product, deduplicated across all archived extracts."""
    return _build_silver_entity(PRODUCTS, read_input(spark, data_dir, "product_loads"))


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, deduplicated order lines, with later loads merged into the stored table."""
    lake = Lake.scratch(spark)
    earlier, recent = split_recent_loads(
        read_input(spark, data_dir, "order_loads"), _LAST_WEEK
    )
    orders.merge_into_silver(lake, earlier, run="earlier")
    orders.merge_into_silver(lake, recent, run="recent")
    return lake.silver_orders.read().drop("_ingested_silver")


def order_lines_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert lines by order and product, so a status change replaces the existing row."""
    target = Lake.scratch(spark).table("silver", "latest_order_lines", "order_date")
    for loads in split_recent_loads(
        read_input(spark, data_dir, "order_loads"), _LAST_WEEK
    ):
        orders.upsert_latest_lines(target, loads)
    return target.read()


def snapshot_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 history of each customer's name, country and segment."""
    return _build_stored_history(
        CUSTOMERS, read_input(spark, data_dir, "customer_loads")
    )


def snapshot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 history of each product's name, category, price and currency."""
    return _build_stored_history(PRODUCTS, read_input(spark, data_dir, "product_loads"))


def snapshot_close_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product history, closing the versions of products removed from the catalogue."""
    loads = read_input(spark, data_dir, "product_loads")
    return _build_stored_history(PRODUCTS, loads, close_missing=True)


def snapshot_late_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer versions that change when the second-newest extract arrives late."""
    target = Lake.scratch(spark).snap_customers
    earlier_loads, latest_load = split_recent_loads(
        read_input(spark, data_dir, "customer_loads")
    )
    initial_loads, delayed_load = split_recent_loads(earlier_loads)
    CUSTOMERS.store_history(target, initial_loads.union(latest_load))
    previous_history = target.read()
    CUSTOMERS.apply_loads(target, delayed_load.union(latest_load))
    return diff_history(
        previous_history, target.read(), CUSTOMERS.key, CUSTOMERS.tracked
    )


def customer_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive customer extracts."""
    loads = read_input(spark, data_dir, "customer_loads")
    changes = build_change_records(
        CUSTOMERS.sightings(loads),
        CUSTOMERS.key,
        CUSTOMERS.tracked,
        get_load_times(loads),
    )
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    value_columns = [
        F.col(side)[name].alias(f"{side}_{name.removeprefix('customer_')}")
        for side in ("old", "new")
        for name in CUSTOMERS.tracked
    ]
    return changes.select(
        "customer_id",
        F.col("seen_at").alias("changed_at"),
        change_type.alias("change_type"),
        *value_columns,
    )


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension, with one row and surrogate key per version."""
    target = Lake.scratch(spark).dim_customer
    target.replace(ArchiveStarSchema(spark, data_dir).dim_customer)
    return target.read()


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, with one row and surrogate key per version."""
    target = Lake.scratch(spark).dim_product
    target.replace(ArchiveStarSchema(spark, data_dir).dim_product)
    return target.read()


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table at current rates, then reload the last order day and merge it by key."""
    lake = Lake.scratch(spark)
    archive = ArchiveStarSchema(spark, data_dir)
    loads = archive.order_loads
    fact_lines = fact.build_fact_with_load_time(
        orders.deduplicate_lines_by_day(loads), archive.rates
    )
    lake.fact.replace(fact_lines, rebalance=False)
    last_day = max(
        (date.fromisoformat(day) for (day,) in lake.fact.partitions()), default=LAST_DAY
    )
    is_last_day = F.col("order_ts") >= last_day.isoformat()
    fact.merge_into_fact(
        lake,
        orders.deduplicate_lines(loads.filter(is_last_day)),
        archive.rates,
        [last_day],
    )
    return lake.fact.read().select(*fact.COLUMNS)


def fact_quality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each data quality check on the fact table."""
    return _fact_test_records(spark, data_dir, quality.TEST_RESULTS)


def fact_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that fail the fact table's data quality checks, with their row counts."""
    return _fact_test_records(spark, data_dir, quality.TEST_FAILURES)


def dimension_quality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each data quality check on the two dimensions."""
    lake = Lake.scratch(spark)
    quality.check_dimensions(lake, open_star_schema(spark, data_dir), run="archive")
    return lake.audit(quality.TEST_RESULTS).read("archive")


def fact_version_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's customer and product surrogate keys as of its order time."""
    star = open_star_schema(spark, data_dir)
    lines = star.silver_orders
    lines = join_as_of(
        lines, star.dim_product, "product_id", "order_ts", ["product_sk"]
    )
    lines = join_as_of(
        lines, star.dim_customer, "customer_id", "order_ts", ["customer_sk"]
    )
    return lines.select(orders.KEY, "order_ts", "customer_sk", "product_sk")


def rate_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a rate for each currency and day, forward-filled over failed and missing fetches."""
    return fact.daily_rates(read_input(spark, data_dir, "rate_documents"))


def fact_at_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each order line at its order date's rate, regardless of when the job runs."""
    archive = ArchiveStarSchema(spark, data_dir)
    lines = archive.silver_orders.select(
        orders.KEY,
        "order_date",
        "currency_code",
        "quantity",
        F.col("unit_price").alias("original_unit_price"),
    )
    daily_rates = fact.daily_rates(archive.rate_documents)
    return fact.with_daily_rate(
        lines, daily_rates, "original_unit_price", "unit_price_azn"
    )


def _fact_test_records(
    spark: SparkSession, data_dir: str, audit_table: str
) -> DataFrame:
    lake = Lake.scratch(spark)
    star = open_star_schema(spark, data_dir)
    # Every id in the dimension has a current version, and current versions are cheaper to derive.
    quality.check_fact(lake, star.fact, star.customers, run="archive")
    return lake.audit(audit_table).read("archive").drop("table_name")


def _build_silver_entity(entity: Entity, loads: DataFrame) -> DataFrame:
    lake = Lake.scratch(loads.sparkSession)
    entity.store_silver(lake, loads, run="archive")
    return entity.tables(lake).silver.read().drop("_ingested_silver")


def _build_stored_history(
    entity: Entity, loads: DataFrame, close_missing: bool = False
) -> DataFrame:
    target = entity.tables(Lake.scratch(loads.sparkSession)).history
    earlier_loads, latest_load = split_recent_loads(loads)
    entity.store_history(target, earlier_loads, close_missing)
    entity.apply_loads(target, latest_load, close_missing)
    return target.read()

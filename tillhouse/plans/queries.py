"""Query entry points that run each multi-stage job on a scratch lake."""

from datetime import datetime, time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import run_in_parallel
from tillhouse.functions.dates import month_start, timestamp_ntz_literal
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.merge import collect_distinct_days
from tillhouse.periods import FIRST_DAY, LAST_DAY, LOAD_DAYS
from tillhouse.plans import compaction, erasure, registry
from tillhouse.plans.publishing import publish_passing_days
from tillhouse.plans.purge import purge_withdrawn
from tillhouse.plans.rebuild import rebuild_lake
from tillhouse.plans.summaries import RevenueSummary
from tillhouse.reports.revenue import revenue_by_month
from tillhouse.sources.inputs import read_input
from tillhouse.storage.lake import Lake, row_counts
from tillhouse.storage.scratch import materialize, scratch_path
from tillhouse.storage.table import Table
from tillhouse.warehouse import bronze, declared_tests, fact, orders, quality
from tillhouse.warehouse.labels import build_category_lookup, with_current_labels
from tillhouse.warehouse.master_data import CUSTOMERS, ENTITIES
from tillhouse.warehouse.star import (
    ArchiveStarSchema,
    StoredStarSchema,
    open_star_schema,
)

_LANDED_DAYS = LOAD_DAYS[:2]
_SHIPMENTS = registry.Source(
    "bronze_shipments", "json", "shipments.json", own_fields=True
)
_ORDERS_FIRST = ("bronze", "silver_orders", "gold", "silver", "snapshot", "gold")


def history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from the archive and return row and distinct id counts per table."""
    lake = Lake.scratch(spark)
    archive = ArchiveStarSchema(spark, data_dir)
    rebuild_lake(
        lake, archive.order_loads, *map(archive.loads, ENTITIES), archive.rates
    )
    table_counts = [
        table.read().select(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(id_column).alias("id_count"),
        )
        for table, id_column in lake.modelled_tables().items()
    ]
    return reduce(DataFrame.union, table_counts)


def purge_withdrawn_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge and return the silver lines that are missing from their day's latest reload."""
    lake = Lake.scratch(spark)
    loads = read_input(spark, data_dir, "order_loads")
    latest_loads, _ = run_in_parallel(
        spark,
        lambda: bronze.newest_loads(loads),
        lambda: orders.replace_silver(lake, loads),
    )
    reloads = bronze.filter_to_loads(loads, latest_loads.filter("reloaded"))
    return purge_withdrawn(lake, reloads).drop("_ingested_silver")


def publish_tested_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish passing days and return each day's quality results and published row count."""
    lake = Lake.scratch(spark)
    star = open_star_schema(spark, data_dir)
    results = publish_passing_days(lake, star.fact, star.customers)
    published_counts = lake.published_fact.read().groupBy("order_date").count()
    published_counts = published_counts.withColumnRenamed("count", "published_rows")
    return results.join(published_counts, "order_date", "left").fillna(
        {"published_rows": 0}
    )


def monthly_revenue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue summary rows of each monthly refresh, including late-data restatements."""
    summary = RevenueSummary(Lake.scratch(spark))
    archive = ArchiveStarSchema(spark, data_dir)
    loads = archive.order_loads
    rates = materialize(archive.rates, "rates")
    refreshes = []
    for month in sorted(collect_distinct_days(loads, month_start("_ingested_at"))) or [
        FIRST_DAY
    ]:
        start = timestamp_ntz_literal(datetime.combine(month, time.min))
        end = start + F.make_ym_interval(months=F.lit(1))
        loaded_at = F.col("_ingested_at")
        summary.add_loads(loads.filter((loaded_at >= start) & (loaded_at < end)), rates)
        refreshes.append(summary.refresh(month))
    return reduce(DataFrame.union, refreshes)


def compact_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a table with separate files per load and return row and file counts per day."""
    table = Lake.scratch(spark).table("bronze", "order_load_log", "order_date")

    def count_files(alias: str) -> DataFrame:
        return (
            compaction.file_sizes(table)
            .groupBy("order_date")
            .agg(F.count("*").alias(alias))
        )

    compaction.append_loads(table, read_input(spark, data_dir, "order_loads"))
    files_before = count_files("files_before")
    compaction.compact(table)
    files_after = count_files("files_after")
    daily_counts = (
        table.read()
        .groupBy("order_date", "_ingested_at", "order_id")
        .count()
        .groupBy("order_date")
        .agg(
            F.sum("count").alias("row_count"),
            F.count_distinct("_ingested_at").alias("load_count"),
            F.count_distinct("order_id").alias("order_count"),
        )
    )
    return join_lookup(
        join_lookup(daily_counts, files_before, ["order_date"]),
        files_after,
        ["order_date"],
    )


def declared_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse and return the result of each test in the declarations file."""
    lake = Lake.scratch(spark)
    archive = ArchiveStarSchema(spark, data_dir)
    tests = declared_tests.WAREHOUSE_TESTS
    rebuild_lake(
        lake, archive.order_loads, *map(archive.loads, ENTITIES), archive.rates, tests
    )
    results = lake.audit(quality.TEST_RESULTS).read(declared_tests.RUN)
    return results.select(
        "table_name", "column_name", "test_name", "failures", "passed"
    )


def erase_departed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted customers' names and count rows and non-null names per table and customer."""
    lake = Lake.scratch(spark)
    loads = read_input(spark, data_dir, "customer_loads")
    run_in_parallel(
        spark,
        lambda: lake.bronze_customers.replace(loads),
        lambda: CUSTOMERS.store_silver(lake, loads, run="archive"),
        lambda: CUSTOMERS.store_history(lake.snap_customers, loads),
    )
    CUSTOMERS.store_dimension(lake)
    erasure.erase_departed(lake)
    active_ids = erasure.present_ids(loads)

    def count_remaining_names(table: Table) -> DataFrame:
        flagged = erasure.with_departed_flag(
            table.read().dropna(subset="customer_id"), active_ids
        )
        customer_id = erasure.cleaned_id(flagged).alias("customer_id")
        return (
            flagged.withColumnRenamed("full_name", "customer_name")
            .groupBy(F.lit(table.name).alias("table_name"), customer_id, "departed")
            .agg(
                F.count("*").alias("row_count"),
                F.count("customer_name").alias("named_rows"),
            )
        )

    return reduce(DataFrame.union, map(count_remaining_names, CUSTOMERS.tables(lake)))

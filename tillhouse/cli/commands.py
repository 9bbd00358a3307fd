"""CLI command handlers. A handler returns False if it ran to completion but found a problem."""

import logging
import sys
from argparse import Namespace
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import discover_queries
from tillhouse.functions.dates import business_now
from tillhouse.plans import compaction, daily, erasure, registry
from tillhouse.plans.export import export_wide, unused_exports
from tillhouse.plans.publishing import publish_passing_days
from tillhouse.plans.purge import purge_withdrawn
from tillhouse.plans.rebuild import rebuild_lake
from tillhouse.plans.run_log import RunLog
from tillhouse.sources.landing import Landing, open_landing
from tillhouse.storage.lake import Lake, row_counts
from tillhouse.storage.table import MissingTableError, Table
from tillhouse.streaming.dimensions import StreamingDimension
from tillhouse.streaming.order_lines import BronzeOrders, StreamingFact, SilverOrders
from tillhouse.streaming.order_metrics import HourlyRevenue, StatusFunnel
from tillhouse.streaming.order_state import OrderState, UnpaidOrders
from tillhouse.streaming.runner import StreamJob
from tillhouse.warehouse import declared_tests, quality
from tillhouse.warehouse.master_data import CUSTOMERS, ENTITIES, PRODUCTS
from tillhouse.warehouse.star import ArchiveStarSchema, StoredStarSchema

log = logging.getLogger(__name__)

STREAM_JOBS: dict[str, Callable[[Lake], StreamJob]] = {
    "bronze-orders": BronzeOrders,
    "silver-orders": SilverOrders,
    "fact-orders": lambda lake: StreamingFact(lake, StoredStarSchema(lake)),
    "hourly-revenue": lambda lake: HourlyRevenue(lake, StoredStarSchema(lake).rates),
    "status-funnel": StatusFunnel,
    "order-state": OrderState,
    "unpaid-orders": UnpaidOrders,
    "customer-dimension": lambda lake: StreamingDimension(lake, CUSTOMERS),
    "product-dimension": lambda lake: StreamingDimension(lake, PRODUCTS),
}


def run_day(spark: SparkSession, args: Namespace) -> bool:
    """Run the pipeline for one day, from landing files to the validated star schema."""
    lake = Lake(spark, args.lake)
    landing = _open_landing_from_args(spark, args)
    return _report_outcomes(
        {args.day: daily.run_day(lake, landing, args.day, _build_run_options(args))}
    )


def backfill(spark: SparkSession, args: Namespace) -> bool:
    """Backfill the incomplete days of a date range in order, resuming any earlier run."""
    lake = Lake(spark, args.lake)
    landing = _open_landing_from_args(spark, args)
    return _report_outcomes(
        daily.backfill(lake, landing, args.first, args.last, _build_run_options(args))
    )


def run_only(spark: SparkSession, args: Namespace) -> None:
    """Run or rerun selected layers or tables for one day, reading other tables as stored."""
    landing = _open_landing_from_args(spark, args) if args.landing else None
    options = daily.RunOptions(args.registry, args.rates_day)
    daily.run_selected(
        Lake(spark, args.lake), args.day, args.selection, landing, options
    )


def rerun_orders(spark: SparkSession, args: Namespace) -> None:
    """Reload one day's orders, using today's exchange rates by default."""
    lake = Lake(spark, args.lake)
    landing = open_landing(spark, args.landing, late_orders=True)
    options = daily.RunOptions(args.registry, args.rates_day or business_now().date())
    daily.load_order_days(lake, landing, [args.day], options)


def ingest(spark: SparkSession, args: Namespace) -> bool:
    """Ingest a registry's sources (default: the core sources) into the bronze layer only."""
    lake = Lake(spark, args.lake)
    landing = _open_landing_from_args(spark, args)
    sources = args.registry or registry.CORE_SOURCES
    with RunLog(lake) as run_log:
        run_log.begin(f"sources of {args.day}")
        outcomes = registry.load_sources(lake, landing, sources, args.day)
    outcomes.show(len(sources), truncate=False)
    return outcomes.filter("outcome != 'loaded'").isEmpty()


def rebuild(spark: SparkSession, args: Namespace) -> bool:
    """Rebuild all silver, history and gold tables from archived loads."""
    archive = ArchiveStarSchema(
        spark, args.archive, args.rates_day or business_now().date()
    )
    extracts = [archive.loads(entity) for entity in ENTITIES]
    passed = rebuild_lake(
        Lake(spark, args.lake), archive.order_loads, *extracts, archive.rates
    )
    return _report_outcomes({"the rebuild": passed})


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job to update its tables from new files in an inbox folder."""
    lake = Lake(spark, args.lake)
    job = STREAM_JOBS[args.job](lake)
    checkpoint = f"{lake.root}/_streams/{args.job}"
    input_stream = job.read_inbox(spark, args.inbox, args.files_per_batch)
    if args.every is None:
        job.catch_up(input_stream, checkpoint)
    else:
        writer = job.writer(input_stream, checkpoint).trigger(
            processingTime=f"{args.every} seconds"
        )
        writer.start().awaitTermination()


def check(spark: SparkSession, args: Namespace) -> bool:
    """Run data tests on the fact and dimension tables. Only fact tests affect the exit status."""
    lake = Lake(spark, args.lake)
    star = StoredStarSchema(lake)
    results = lake.audit(quality.TEST_RESULTS)
    with RunLog(lake):
        passed = quality.check_lake(lake, "fact", args.days or None)
        quality.check_dimensions(lake, star, "dimensions")
    results.read("fact").union(results.read("dimensions")).show(truncate=False)
    return passed


def check_declared(spark: SparkSession, args: Namespace) -> bool:
    """Run the data tests declared in a JSON file against any stored tables."""
    lake = Lake(spark, args.lake)
    with RunLog(lake):
        passed = declared_tests.run_declared_tests(lake, args.file)
    lake.audit(quality.TEST_RESULTS).read(declared_tests.RUN).show(
        args.rows, truncate=False
    )
    return passed


def erase_departed(spark: SparkSession, args: Namespace) -> bool:
    """Erase deleted customers' names and list the old folders to delete to complete the erasure."""
    folders_to_delete = erasure.erase_departed(Lake(spark, args.lake))
    for folder in folders_to_delete:
        print(folder)
    return not folders_to_delete


def publish(spark: SparkSession, args: Namespace) -> bool:
    """Publish the daily fact partitions within the failing-row threshold and hold back the rest."""
    lake = Lake(spark, args.lake)
    with RunLog(lake):
        fact = lake.fact.read(args.days or None)
        customers = lake.dim_customer.read()
        outcomes = publish_passing_days(lake, fact, customers, args.max_failing_percent)
    unpublished = outcomes.filter("not published").orderBy("order_date").collect()
    for day, row_count, failing_count, _ in unpublished:
        log.warning(
            "%s is held back: %d of %d rows fail", day, failing_count, row_count
        )
    return not unpublished


def purge(spark: SparkSession, args: Namespace) -> None:
    """Delete order lines that are no longer in the latest bronze load for their day."""
    lake = Lake(spark, args.lake)
    with RunLog(lake):
        deleted = purge_withdrawn(lake, lake.bronze_orders.read(args.days or None))
    deleted.groupBy("reason").count().show()


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the fact table with current dimension attributes, partitioned by month and country."""
    lake = Lake(spark, args.lake)
    export_wide(lake, StoredStarSchema(lake))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact daily partitions that contain many small files."""
    lake = Lake(spark, args.lake)
    daily_tables = {
        table.name: table
        for table in _list_tables(lake)
        if compaction.is_partitioned_by_day(table)
    }
    if unknown := sorted(set(args.tables) - set(daily_tables)):
        raise MissingTableError(
            f"{lake.root} has no table by day named {', '.join(unknown)}"
        )
    with RunLog(lake):
        for name in args.tables or daily_tables:
            log.info(
                "%s: %d days rewritten",
                name,
                len(compaction.compact(daily_tables[name])),
            )


def tables(spark: SparkSession, args: Namespace) -> None:
    """Show the lake's tables and their row counts."""
    stored_tables = _list_tables(Lake(spark, args.lake))
    row_counts(stored_tables).show(len(stored_tables), truncate=False)


def unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List the superseded folders that a retention job may delete while no other job is running."""
    lake = Lake(spark, args.lake)
    stored_tables = _list_tables(lake)
    with RunLog(lake):
        for folders in (
            *map(Table.unused_folders, stored_tables),
            unused_exports(lake),
        ):
            for folder in folders:
                print(folder)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined report, audit, model or job."""
    _write_or_show(discover_queries()[args.name](spark, args.data), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL on the lake's tables, referenced as <table> or datalake.<table>."""
    Lake(spark, args.lake).create_views()
    _write_or_show(
        spark.sql(sys.stdin.read() if args.statement == "-" else args.statement), args
    )


def _open_landing_from_args(spark: SparkSession, args: Namespace) -> Landing:
    options = {"line_breaks": not args.split_csv, "late_orders": args.late_orders}
    return open_landing(spark, args.landing, **options)


def _build_run_options(args: Namespace) -> daily.RunOptions:
    return daily.RunOptions(
        args.registry, args.rates_day, test_whole_fact=not args.test_day_only
    )


def _report_outcomes(outcomes: dict[date | str, bool]) -> bool:
    for run, passed in outcomes.items():
        if passed:
            log.info("%s passed its tests", run)
        else:
            log.warning(
                "%s failed its tests: see the table %s", run, quality.TEST_FAILURES
            )
    return all(outcomes.values())


def _list_tables(lake: Lake) -> list[Table]:
    stored_tables = list(lake.stored_tables().values())
    if not stored_tables:
        raise MissingTableError(f"{lake.root} holds no tables yet")
    return stored_tables


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)

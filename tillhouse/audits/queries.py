"""Predefined audit queries over the input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audits import deliveries, facts, loads
from tillhouse.periods import LOAD_DAYS
from tillhouse.sources.inputs import read_input
from tillhouse.sources.page_chains import PageChains
from tillhouse.storage.lake import Lake
from tillhouse.warehouse.fact import daily_quotes
from tillhouse.warehouse.master_data import CUSTOMERS, PRODUCTS
from tillhouse.warehouse.orders import get_rejected_lines
from tillhouse.warehouse.star import ArchiveStarSchema, open_star_schema


def page_chain_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fetched pages are reachable from page 1, and their pagination order."""
    return PageChains(read_input(spark, data_dir, "order_pages")).roles()


def feed_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each feed's page chain is complete and, if not, where it breaks."""
    return PageChains(read_input(spark, data_dir, "order_pages")).audit()


def feed_orders_not_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed orders that no daily load ingests, with the reason."""
    return deliveries.find_unloaded_orders(
        read_input(spark, data_dir, "order_pages"), LOAD_DAYS
    )


def source_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each field in the CSV and JSON sources to detect schema drift."""
    return deliveries.count_field_presence(
        read_input(spark, data_dir, "csv_files"),
        read_input(spark, data_dir, "order_pages"),
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, padding and case or whitespace variants in bronze string columns."""
    names = ("order_loads", "customer_loads", "product_loads")
    return deliveries.profile_columns(
        {name: read_input(spark, data_dir, name) for name in names}
    )


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redeliveries, missing offsets, malformed and late order messages per partition."""
    return deliveries.audit_topic_delivery(
        read_input(spark, data_dir, "order_messages")
    )


def order_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze order lines quarantined by silver validation, with the reason."""
    lake = Lake.scratch(spark)
    quarantine = lake.quarantine(lake.silver_orders.name)
    quarantine.record(
        "archive", get_rejected_lines(read_input(spark, data_dir, "order_loads"))
    )
    return quarantine.read("archive").drop("_source_name")


def silver_merge_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each load inserted, replaced and retained in silver orders."""
    return loads.build_merge_log(read_input(spark, data_dir, "order_loads"))


def master_row_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer and product rows kept, or dropped for each reason, per extract."""
    archive = ArchiveStarSchema(spark, data_dir)
    customers = loads.count_row_outcomes(CUSTOMERS, archive.loads(CUSTOMERS))
    return customers.union(loads.count_row_outcomes(PRODUCTS, archive.loads(PRODUCTS)))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily bronze row counts with rejected, duplicate and fact row counts."""
    archive = ArchiveStarSchema(spark, data_dir)
    return loads.reconcile(archive.order_loads, archive.fact)


def late_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay in days from order date to first load, to help size the reload window."""
    return loads.compute_arrival_delays(read_input(spark, data_dir, "order_loads"))


def repeated_order_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (order, product) pairs that appear more than once in the fact table."""
    return facts.find_duplicate_order_products(
        open_star_schema(spark, data_dir).silver_orders
    )


def order_header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders double-counted because their lines differ in customer, currency or date."""
    return facts.find_header_conflicts(
        open_star_schema(spark, data_dir).lines_with_repeats
    )


def orphan_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and product IDs referenced by order lines but missing from the dimensions."""
    star = open_star_schema(spark, data_dir)
    return facts.find_orphan_keys(star.fact, star.customers, star.products)


def unaccepted_fact_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unknown statuses and currencies without a valid rate, with affected line counts."""
    star = open_star_schema(spark, data_dir)
    return facts.find_unaccepted_values(star.lines_with_repeats, star.rates)


def exchange_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fetched rate with its trailing median and count the order lines that use it."""
    archive = ArchiveStarSchema(spark, data_dir)
    return facts.detect_rate_anomalies(
        daily_quotes(archive.rate_documents), archive.silver_orders
    )


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with missing or anomalous order volume as candidates for a reload."""
    return facts.detect_volume_anomalies(
        open_star_schema(spark, data_dir).lines_with_repeats
    )

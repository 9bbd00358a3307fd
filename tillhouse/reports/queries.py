"""Query entry points for each report.

``data_dir`` is a directory of input tables. For reports that need only the star schema, it may
also be a lake.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports import baskets, customers, estimates, products, revenue, statuses
from tillhouse.sources.inputs import read_input
from tillhouse.storage.lake import Lake
from tillhouse.warehouse.fact import daily_rates, build_fact_lines
from tillhouse.warehouse.labels import (
    with_category,
    with_current_labels,
    with_labels_as_of,
)
from tillhouse.warehouse.orders import get_latest_lines
from tillhouse.warehouse.star import ArchiveStarSchema, open_star_schema


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and distinct order counts by month, current category and current country."""
    star = open_star_schema(spark, data_dir)
    return revenue.revenue_by_month(
        with_current_labels(star.fact, star.customers, star.products)
    )


def monthly_revenue_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by category and country as of order time."""
    star = open_star_schema(spark, data_dir)
    lines = with_labels_as_of(star.fact, star.dim_customer, star.dim_product)
    return revenue.revenue_by_month(lines)


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders and customers by month, category and country, with all subtotals."""
    star = open_star_schema(spark, data_dir)
    return revenue.revenue_cube(
        with_current_labels(star.fact, star.customers, star.products)
    )


def monthly_aov_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average order value and revenue per month."""
    return revenue.average_order_value(open_star_schema(spark, data_dir).fact)


def net_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue net of cancellations and refunds, using each line's latest state."""
    archive = ArchiveStarSchema(spark, data_dir)
    return revenue.net_revenue(
        build_fact_lines(get_latest_lines(archive.order_loads), archive.rates)
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per country, with trailing-week, month-to-date and prior-week values."""
    star = open_star_schema(spark, data_dir)
    return revenue.daily_trend(star.fact, star.customers)


def currency_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue per currency at order-date and current exchange rates."""
    archive = ArchiveStarSchema(spark, data_dir)
    return revenue.revaluation(archive.fact, daily_rates(archive.rate_documents))


def order_status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct orders seen in each status and their share of all orders."""
    return statuses.status_funnel(open_star_schema(spark, data_dir).lines_with_repeats)


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and duration of status transitions on the order topic."""
    return statuses.status_transitions(read_input(spark, data_dir, "order_messages"))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spend, with their current name and country."""
    star = open_star_schema(spark, data_dir)
    return customers.top_spenders(star.fact, star.customers)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and revenue for cohorts defined by first order month."""
    return customers.cohort_retention(open_star_schema(spark, data_dir).fact)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each purchasing customer from 1 to 5 on recency, frequency and spend."""
    return customers.rfm_scores(
        customers.customer_activity(open_star_schema(spark, data_dir).fact)
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer segment transitions per month."""
    return customers.segment_transitions(open_star_schema(spark, data_dir).dim_customer)


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each category and month."""
    star = open_star_schema(spark, data_dir)
    return products.best_sellers(star.fact, star.products)


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sold products by revenue and classify them as A, B or C."""
    return products.abc_revenue_classes(open_star_schema(spark, data_dir).fact)


def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each list price change, with the units sold in the two weeks before and after."""
    star = open_star_schema(spark, data_dir)
    return products.price_changes(star.dim_product, star.silver_orders)


def list_price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare charged prices with list prices as of order time, by month and category."""
    star = open_star_schema(spark, data_dir)
    return products.price_variance(star.fact, star.dim_product, star.rates)


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products that are bought together, with support and lift."""
    return baskets.pair_affinity(open_star_schema(spark, data_dir).lines_with_repeats)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product sets of any size that are frequently ordered together."""
    return baskets.bundle_candidates(
        open_star_schema(spark, data_dir).lines_with_repeats
    )


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers by category and month from stored daily sketches."""
    star = open_star_schema(spark, data_dir)
    summary_table = Lake.scratch(spark).table("gold", "daily_reach", "order_month")
    estimates.store_daily_reach(
        summary_table, with_category(star.silver_orders, star.products)
    )
    return estimates.monthly_reach(summary_table.read())


def approx_rolling_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers over trailing 7-day and 30-day windows for each day."""
    return estimates.rolling_customers(
        open_star_schema(spark, data_dir).lines_with_repeats
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per month."""
    return estimates.order_value_quantiles(open_star_schema(spark, data_dir).fact)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer and product ids that occur in at least 0.5% of bronze order lines."""
    loads = read_input(spark, data_dir, "order_loads")
    return estimates.hot_keys(loads, ["customer_id", "product_id"])

"""Predefined queries for each model. Forecasts and recommendations use December 2025 holdouts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.learning import demand, identity, missing_labels, recommendations
from tillhouse.reports.customers import customer_activity
from tillhouse.sources.inputs import read_input
from tillhouse.warehouse.labels import with_category
from tillhouse.warehouse.star import open_star_schema

HOLDOUT_MONTH_START = date(2025, 12, 1)
HOLDOUT_FORTNIGHT_START = date(2025, 12, 18)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids by matching name and signup date, following links across name changes."""
    return identity.group_exact_matches(read_input(spark, data_dir, "customer_loads"))


def fuzzy_customer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customers by fuzzy name matching and propose a master record for each."""
    return identity.build_master_records(read_input(spark, data_dir, "customer_loads"))


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily units per category for the two-week holdout, alongside actual sales."""
    star = open_star_schema(spark, data_dir)
    order_lines = with_category(star.silver_orders, star.products)
    return demand.forecast_units(order_lines, HOLDOUT_FORTNIGHT_START, horizon_days=14)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer, training on all orders before the holdout month."""
    order_lines = open_star_schema(spark, data_dir).lines_with_repeats
    return recommendations.recommend(
        order_lines.filter(F.col("order_date") < HOLDOUT_MONTH_START)
    )


def missing_segment_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a segment for every customer, training on the orders of labelled customers."""
    star = open_star_schema(spark, data_dir)
    return missing_labels.predict_segments(star.customers, star.silver_orders)


def missing_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product, training on the names of labelled products."""
    return missing_labels.predict_categories(open_star_schema(spark, data_dir).products)

"""Queries that replay archived input through each streaming job, restarting partway through."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.lake import Lake
from tillhouse.streaming.dimensions import StreamingDimension
from tillhouse.streaming.order_lines import BronzeOrders, StreamingFact, SilverOrders
from tillhouse.streaming.order_metrics import HourlyRevenue, StatusFunnel
from tillhouse.streaming.order_state import OrderState, UnpaidOrders
from tillhouse.streaming.runner import replay
from tillhouse.warehouse.master_data import CUSTOMERS
from tillhouse.warehouse.star import ArchiveStarSchema


def stream_bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order topic exactly once, sending malformed messages to a dead-letter table."""
    return replay(spark, BronzeOrders(Lake.scratch(spark)), data_dir)


def stream_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the topic's order lines and upsert them into silver orders."""
    return replay(spark, SilverOrders(Lake.scratch(spark)), data_dir)


def stream_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the topic's order lines with converted prices and the current country and category."""
    return replay(
        spark,
        StreamingFact(Lake.scratch(spark), ArchiveStarSchema(spark, data_dir)),
        data_dir,
    )


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate paid revenue by hour and currency, including late-arriving lines."""
    rates = ArchiveStarSchema(spark, data_dir).rates
    return replay(spark, HourlyRevenue(Lake.scratch(spark), rates), data_dir)


def stream_status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact order status funnel counts from the topic."""
    return replay(spark, StatusFunnel(Lake.scratch(spark)), data_dir)


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's current state after applying all of the topic's updates and deletes."""
    return replay(spark, OrderState(Lake.scratch(spark)), data_dir)


def stream_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that were neither paid nor cancelled within an hour of creation."""
    return replay(spark, UnpaidOrders(Lake.scratch(spark)), data_dir)


def stream_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension incrementally from micro-batches of bronze customer rows."""
    return replay(spark, StreamingDimension(Lake.scratch(spark), CUSTOMERS), data_dir)

"""Revenue reports over time. Order lines of every status are included unless noted otherwise."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import (
    AMOUNT_TYPE,
    line_amount,
    zero_if_null,
    rounded_ratio,
    sum_amounts,
)
from tillhouse.operators.calendar import fill_calendar
from tillhouse.operators.cube import cube_with_distinct_counts
from tillhouse.warehouse.fact import with_daily_rate
from tillhouse.warehouse.labels import with_country


def order_month() -> Column:
    """Return ``order_date`` truncated to the first day of the month."""
    return month_start("order_date").alias("order_month")


def revenue_by_month(enriched_fact_df: DataFrame) -> DataFrame:
    """Aggregate revenue and distinct orders by month, category and country.

    Results are sorted by month, then revenue, both descending.
    """
    return (
        enriched_fact_df.groupBy(order_month(), "category", "country_code")
        .agg(
            sum_amounts(line_amount()).alias("total_revenue_azn"),
            F.count_distinct("order_id").alias("total_orders"),
        )
        .orderBy(
            F.desc_nulls_first("order_month"), F.desc_nulls_first("total_revenue_azn")
        )
    )


def revenue_cube(enriched_fact_df: DataFrame) -> DataFrame:
    """Build a cube of revenue and distinct orders and customers by month, category and country.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (month 4, category 2, country 1), which
    distinguishes subtotals from groups with null keys.
    """
    dimensions = ("order_month", "category", "country_code")
    lines_df = enriched_fact_df.select(
        "*", order_month(), line_amount().alias("total_revenue_azn")
    )
    distinct_counts = {"total_orders": "order_id", "total_customers": "customer_id"}
    return cube_with_distinct_counts(
        lines_df, dimensions, distinct_counts, summed="total_revenue_azn"
    )


def order_amounts(fact_df: DataFrame) -> DataFrame:
    """Return each order's ``amount`` per month, or null if none of its lines has a price."""
    return fact_df.groupBy(order_month(), "order_id").agg(
        sum_amounts(line_amount()).alias("amount")
    )


def average_order_value(fact_df: DataFrame) -> DataFrame:
    """Return monthly revenue and the average value of priced orders, latest month first."""
    return (
        order_amounts(fact_df)
        .groupBy("order_month")
        .agg(
            rounded_ratio(F.sum("amount"), F.count("amount")).alias(
                "average_order_value_azn"
            ),
            sum_amounts("amount").alias("total_monthly_revenue_azn"),
        )
        .orderBy(F.desc("order_month"))
    )


def net_revenue(latest_fact_df: DataFrame) -> DataFrame:
    """Return monthly revenue net of cancellations and refunds.

    The input must have one row per order and product.
    """

    def sum_for_status(status: str) -> Column:
        return zero_if_null(
            F.sum(F.when(F.col("order_status") == status, line_amount()))
        )

    gross = zero_if_null(F.sum(line_amount()))
    cancelled = sum_for_status("CANCELLED")
    refunded = sum_for_status("REFUNDED")
    return latest_fact_df.groupBy(order_month()).agg(
        gross.alias("gross_azn"),
        cancelled.alias("cancelled_azn"),
        refunded.alias("refunded_azn"),
        (gross - cancelled - refunded).cast(AMOUNT_TYPE).alias("net_azn"),
        F.count_if(F.isnull("unit_price_azn")).alias("unpriced_lines"),
    )


def daily_trend(fact_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Return daily revenue by country with a 7-day rolling sum, month-to-date sum and 7-day lag."""
    grouped = with_country(fact_df, customers_df).groupBy("country_code", "order_date")
    daily_df = grouped.agg(F.sum(line_amount()).alias("revenue_azn"))
    country_window = Window.partitionBy("country_code").orderBy("order_date")
    month_window = Window.partitionBy(
        "country_code", month_start("order_date")
    ).orderBy("order_date")
    total = F.sum("revenue_azn")
    return (
        fill_calendar(daily_df, "order_date", groups=["country_code"])
        .withColumn("revenue_azn", zero_if_null("revenue_azn"))
        .withColumn("trailing_week_azn", total.over(country_window.rowsBetween(-6, 0)))
        .withColumn("month_to_date_azn", total.over(month_window))
        .withColumn("week_before_azn", F.lag("revenue_azn", 7).over(country_window))
    )


def revaluation(fact_df: DataFrame, rate_calendar_df: DataFrame) -> DataFrame:
    """Compare revenue at current and order-date exchange rates, by month and currency.

    Only lines that have both prices are compared.
    """
    lines_df = with_daily_rate(
        fact_df, rate_calendar_df, "original_unit_price", "daily_price_azn"
    )
    has_both_prices = F.isnotnull("daily_price_azn") & F.isnotnull("unit_price_azn")
    daily_rate_revenue = zero_if_null(
        F.sum(F.when(has_both_prices, line_amount("daily_price_azn")))
    )
    current_rate_revenue = zero_if_null(F.sum(F.when(has_both_prices, line_amount())))
    return lines_df.groupBy(order_month(), "currency_code").agg(
        sum_amounts(line_amount("original_unit_price")).alias("original_amount"),
        F.count_if(~has_both_prices).alias("skipped_lines"),
        daily_rate_revenue.alias("daily_rate_azn"),
        current_rate_revenue.alias("current_rate_azn"),
        (current_rate_revenue - daily_rate_revenue)
        .cast(AMOUNT_TYPE)
        .alias("difference_azn"),
    )

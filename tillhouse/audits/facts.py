"""Audits that detect and quantify data quality issues in the fact table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import REPORTING_CURRENCY, line_amount, sum_amounts
from tillhouse.operators.calendar import aggregate_trailing_days
from tillhouse.warehouse.fact import with_rate
from tillhouse.warehouse.orders import KEY
from tillhouse.warehouse.quality import ACCEPTED_STATUSES

# Columns that should have the same value on every line of an order.
ORDER_HEADER_COLUMNS = ("customer_id", "currency_code", "order_date")


def find_duplicate_order_products(lines: DataFrame) -> DataFrame:
    """Return (order, product) pairs with multiple rows, usually caused by status changes."""
    return (
        lines.groupBy("order_id", "product_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_status").alias("status_count"),
            F.sum("quantity").alias("total_quantity"),
            F.min("order_ts").alias("first_order_ts"),
            F.max("order_ts").alias("last_order_ts"),
        )
        .filter(F.col("line_count") > 1)
    )


def find_header_conflicts(lines: DataFrame) -> DataFrame:
    """Return the min and max of each header column that differs across an order's lines.

    These orders are counted under multiple customers, countries or months.
    """
    min_max_aggs = [
        F.array(F.min(name), F.max(name)).cast("array<string>").alias(name)
        for name in ORDER_HEADER_COLUMNS
    ]
    min_value = F.col("extremes")[0]
    max_value = F.col("extremes")[1]
    return (
        lines.groupBy("order_id")
        .agg(*min_max_aggs)
        .unpivot("order_id", None, "column_name", "extremes")
        .filter(min_value != max_value)
        .withColumns({"least_value": min_value, "greatest_value": max_value})
        .drop("extremes")
    )


def find_orphan_keys(
    fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Return customer and product IDs missing from the dimensions, with the affected revenue."""
    foreign_keys = [
        F.col("customer_id").alias("customer"),
        F.col("product_id").alias("product"),
    ]
    dimension_keys = dim_customer.select(F.lit("customer"), "customer_id").union(
        dim_product.select(F.lit("product"), "product_id")
    )
    join_keys = ["entity", "missing_id"]
    return (
        fact.select("order_date", line_amount().alias("amount"), *foreign_keys)
        .unpivot(["order_date", "amount"], None, *join_keys)
        .groupBy(join_keys)
        .agg(
            F.count("*").alias("line_count"),
            *_date_range_aggs(),
            sum_amounts("amount").alias("revenue_azn"),
        )
        .join(dimension_keys.toDF(*join_keys), join_keys, "left_anti")
    )


def find_unaccepted_values(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Return statuses outside the accepted set and currencies without a positive rate.

    Only lines with an invalid value are shuffled. The input may contain duplicate lines.
    """
    status = F.col("order_status")
    currency = F.col("currency_code")
    bad_status = ~status.isin(*ACCEPTED_STATUSES)
    bad_currency = (currency != REPORTING_CURRENCY) & (F.zeroifnull("rate_to_azn") <= 0)
    id_columns = [KEY, "order_id", "order_date"]
    return (
        with_rate(lines, rates)
        .filter(bad_status | bad_currency)
        .select(
            *id_columns,
            F.when(bad_status, status).alias("order_status"),
            F.when(bad_currency, currency).alias("currency_code"),
        )
        .distinct()
        .unpivot(id_columns, None, "column_name", "bad_value")
        .filter(F.isnotnull("bad_value"))
        .groupBy("column_name", "bad_value")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
            *_date_range_aggs(),
        )
    )


def detect_rate_anomalies(
    quotes: DataFrame, lines: DataFrame, max_percent: int = 25, window_size: int = 7
) -> DataFrame:
    """Classify each daily quote as 'no_rate', 'jump' or 'ok' and count the lines that use it.

    A jump deviates by more than ``max_percent`` from the median of the previous ``window_size``
    quotes. Lines in the reporting currency need no conversion, so they are not counted.
    """
    currency_window = Window.partitionBy("currency_code").orderBy("quoted_on")
    previous_rates = F.sort_array(
        F.collect_list("rate_to_azn").over(
            currency_window.rowsBetween(-window_size, -1)
        )
    )
    rate = F.zeroifnull("rate_to_azn")
    median_rate = F.col("usual_rate")
    alert = (
        F.when(rate == 0, "no_rate")
        .when(F.abs(rate - median_rate) * 100 > median_rate * max_percent, "jump")
        .otherwise("ok")
    )
    middle_rates = [
        F.get("earlier", F.shiftright(F.size("earlier") - offset, 1))
        for offset in (0, 1)
    ]
    foreign_currency_lines = lines.filter(F.col("currency_code") != REPORTING_CURRENCY)
    join_keys = ["currency_code", "quoted_on"]
    return (
        quotes.withColumn("earlier", previous_rates)
        .withColumn(
            "usual_rate",
            ((middle_rates[0] + middle_rates[1]) / 2).cast("decimal(19,7)"),
        )
        .select(*join_keys, "rate_to_azn", median_rate, alert.alias("alert"))
        .join(
            _count_lines_per_quote(quotes.select(join_keys), foreign_currency_lines),
            join_keys,
        )
    )


def detect_volume_anomalies(lines: DataFrame, lookback_days: int = 14) -> DataFrame:
    """Classify each day's order count as 'missing', 'low', 'high' or 'ok'.

    The baseline is the median order count of the previous ``lookback_days`` days.
    """
    daily_counts = lines.groupBy("order_date").agg(
        F.count_distinct("order_id").alias("orders")
    )
    orders, age = F.zeroifnull("orders"), F.col("age")
    trailing_stats = aggregate_trailing_days(
        daily_counts,
        "order_date",
        lookback_days,
        F.max(F.when(age == 0, orders)).alias("order_count"),
        F.when(F.max(age) == lookback_days, F.median(F.when(age > 0, orders))).alias(
            "typical_count"
        ),
    )
    order_count = F.col("order_count")
    median_count = F.col("typical_count")
    return trailing_stats.withColumn(
        "alert",
        F.when(order_count == 0, "missing")
        .when(order_count * 2 < median_count, "low")
        .when(order_count > median_count * 2, "high")
        .otherwise("ok"),
    )


def _count_lines_per_quote(quotes: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the lines in each quote's currency from the quote date until the next quote."""
    daily_counts = lines.groupBy("currency_code", "order_date").count()
    currency_window = Window.partitionBy("currency_code").orderBy(
        F.coalesce("quoted_on", "order_date")
    )
    return (
        quotes.unionByName(daily_counts, allowMissingColumns=True)
        .select(
            "currency_code",
            F.max("quoted_on").over(currency_window).alias("quoted_on"),
            "count",
        )
        .groupBy("currency_code", "quoted_on")
        .agg(F.zeroifnull(F.sum("count")).alias("line_count"))
    )


def _date_range_aggs() -> list[Column]:
    day = F.col("order_date")
    return [F.min(day).alias("first_order_date"), F.max(day).alias("last_order_date")]

"""Product reports: best sellers, ABC revenue classes and list price analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import (
    AMOUNT_TYPE,
    line_amount,
    rounded_ratio,
    sum_amounts,
)
from tillhouse.operators.joins import join_lookup, join_as_of
from tillhouse.operators.running import sum_preceding, with_running_aggregates
from tillhouse.reports.revenue import order_month
from tillhouse.storage.scratch import materialize
from tillhouse.warehouse.fact import convert

CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95
DISCOUNT_BELOW_PERCENT = 90


def best_sellers(fact: DataFrame, products: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top products by revenue for each month and current category."""
    sales = (
        fact.filter(F.isnotnull("unit_price_azn"))
        .groupBy(order_month(), "product_id")
        .agg(
            sum_amounts(line_amount()).alias("revenue_azn"),
            F.sum("quantity").alias("units"),
        )
    )
    group_keys = ("order_month", "category")
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("revenue_azn"), "product_id"
    )
    return (
        join_lookup(sales, products, ["product_id"])
        .withColumn("product_rank", F.row_number().over(rank_window))
        .filter(F.col("product_rank") <= top_n)
        .select(
            *group_keys,
            "product_rank",
            "product_id",
            "product_name",
            "revenue_azn",
            "units"
        )
    )


def abc_revenue_classes(fact: DataFrame) -> DataFrame:
    """Rank sold products by revenue and classify them as A, B or C.

    A product's class is based on the cumulative revenue share of the products ranked above it.
    """
    revenue = F.col("revenue_azn")
    by_product = fact.filter(F.isnotnull("unit_price_azn")).groupBy("product_id")
    sales = materialize(
        by_product.agg(sum_amounts(line_amount()).alias("revenue_azn")), "product-sales"
    )
    total = F.lit(sales.agg(F.sum(revenue)).first()[0]).cast(AMOUNT_TYPE)
    ranked = with_running_aggregates(
        sales,
        groups=[],
        order=[revenue.desc(), "product_id"],
        products_before=sum_preceding(F.lit(1)),
        revenue_before=sum_preceding(revenue),
    )
    preceding_revenue = F.col("revenue_before")
    return ranked.select(
        "product_id",
        revenue,
        (F.col("products_before") + 1).alias("revenue_rank"),
        (preceding_revenue + revenue).cast(AMOUNT_TYPE).alias("cumulative_azn"),
        F.when(preceding_revenue * 100 < total * CLASS_A_PERCENT, "A")
        .when(preceding_revenue * 100 < total * CLASS_B_PERCENT, "B")
        .otherwise("C")
        .alias("revenue_class"),
    )


def price_changes(
    history: DataFrame, lines: DataFrame, window_days: int = 14
) -> DataFrame:
    """Return same-currency list price changes, with units sold in the days before and after."""
    version_window = Window.partitionBy("product_id").orderBy("valid_from")
    previous = F.lag(F.struct("unit_price", "currency_code")).over(version_window)
    old_price = F.col("previous.unit_price")
    new_price = F.col("unit_price")
    changes = materialize(
        history.withColumn("previous", previous)
        .filter(
            (old_price != new_price)
            & F.col("currency_code").eqNullSafe(F.col("previous.currency_code"))
        )
        .select(
            "product_id",
            F.col("valid_from").alias("changed_at"),
            "currency_code",
            old_price.alias("old_price"),
            new_price.alias("new_price"),
            rounded_ratio((new_price - old_price) * 100, old_price).alias("change_pct"),
        ),
        "price-changes",
    )
    change_keys = ["product_id", "changed_at"]
    sold_at = F.col("order_ts")
    changed_at = F.col("changed_at")
    interval = F.make_dt_interval(F.lit(window_days))
    in_window = (sold_at >= changed_at - interval) & (sold_at < changed_at + interval)
    units = (
        join_lookup(
            lines, changes.select(change_keys), ["product_id"], "inner", where=in_window
        )
        .groupBy(change_keys)
        .agg(
            F.sum(F.when(sold_at < changed_at, F.col("quantity"))).alias(
                "units_before"
            ),
            F.sum(F.when(sold_at >= changed_at, F.col("quantity"))).alias(
                "units_after"
            ),
        )
    )
    return changes.join(units, change_keys, "left").fillna(
        {"units_before": 0, "units_after": 0}
    )


def price_variance(
    fact: DataFrame, dim_product: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compare charged prices with list prices as of order time, for lines that have both."""
    list_prices = convert(dim_product, rates, "unit_price", "list_price")
    is_discounted = (
        F.col("unit_price_azn") * 100 < F.col("list_price") * DISCOUNT_BELOW_PERCENT
    )
    list_amount = sum_amounts(line_amount("list_price"))
    charged_amount = sum_amounts(line_amount())
    return (
        join_as_of(
            fact, list_prices, "product_id", "order_ts", ["category", "list_price"]
        )
        .filter(F.isnotnull("list_price") & F.isnotnull("unit_price_azn"))
        .groupBy(order_month(), "category")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_discounted).alias("discounted_lines"),
            list_amount.alias("list_amount_azn"),
            charged_amount.alias("charged_amount_azn"),
            (charged_amount - list_amount).cast(AMOUNT_TYPE).alias("variance_azn"),
        )
    )

"""Market basket analysis: products that are frequently ordered together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.itemsets import frequent_pairs, frequent_itemsets
from tillhouse.operators.joins import join_lookup
from tillhouse.storage.scratch import materialize


def pair_affinity(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that appear in at least ``min_orders`` orders, with their lift."""
    basket_items, basket_count = _build_baskets(lines)
    item_counts = basket_items.groupBy("item").count()
    pairs = frequent_pairs(basket_items, min_orders).toDF(
        "product_a", "product_b", "pair_orders"
    )
    pairs = join_lookup(pairs, item_counts.toDF("product_a", "orders_a"), ["product_a"])
    pairs = join_lookup(pairs, item_counts.toDF("product_b", "orders_b"), ["product_b"])
    denominator = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.withColumn(
        "lift", F.col("pair_orders").cast("double") * basket_count / denominator
    )


def bundle_candidates(
    lines: DataFrame, min_orders: int = 5, support_divisor: int = 5000
) -> DataFrame:
    """Return product sets with at least ``min_orders`` orders and ``1 / support_divisor`` support.

    The relative support threshold also bounds the number of candidate products at any data size.
    """
    basket_items, basket_count = _build_baskets(lines)
    min_support_count = (basket_count + support_divisor - 1) // support_divisor
    return frequent_itemsets(basket_items, max(min_orders, min_support_count)).select(
        F.col("items").alias("product_ids"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("order_count"),
    )


def _build_baskets(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct (basket, item) pairs, excluding empty ids, and the basket count."""
    valid_lines = lines.filter((F.col("order_id") != "") & (F.col("product_id") != ""))
    basket_items = valid_lines.select(
        F.col("order_id").alias("basket"), F.col("product_id").alias("item")
    )
    basket_items = materialize(basket_items.distinct(), "baskets")
    return basket_items, basket_items.select("basket").distinct().count()

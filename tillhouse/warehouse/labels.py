"""Join order lines to their dimensions. Unmatched lines are kept, with null attributes."""

from pyspark.sql import DataFrame

from tillhouse.operators.joins import broadcast_if_small, join_lookup, join_as_of
from tillhouse.storage.scratch import materialize


def build_category_lookup(products: DataFrame) -> DataFrame:
    """Build the category lookup, materialized so the broadcast decision uses its actual size."""
    return broadcast_if_small(
        materialize(products.select("product_id", "category"), "categories")
    )


def with_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add the current ``category`` of each line's product."""
    return join_lookup(lines, products.select("product_id", "category"), ["product_id"])


def with_country(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the current ``country_code`` of each line's customer."""
    return join_lookup(
        lines, customers.select("customer_id", "country_code"), ["customer_id"]
    )


def with_current_labels(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add the current ``country_code`` and ``category``."""
    return with_category(with_country(lines, customers), products)


def with_labels_as_of(
    lines: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Add the ``country_code`` and ``category`` that were valid at order time."""
    lines = join_as_of(lines, dim_customer, "customer_id", "order_ts", ["country_code"])
    return join_as_of(lines, dim_product, "product_id", "order_ts", ["category"])

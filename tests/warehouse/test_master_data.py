"""Tests for customer and product deduplication and for the SCD2 history built from extracts."""

from datetime import datetime
from hashlib import md5

import pytest

from tests.helpers import assert_rows_equal, customer_row, make_df, product_row
from tillhouse.operators.joins import join_as_of
from tillhouse.warehouse.master_data import CUSTOMERS, OPEN_VALID_TO, PRODUCTS

T1, T2, T3, T4 = (datetime(2025, month, 1, 4) for month in (1, 2, 3, 4))

# P1 changes and then reverts; P2 drops out of the extracts and reappears unchanged.
EXTRACTS = [
    [product_row(T1), product_row(T1, product_id="P2")],
    [product_row(T2, unit_price="5.0", category=None)],
    [product_row(T3, category=None), product_row(T3, product_id="P2")],
    [product_row(T4)],
]
FIRST_PRODUCT_VERSIONS = [
    ("P1", "Kitchen", T1, T2),
    ("P1", None, T2, T4),
    ("P1", "Kitchen", T4, None),
]


@pytest.fixture
def extracts(spark):
    def make_extracts(*indices: int):
        return make_df(
            spark, "product_loads", [row for i in indices for row in EXTRACTS[i]]
        )

    return make_extracts


def read_versions(table):
    return table.read().select("product_id", "category", "valid_from", "valid_to")


def test_null_signup_date_ranks_first_and_invalid_date_is_quarantined(spark, lake):
    rows = [
        customer_row(T2, full_name="dated", signup_date="31.12.2030"),
        customer_row(
            T1, full_name=" undated ", signup_date=None, country=" United States"
        ),
        customer_row(T3, full_name="unreadable", signup_date="30.02.2024"),
        customer_row(customer_id=None),
    ]
    CUSTOMERS.store_silver(lake, make_df(spark, "customer_loads", rows), "run")
    silver = lake.silver_customers.read().select(
        "customer_name", "country_code", "customer_segment"
    )
    assert_rows_equal(silver, [("undated", "US", "PREMIUM")])
    assert_rows_equal(
        lake.quarantine("silver_customers").read().select("full_name"),
        [("unreadable",)],
    )


def test_marked_duplicates_rank_last_and_invalid_price_on_top_row_drops_product(spark):
    rows = [
        product_row(T1, product_name=None),
        product_row(T2, product_name=" Duplicate row"),
        product_row(T1, product_id="P2"),
        product_row(T2, product_id="P2", unit_price="0.004"),
        product_row(T1, product_id="P3", product_name="DUPLICATE ROW"),
    ]
    silver = PRODUCTS.silver(make_df(spark, "product_loads", rows))
    names = silver.select("product_id", "product_name")
    assert_rows_equal(names, [("P1", None), ("P3", "DUPLICATE ROW")])


@pytest.mark.parametrize(
    ("close_missing", "second_product"),
    [
        (False, [("P2", "Kitchen", T1, None)]),
        (True, [("P2", "Kitchen", T1, T2), ("P2", "Kitchen", T3, T4)]),
    ],
)
def test_incremental_loads_build_history_idempotently(
    lake, extracts, close_missing, second_product
):
    PRODUCTS.store_history(lake.snap_products, extracts(0), close_missing)
    for index in (1, 2, 3, 3):
        PRODUCTS.apply_loads(lake.snap_products, extracts(index), close_missing)
    assert_rows_equal(
        read_versions(lake.snap_products), FIRST_PRODUCT_VERSIONS + second_product
    )


def test_late_extract_requires_replaying_later_extracts(lake, extracts):
    PRODUCTS.store_history(lake.snap_products, extracts(0, 2, 3))
    with pytest.raises(ValueError, match="later loads"):
        PRODUCTS.apply_loads(lake.snap_products, extracts(1))
    PRODUCTS.apply_loads(lake.snap_products, extracts(1, 2, 3))
    assert_rows_equal(
        read_versions(lake.snap_products),
        [*FIRST_PRODUCT_VERSIONS, ("P2", "Kitchen", T1, None)],
    )


def test_as_of_join_matches_new_version_at_change_timestamp(spark):
    changed_at = T2.replace(microsecond=120000)
    loads = make_df(
        spark,
        "customer_loads",
        [customer_row(T1), customer_row(changed_at, segment=None)],
    )
    dimension = CUSTOMERS.dimension(CUSTOMERS.history(loads))
    old_sk = md5(b"C1-2025-01-01 04:00:00").hexdigest()
    new_sk = md5(b"C1-2025-02-01 04:00:00.12").hexdigest()
    assert_rows_equal(
        dimension.select("customer_sk", "valid_to", "is_current"),
        [(old_sk, changed_at, False), (new_sk, OPEN_VALID_TO, True)],
    )
    sales = [("C1", datetime(2024, 1, 1)), ("C1", T2), ("C1", changed_at), ("C9", T3)]
    sales_df = make_df(spark, "customer_id string, sold_at timestamp_ntz", sales)
    joined = join_as_of(sales_df, dimension, "customer_id", "sold_at", ["customer_sk"])
    assert_rows_equal(
        joined, [(*sale, key) for sale, key in zip(sales, [None, old_sk, new_sk, None])]
    )

"""Tests for lake rebuilds: scan counts on large tables and persisted data test results."""

import json
from datetime import date

import pytest

from tests.helpers import (
    assert_rows_equal,
    to_multiset,
    customer_row,
    make_df,
    make_order_row,
    product_row,
)
from tillhouse.plans import rebuild
from tillhouse.plans.queries import declared_data_tests
from tillhouse.warehouse import declared_tests, orders, quality

# Synthetic data with duplicate rows, nulls, blanks, unknown IDs and an unknown status.
LOADS = {
    "order_loads": [
        *[
            make_order_row(),
            make_order_row(customer_id="C9", product_id="P9", status="LOST"),
        ]
        * 2,
        make_order_row(customer_id="", status=None),
        make_order_row(order_id=None),
    ],
    "customer_loads": [
        customer_row(customer_id=customer_id)
        for customer_id in ("C1", "C1", "C2", None)
    ],
    "product_loads": [product_row(category=None)],
}


def rebuild_with(lake, *declarations, **overrides) -> bool:
    loads = [
        overrides.get(name, make_df(lake.spark, name, rows))
        for name, rows in LOADS.items()
    ]
    empty_rates_df = make_df(
        lake.spark, "currency_code string, rate_to_azn decimal(18,6)", []
    )
    return rebuild.rebuild_lake(lake, *loads, empty_rates_df, *declarations)


def records(lake) -> list:
    return [
        to_multiset(lake.audit(name).read())
        for name in (quality.TEST_FAILURES, quality.TEST_RESULTS)
    ]


def test_rebuild_scans_orders_once_for_silver_and_once_for_other_tables(
    spark, lake, count_reads
):
    loads_df, rows_read = count_reads(
        make_df(spark, "order_loads", LOADS["order_loads"])
    )
    rebuild_with(lake, order_loads=loads_df)
    assert rows_read.value == 2 * len(LOADS["order_loads"])
    assert_rows_equal(
        lake.silver_orders.read().drop("_ingested_silver"),
        orders.deduplicate_lines(loads_df),
    )


@pytest.mark.parametrize("where", ["true", "customer_id = 'C1'"])
def test_combined_data_test_results_match_separate_runs(lake, tmp_path, where):
    entries = json.loads(declared_tests.WAREHOUSE_TESTS.read_text())
    for entry in entries:
        if entry["column"] == "customer_id":
            entry["where"] = where
    tests_path = tmp_path / "tests.json"
    tests_path.write_text(json.dumps(entries))
    assert not rebuild_with(lake, tests_path)
    combined_records = records(lake)
    quality.check_lake(lake, rebuild.RUN_ID)
    declared_tests.run_declared_tests(lake, tests_path)
    assert records(lake) == combined_records


def test_fact_checks_run_despite_invalid_declarations(lake, tmp_path):
    tests_path = tmp_path / "tests.json"
    tests_path.write_text(
        json.dumps([{"table": "unknown", "column": "id", "test": "unique"}])
    )
    with pytest.raises(declared_tests.InvalidDeclarationError):
        rebuild_with(lake, tests_path)
    assert_rows_equal(
        lake.audit(quality.TEST_RESULTS).read().select("run"), [(rebuild.RUN_ID,)] * 6
    )

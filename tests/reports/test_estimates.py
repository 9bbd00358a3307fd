"""Tests comparing approximate aggregates with exact results on sample, edge-case and empty data."""

from collections import Counter
from datetime import date
from math import ceil, floor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, expected_rows, make_df, write_inputs
from tillhouse.reports import estimates, queries


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request, sample_dir, odd_dir, tmp_path):
    return {"sample": sample_dir, "odd": odd_dir}.get(request.param) or write_inputs(
        tmp_path
    )


def assert_close(estimated, exact) -> None:
    for estimate, count in zip(estimated, exact, strict=True):
        assert estimate == pytest.approx(count, rel=0.05, abs=2)


def test_rolling_customer_estimates_are_within_tolerance(spark, folder):
    estimated_df = queries.approx_rolling_customers(spark, str(folder))
    estimated = {day: counts for day, *counts in estimated_df.collect()}
    exact = {
        day: counts for day, *counts in expected_rows(folder, "exact_rolling_customers")
    }
    assert estimated.keys() == exact.keys()
    for day in exact:
        assert_close(estimated[day], exact[day])


def test_hot_key_estimates_are_within_tolerance(spark, folder):
    loads = pq.read_table(folder / "order_loads.parquet")
    exact_counts = Counter(
        (column, value.strip(" "))
        for column in ("customer_id", "product_id")
        for value in loads[column].drop_null().to_pylist()
    )
    approx_counts = {
        row[:2]: row[2] for row in queries.approx_hot_keys(spark, str(folder)).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * len(loads)
    } <= approx_counts.keys()
    for key, estimate in approx_counts.items():
        assert exact_counts[key] >= 0.004 * len(loads)
        assert abs(estimate - exact_counts[key]) <= 0.001 * len(loads)


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    value = (
        F.when(bucket < 5, "hot")
        .when(bucket < 8, "warm")
        .when(bucket > 300, F.hex("id"))
    )
    df = spark.range(400_000).select(value.alias("key"))
    (hot_key,) = estimates.hot_keys(df, ["key"]).collect()
    assert hot_key.key_value == "hot" and abs(hot_key.approx_rows - 2000) <= 400


def test_hot_keys_with_null_columns_and_empty_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    exprs = ("IF(id < 5, 'a', NULL) AS rare", "IF(id < 0, 'a', NULL) AS never")
    df = spark.range(100, numPartitions=4).selectExpr(*exprs)
    assert_rows_equal(estimates.hot_keys(df, ["rare", "never"]), [("rare", "a", 5)])


def test_store_daily_reach_overwrites_only_reprocessed_dates(spark, lake):
    first_day = date(2026, 1, 1)
    second_day = date(2026, 1, 2)
    summary_table = lake.table("gold", "daily_reach", "order_month")
    schema = "order_date date, category string, order_id string, customer_id string"
    initial_lines = [(first_day, None, "O1", ""), (second_day, "Toys", "O2", "C2")]
    for lines in (initial_lines, [(second_day, None, "O3", "")]):
        estimates.store_daily_reach(summary_table, make_df(spark, schema, lines))
    reach_df = estimates.monthly_reach(summary_table.read())
    assert_rows_equal(reach_df, [(None, first_day, 2, 2, 1), (None, None, 2, 2, 1)])

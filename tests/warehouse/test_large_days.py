"""Tests for the optimizations that keep rebuilds, daily runs and checks cheap on large facts."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_rows_equal, make_df, make_order_row
from tillhouse.warehouse import orders


def test_rebuilt_partition_is_sorted_by_timestamp(spark, lake):
    lines = [
        make_order_row(order_ts=f"2025-11-01T10:{n * 7 % 60:02d}:00")
        for n in range(120)
    ]
    orders.replace_silver(lake, make_df(spark, "order_loads", lines))
    (file,) = lake.silver_orders.read([date(2025, 11, 1)]).inputFiles()
    timestamps = pq.read_table(file, partitioning=None)["order_ts"].to_pylist()
    assert [ts.minute for ts in timestamps] == list(range(60))


def test_deduplicates_lines_with_same_key_and_different_timestamps(spark, lake):
    # Synthetic case: embed timestamps in other fields so both lines concatenate to the same key.
    early = "2025-11-01T10:00:00"
    late = "2025-11-01T11:00:00"
    lines = [
        make_order_row(order_ts=early, status=f"{late}-PAID"),
        make_order_row(customer_id=f"C1-{early}", order_ts=late),
    ]
    orders.replace_silver(lake, make_df(spark, "order_loads", lines))
    assert_rows_equal(lake.silver_orders.read().select("customer_id"), [("C1",)])

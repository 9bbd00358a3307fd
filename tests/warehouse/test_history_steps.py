"""Tests that daily SCD2 snapshots preserve closed-version files and tolerate other writers."""

from datetime import datetime

import pytest

from tests.helpers import assert_rows_equal, customer_row, make_df
from tillhouse.operators import settled_rows
from tillhouse.streaming.dimensions import StreamingDimension
from tillhouse.warehouse.master_data import CUSTOMERS


def make_customer_extract(lake, day: int, segment: str):
    row = customer_row(datetime(2026, 1, day), segment=segment)
    return make_df(lake.spark, "customer_loads", [row]).coalesce(1)


def step(lake, day: int, segment: str, publish: bool = True) -> None:
    lake.silver_customers.replace(
        CUSTOMERS.clean(make_customer_extract(lake, day, segment))
    )
    CUSTOMERS.snapshot_silver(lake, datetime(2026, 1, day))
    if publish:
        CUSTOMERS.store_dimension(lake)


def assert_versions(lake, segments: str) -> None:
    """Assert one version per segment, starting on consecutive days, with only the last current."""
    expected = [
        (segment, day, day == len(segments)) for day, segment in enumerate(segments, 1)
    ]
    columns = ["customer_segment", "day(valid_from)"]
    assert_rows_equal(
        lake.snap_customers.read().selectExpr(*columns, "valid_to IS NULL"), expected
    )
    assert_rows_equal(
        lake.dim_customer.read().selectExpr(*columns, "is_current"), expected
    )


@pytest.fixture
def three_days(lake):
    for day, segment in enumerate("ABC", 1):
        step(lake, day, segment)
    return lake


def test_snapshot_and_correction_do_not_rewrite_closed_versions(three_days):
    tables = three_days.snap_customers, three_days.dim_customer
    settled_folders = [table.folders()[:-1] for table in tables]
    step(three_days, 4, "X")
    step(three_days, 4, "D")
    assert_versions(three_days, "ABCD")
    for table, folders in zip(tables, settled_folders):
        assert folders and table.folders()[:-2] == folders
        assert_rows_equal(
            table.last_writes(1).select("customer_segment"), [("C",), ("D",)]
        )


def test_dimension_catches_up_after_multiple_snapshots_and_compaction(
    three_days, monkeypatch
):
    step(three_days, 4, "D", publish=False)
    step(three_days, 5, "E")
    assert_versions(three_days, "ABCDE")
    settled_writes = len(three_days.snap_customers.folders()) - 1
    monkeypatch.setattr(settled_rows, "MAX_SETTLED_WRITES", settled_writes)
    step(three_days, 6, "F")
    assert_versions(three_days, "ABCDEF")
    assert (
        len(three_days.snap_customers.folders())
        == len(three_days.dim_customer.folders())
        == 2
    )


def test_snapshots_continue_after_another_job_rewrites_either_table(three_days):
    tables = three_days.dim_customer, three_days.snap_customers
    for day, segment, table in zip((4, 5), "DE", tables):
        table.replace(table.read(), table.notes)
        step(three_days, day, segment)
        assert_versions(three_days, "ABCDE"[:day])


def test_snapshots_continue_after_streaming_update(three_days):
    StreamingDimension(three_days, CUSTOMERS).apply(
        make_customer_extract(three_days, 4, "D"), 0
    )
    step(three_days, 5, "E")
    assert_versions(three_days, "ABCDE")

"""Tests for incremental revenue summary loads: scan counts and detection of new order lines."""

from datetime import date, datetime

import pytest

from tests.helpers import assert_rows_equal, make_df, make_order_row
from tillhouse.plans import summaries

NOVEMBER = date(2025, 11, 1)
DECEMBER = date(2025, 12, 1)
LATE_LOADED_AT = datetime(2025, 12, 9)
ON_FIRST = "2025-11-01T10:00:00"
ON_SECOND = "2025-11-02T10:00:00"
LATE_LOAD = [
    make_order_row(LATE_LOADED_AT),
    make_order_row(LATE_LOADED_AT, order_id="O2", unit_price=2.0),
    make_order_row(LATE_LOADED_AT, order_id="O3", order_ts=ON_SECOND, unit_price=1.0),
]


@pytest.fixture
def summary(lake) -> summaries.RevenueSummary:
    return summaries.RevenueSummary(lake)


@pytest.fixture
def no_rates(spark):
    return make_df(spark, "currency_code string, rate_to_azn decimal(18,6)", [])


@pytest.fixture
def add(spark, summary, no_rates):
    return lambda *rows: summary.add_loads(
        make_df(spark, "order_loads", rows), no_rates
    )


def test_load_with_existing_and_new_dates_is_scanned_once(
    spark, summary, add, no_rates, count_reads
):
    add(make_order_row())
    load_df, rows_read = count_reads(make_df(spark, "order_loads", LATE_LOAD))
    summary.add_loads(load_df, no_rates)
    assert_rows_equal(summary.refresh(DECEMBER), [(DECEMBER, NOVEMBER, 8, 3, 3)])
    assert rows_read.value == len(LATE_LOAD)


def test_ignores_empty_invalid_and_duplicate_loads(summary, add):
    add()
    add(make_order_row(order_id=None), make_order_row(order_ts=None))
    assert_rows_equal(summary.refresh(NOVEMBER), [])
    # Synthetic edge cases: blank values and a date in the Julian-to-Gregorian cutover gap.
    edge_case_rows = [
        make_order_row(order_id="", status=None),
        make_order_row(order_ts="1582-10-10T10:00:00"),
    ]
    add(*edge_case_rows, *edge_case_rows)
    add(*edge_case_rows, make_order_row(LATE_LOADED_AT, order_id="", status=""))
    months = (NOVEMBER, date(1582, 10, 1))
    assert_rows_equal(
        summary.refresh(NOVEMBER), [(NOVEMBER, month, 5, 1, 5) for month in months]
    )
    assert_rows_equal(summary.refresh(DECEMBER), [])


@pytest.mark.parametrize("sent_again", [False, True])
def test_deduplicates_lines_with_colliding_keys_across_dates(summary, add, sent_again):
    # Synthetic key collision: embed timestamps in other fields so both lines concatenate to the same key.
    original_values = {"order_ts": ON_FIRST, "status": f"{ON_SECOND}-PAID"}
    colliding_row = make_order_row(
        LATE_LOADED_AT, customer_id=f"C1-{ON_FIRST}", order_ts=ON_SECOND
    )
    add(make_order_row(), make_order_row(**original_values))
    add(
        colliding_row,
        make_order_row(
            datetime(2025, 12, 10), **(original_values if sent_again else {})
        ),
    )
    assert_rows_equal(
        summary.arrivals.read().select("arrival_month"), [(NOVEMBER,)] * 2
    )


def test_load_can_be_retried_after_partial_failure(summary, add, monkeypatch):
    def raise_disk_full(*_args):
        raise OSError("the disk is full")

    add(make_order_row())
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(summaries, "append_unseen", raise_disk_full)
        add(*LATE_LOAD)
    add(*LATE_LOAD)
    assert_rows_equal(summary.refresh(DECEMBER), [(DECEMBER, NOVEMBER, 8, 3, 3)])

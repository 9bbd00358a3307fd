"""Tests for order line validation, key generation, and reloads into bronze and silver."""

from datetime import date, timedelta
from decimal import Decimal
from hashlib import md5

import pytest

from tests.helpers import LOADED_AT, assert_rows_equal, make_df, make_order_row
from tillhouse.warehouse import bronze, orders

LATER_LOADED_AT = LOADED_AT + timedelta(days=3)
OTHER_DAY = date(2025, 10, 31)


@pytest.fixture
def loads(spark):
    return lambda *rows: make_df(spark, "order_loads", rows)


def test_key_preserves_case_and_unrounded_price(loads):
    row = make_order_row(
        order_id=" O1 ", status="paid ", currency="usd", quantity=2, unit_price=1.005
    )
    (line,) = orders.build_silver_lines(loads(row, row)).collect()
    assert (
        line.order_item_key
        == md5(b"O1-C1-2025-11-01T10:00:00-paid-usd-P1-2-1.005").hexdigest()
    )
    assert (line.order_status, line.currency_code) == ("PAID", "USD")
    assert line.unit_price == Decimal("1.01")


def test_rejected_line_gets_first_matching_reason(loads):
    cases = [
        (make_order_row(order_id=None, quantity=0), "missing_order_id"),
        (make_order_row(customer_id=None), "missing_customer_id"),
        (make_order_row(product_id=None), "missing_product_id"),
        (make_order_row(currency=None), "missing_currency"),
        (make_order_row(quantity=2**31, unit_price=None), "bad_quantity"),
        (make_order_row(unit_price=float("nan"), order_ts=None), "bad_price"),
        (make_order_row(order_ts="2025-02-30T10:00:00"), "bad_time"),
    ]
    blank_but_valid = make_order_row(
        order_id=" ", currency="", status=None, unit_price=0.001
    )
    rejected = orders.get_rejected_lines(
        loads(blank_but_valid, *[row for row, _ in cases])
    )
    assert_rows_equal(rejected, [(*row.values(), reason) for row, reason in cases])


def test_status_change_inserts_row_and_reload_keeps_existing_rows(lake, loads):
    other_day = make_order_row(order_id="O3", order_ts=f"{OTHER_DAY}T10:00:00")
    orders.merge_into_silver(
        lake, loads(make_order_row(), make_order_row(order_id="O2"), other_day), "first"
    )
    folders_before = lake.silver_orders.folders([OTHER_DAY])
    orders.merge_into_silver(
        lake, loads(make_order_row(), make_order_row(status="SHIPPED")), "second"
    )
    assert_rows_equal(
        lake.silver_orders.read().select("order_id", "order_status"),
        [("O1", "PAID"), ("O1", "SHIPPED"), ("O2", "PAID"), ("O3", "PAID")],
    )
    assert lake.silver_orders.folders([OTHER_DAY]) == folders_before


@pytest.mark.parametrize("step", [1, -1], ids=["winners first", "winners last"])
def test_key_collision_resolution_is_independent_of_load_order(lake, loads, step):
    winners = [
        make_order_row(status=" "),
        make_order_row(order_id="A-B", customer_id="C"),
    ]
    losers = [
        make_order_row(status=None),
        make_order_row(order_id="A", customer_id="B-C"),
    ]
    for batch in (winners, losers)[::step]:
        orders.merge_into_silver(lake, loads(*batch), "run")
    stored = lake.silver_orders.read()
    combined = loads(*winners, *losers)
    for lines in (
        stored,
        orders.build_silver_lines(combined),
        orders.lines_with_repeats(combined),
    ):
        assert_rows_equal(
            lines.select("order_id", "order_status"), [("O1", ""), ("A-B", "PAID")]
        )


def test_upsert_of_older_load_does_not_overwrite_newer_line(lake, loads):
    target = lake.table("silver", "latest", "order_date")
    orders.upsert_latest_lines(
        target, loads(make_order_row(LATER_LOADED_AT, status="SHIPPED"))
    )
    orders.upsert_latest_lines(
        target, loads(make_order_row(), make_order_row(product_id="P2"))
    )
    stored = target.read().select("product_id", "order_status")
    assert_rows_equal(stored, [("P1", "SHIPPED"), ("P2", "PAID")])


def test_reload_overwrites_bronze_partition_and_empty_reload_is_noop(lake, loads):
    other_day = make_order_row(order_id="other", order_ts=f"{OTHER_DAY} soon")
    undated = make_order_row(order_ts=None)
    bronze.replace_order_days(
        lake, loads(make_order_row(), other_day, undated), "first"
    )
    reloaded = make_order_row(LATER_LOADED_AT, order_id="again")
    bronze.replace_order_days(lake, loads(reloaded, reloaded), "second")
    bronze.replace_order_days(lake, loads(), "third")
    assert_rows_equal(
        lake.bronze_orders.read().select("order_id"), zip(["again", "again", "other"])
    )
    assert lake.quarantine("undated_orders").read("first").count() == 1


def test_invalid_rate_documents_are_quarantined_without_changing_rates(spark, lake):
    for fetched_at, body in [
        (LOADED_AT, '{"rates": {"USD": 0.5}}'),
        (LATER_LOADED_AT, '{"rates": {}}'),
    ]:
        bronze.load_rates(
            lake,
            make_df(spark, "rate_documents", [(fetched_at, body)]),
            fetched_at.date(),
        )
    assert_rows_equal(
        lake.bronze_currency.read().select("currency_code", "rate_to_azn"), [("USD", 2)]
    )
    quarantined = (
        lake.quarantine("bronze_currency").read().select("fetched_at", "outcome")
    )
    assert_rows_equal(quarantined, [(LATER_LOADED_AT, "no_rates")])

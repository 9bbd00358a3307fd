"""Boundary tests for reports, using small inputs with hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

from tests.helpers import assert_rows_equal, customer_row, make_order_row, product_row
from tillhouse.reports import queries
from tillhouse.warehouse import queries as warehouse

OCTOBER, NOVEMBER, DECEMBER = (datetime(2025, month, 1) for month in (10, 11, 12))
MONTH = NOVEMBER.date()
USD_RATE_DOCUMENTS = [
    (datetime(2025, 11, 2, 9), '{"rates": {"USD": 0.5}}'),
    (datetime(2025, 11, 3, 9), '{"error": "quota"}'),
    (datetime(2025, 11, 4, 9), '{"rates": {"USD": 0.25}}'),
]


def make_order_on_day(day: int, **overrides) -> dict:
    return make_order_row(order_ts=f"2025-11-{day:02}T10:00:00", **overrides)


def test_abc_class_thresholds_are_inclusive(run_on):
    lines = [
        make_order_row(product_id=p, unit_price=v)
        for p, v in zip("abcd", (80, 15, 2.5, 2.5))
    ]
    classes_df = run_on(queries.product_revenue_classes, order_loads=lines).drop(
        "revenue_azn"
    )
    class_c_rows = [("c", 3, Decimal("97.5"), "C"), ("d", 4, 100, "C")]
    assert_rows_equal(classes_df, [("a", 1, 80, "A"), ("b", 2, 95, "B"), *class_c_rows])


def test_14_day_price_change_windows_include_start_and_exclude_end(run_on):
    timestamps = [
        "10-17T23:59:59",
        "10-18T00:00:00",
        "11-01T00:00:00",
        "11-15T00:00:00",
    ]
    lines = [
        make_order_row(order_ts=f"2025-{ts}", quantity=2**i)
        for i, ts in enumerate(timestamps)
    ]
    products = [product_row(OCTOBER), product_row(NOVEMBER, unit_price="4")]
    products.append(product_row(DECEMBER, unit_price="9", currency="USD"))
    changes_df = run_on(
        queries.product_price_changes, order_loads=lines, product_loads=products
    )
    assert_rows_equal(changes_df, [("P1", NOVEMBER, "AZN", 5, 4, -20, 2, 4)])


def test_top_products_are_limited_to_ten_despite_ties(run_on):
    lines = [make_order_row(product_id=product_id) for product_id in "kjihgfedcba"]
    top_products_df = run_on(queries.top_products_by_category, order_loads=lines)
    assert_rows_equal(
        top_products_df.select("product_rank", "product_id"), enumerate("abcdefghij", 1)
    )


def test_discount_requires_price_below_90_percent_of_list(run_on):
    lines = [
        make_order_row(unit_price=4.5),
        make_order_row(unit_price=4.49),
        make_order_row(product_id="P9"),
    ]
    tables = {"order_loads": lines, "product_loads": [product_row(OCTOBER)]}
    expected = (MONTH, "Kitchen", 2, 1, 10, Decimal("8.99"), Decimal("-1.01"))
    assert_rows_equal(run_on(queries.list_price_variance, **tables), [expected])


def test_rates_are_forward_filled_but_not_backfilled(run_on):
    lines = [make_order_on_day(day, currency="USD") for day in (1, 3, 9)]
    tables = {"order_loads": lines, "rate_documents": USD_RATE_DOCUMENTS}
    calendar_df = run_on(warehouse.rate_calendar, **tables).select(
        "rate_to_azn", "age_days"
    )
    assert_rows_equal(calendar_df, [(2, 0), (2, 1), (4, 0)])
    converted_df = run_on(warehouse.fact_at_daily_rates, **tables)
    assert_rows_equal(converted_df.select("unit_price_azn"), zip([None, 10, 20]))
    assert_rows_equal(
        run_on(queries.currency_revaluation, **tables),
        [(MONTH, "USD", 15, 1, 30, 40, 10)],
    )


def test_net_revenue_counts_each_line_once_with_latest_status(run_on):
    lines = [make_order_row(), make_order_row(DECEMBER, status="REFUNDED")]
    lines += [
        make_order_row(order_id="O2", status=None, quantity=2),
        make_order_on_day(1, order_id="O3", currency="X"),
    ]
    assert_rows_equal(
        run_on(queries.net_monthly_revenue, order_loads=lines),
        [(MONTH, 15, 0, 5, 10, 1)],
    )


def test_rolling_revenue_window_spans_seven_days(run_on):
    lines = [
        make_order_row(order_ts="2025-10-31T10:00:00"),
        make_order_on_day(7, quantity=2),
    ]
    trend_df = run_on(queries.daily_revenue_trend, order_loads=lines).drop(
        "country_code"
    )
    expected = [(date(2025, 11, 6), 0, 5, 0, None), (date(2025, 11, 7), 10, 10, 10, 5)]
    assert_rows_equal(trend_df.filter("order_date >= '2025-11-06'"), expected)


def test_cohort_retention_uses_calendar_month_offsets(run_on):
    lines = [make_order_on_day(30, customer_id=customer_id) for customer_id in "abc"]
    lines.append(make_order_row(customer_id="a", order_ts="2026-01-01T00:00:00"))
    expected = [(MONTH, 0, 3, 3, 100, 15), (MONTH, 2, 1, 3, Decimal("33.33"), 5)]
    assert_rows_equal(
        run_on(queries.customer_cohort_retention, order_loads=lines), expected
    )


def test_tied_customers_get_equal_rfm_scores(run_on):
    lines = [
        make_order_on_day(1, customer_id="a"),
        make_order_on_day(3, customer_id="b"),
        make_order_on_day(3, customer_id="c", quantity=2),
    ]
    expected = [
        ("a", 2, 1, 5, 1, 1, 1),
        ("b", 0, 1, 5, 2, 1, 1),
        ("c", 0, 1, 10, 2, 1, 4),
    ]
    assert_rows_equal(run_on(queries.customer_rfm_scores, order_loads=lines), expected)


def test_name_change_appears_in_change_feed_but_not_segment_migration(run_on):
    loads = [customer_row(OCTOBER), customer_row(NOVEMBER, full_name="Renamed")]
    loads += [customer_row(DECEMBER, segment=None)]
    loads += [
        customer_row(loaded_at, customer_id="C2") for loaded_at in (OCTOBER, DECEMBER)
    ]
    migrations_df = run_on(queries.segment_migration, customer_loads=loads)
    assert_rows_equal(migrations_df, [(DECEMBER.date(), "PREMIUM", None, 1, 1)])
    change_feed_df = run_on(warehouse.customer_change_feed, customer_loads=loads)
    change_types = [
        row.change_type
        for row in change_feed_df.orderBy("customer_id", "changed_at").collect()
    ]
    assert change_types == ["insert", "update", "update", "insert", "delete", "insert"]

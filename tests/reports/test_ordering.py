"""Tests for report sort order, which order-insensitive row comparisons do not cover."""

import pytest

from tests.helpers import assert_matches_sql, customer_row, make_order_row, write_inputs
from tillhouse.reports import queries
from tillhouse.reports.statuses import status_transitions
from tillhouse.sources.inputs import read_input


@pytest.fixture
def column(spark, tmp_path):
    countries = {"C1": "AZ", "C2": "DE", "C3": "GE", "C4": "TR"}
    write_inputs(
        tmp_path,
        customer_loads=[
            customer_row(customer_id=key, country=countries[key]) for key in countries
        ],
        order_loads=[
            make_order_row(order_id="O1", customer_id="C1"),
            make_order_row(
                order_id="O2", customer_id="C2", quantity=2, status="SHIPPED"
            ),
            make_order_row(
                order_id="O3", customer_id="C3", currency="XXX", status="SHIPPED"
            ),
            make_order_row(
                order_id="O4", customer_id="C4", order_ts="2025-12-01T00:00:00"
            ),
        ],
    )
    return lambda query, name: [
        row[name] for row in query(spark, str(tmp_path)).collect()
    ]


def test_monthly_revenue_sorts_by_month_desc_then_revenue_desc_nulls_first(column):
    assert column(queries.monthly_revenue, "country_code") == ["TR", "GE", "DE", "AZ"]


def test_top_customers_sorts_nulls_first_and_breaks_ties_by_lowest_id(column):
    assert column(queries.top_customers, "customer_id") == ["C3", "C2", "C1", "C4"]


def test_average_order_value_excludes_unpriced_orders(column):
    assert column(queries.monthly_aov_trend, "average_order_value_azn") == [5, 7.5]


def test_funnel_sorts_by_order_count_desc(spark, odd_dir):
    funnel_df = queries.order_status_funnel(spark, str(odd_dir))
    counts = [row.unique_orders for row in funnel_df.collect()]
    assert counts == sorted(counts, reverse=True)


def test_hot_key_message_order_is_preserved_across_tasks(spark, odd_dir):
    messages_df = read_input(spark, str(odd_dir), "order_messages")
    transitions_df = status_transitions(messages_df, max_per_task=4)
    assert_matches_sql(transitions_df, odd_dir, "order_status_transitions")

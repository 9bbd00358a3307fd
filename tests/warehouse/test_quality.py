"""Tests for hash-based key checks on the fact table: scan counts and stored results."""

from datetime import date

import pytest

from tests.helpers import make_df
from tillhouse.warehouse import quality

FIRST = date(2025, 11, 1)
SECOND = date(2025, 11, 2)
FACT_SCHEMA = """order_item_key string, order_id string, customer_id string, order_status string,
    order_date date"""

VALID_ROWS = [(key, "O1", "C1", "PAID", FIRST) for key in "abc"]
# Synthetic data: duplicate keys within and across days, plus null, empty and unknown values.
ROWS_WITH_VIOLATIONS = [
    *VALID_ROWS,
    ("a", "O1", "C1", "PAID", FIRST),
    ("b", None, "C9", "LOST", SECOND),
    *[("", "", "", "", None), (None, "O2", None, None, SECOND)] * 2,
]


def make_star_schema_tables(spark, lines) -> dict:
    customers = make_df(spark, "customer_id string", zip(["C1", "C1", None]))
    return {
        quality.FACT: make_df(spark, FACT_SCHEMA, lines),
        quality.DIM_CUSTOMER: customers,
    }


def run_hashed_checks(lake, tables) -> bool:
    return quality.run_checks(
        lake, quality.FACT_CHECKS, tables, "hashed", [quality.UNIQUE_KEY_CHECK]
    )


def test_fact_without_duplicate_keys_is_scanned_once(spark, lake, count_reads):
    tables = make_star_schema_tables(spark, VALID_ROWS)
    tables[quality.FACT], rows_read = count_reads(tables[quality.FACT])
    assert run_hashed_checks(lake, tables)
    assert rows_read.value == len(VALID_ROWS)

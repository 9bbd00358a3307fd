"""Test that merges replace matching keys, preserve other rows and skip unaffected partitions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, make_df
from tillhouse.operators import merge

FIRST = date(2026, 1, 1)
SECOND = date(2026, 1, 2)
THIRD = date(2026, 1, 3)
A = ("a", FIRST, 5)
B = ("b", FIRST, 5)
C = ("c", SECOND, 5)
D = ("d", THIRD, 5)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "key string, day date, version int", values)


@pytest.fixture
def table(lake, rows):
    table = lake.table("silver", "example", "day")
    table.replace(rows(A, B, C, D))
    unaffected_dirs = table.folders([THIRD])
    yield table
    assert table.folders([THIRD]) == unaffected_dirs


def test_delete_insert_is_idempotent(table, rows):
    batch = [("a", FIRST, 1), ("new", FIRST, 1)]
    for _ in range(2):
        merge.delete_insert(table, rows(*batch), "key", [FIRST])
        assert_rows_equal(table.read(), [*batch, B, C, D])


def test_merge_prefers_incoming_row_on_tie(table, rows):
    merge.merge_within_days(table, rows(("a", FIRST, 1), ("a", FIRST, 1)), ["key"])
    assert_rows_equal(table.read(), [("a", FIRST, 1), B, C, D])


def test_rewrites_large_partition_only_if_a_row_is_superseded(table, rows, monkeypatch):
    monkeypatch.setattr(merge, "MAX_REWRITE_BYTES", 0)
    (original_dir,) = table.folders([FIRST])
    batch_df = rows(
        ("a", FIRST, 1), ("new", FIRST, 1), ("new", FIRST, 2), ("c", SECOND, 9)
    )
    merge.merge_small_batch(table, batch_df, "key", F.col("version"), [FIRST, SECOND])
    assert_rows_equal(table.read(), [A, B, ("new", FIRST, 2), ("c", SECOND, 9), D])
    assert original_dir in table.folders([FIRST])


def test_appends_only_new_keys(table, rows):
    merge.append_unseen(
        table, rows(("a", FIRST, 9), ("new", FIRST, 1)), ["key"], [FIRST]
    )
    assert_rows_equal(table.read(), [A, B, C, D, ("new", FIRST, 1)])


def test_upsert_moves_key_between_partitions_and_ignores_stale_rows(table, rows):
    merge.upsert(
        table, rows(("c", FIRST, 9), ("a", SECOND, 1)), ["key"], [F.desc("version")]
    )
    assert_rows_equal(table.read(), [A, B, ("c", FIRST, 9), D])

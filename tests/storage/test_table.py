"""Tests that table writes are atomic and affect only their target partitions."""

from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, make_df
from tillhouse.storage.files import ConcurrentWriteError, Journal
from tillhouse.storage.table import MissingTableError, Table

FIRST, SECOND = date(2026, 1, 1), date(2026, 1, 2)
STORED_ROWS = [(FIRST, "a"), (SECOND, "b"), (None, "c")]


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "day date, value string", values)


@pytest.fixture
def table(lake, rows) -> Table:
    table = lake.table("silver", "example", "day")
    table.replace(rows(*STORED_ROWS))
    return table


def test_read_raises_for_missing_table_but_not_empty_table(lake, rows):
    table = lake.table("silver", "example", "day")
    with pytest.raises(MissingTableError):
        table.read()
    table.replace(rows())
    assert table.read().dtypes == [("day", "date"), ("value", "string")]
    assert table.read().isEmpty()


def test_partition_overwrite_preserves_other_partitions(table, rows):
    unaffected_dirs = table.folders([SECOND, None])
    replaced_dirs = table.folders([FIRST])
    snapshot_df = table.read()
    table.replace_partitions(rows((FIRST, "new")))
    assert table.folders([SECOND, None]) == unaffected_dirs
    assert table.unused_folders() == replaced_dirs
    assert_rows_equal(table.read(), [(FIRST, "new"), *STORED_ROWS[1:]])
    assert_rows_equal(snapshot_df, STORED_ROWS)


def test_empty_overwrite_drops_only_explicitly_cleared_partitions(table, rows):
    table.replace_partitions(rows(), clear=[None])
    assert_rows_equal(table.read(), STORED_ROWS[:2])


def test_failed_write_leaves_table_unchanged(table):
    failing_expr = F.when(
        F.col("value") == "b", F.raise_error(F.lit("disk full"))
    ).otherwise("x")
    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        table.replace(table.read().withColumn("value", failing_expr), rebalance=False)
    assert_rows_equal(table.read(), STORED_ROWS)


def test_task_retry_does_not_duplicate_rows(spark, lake):
    @F.udf("long")
    def fail_on_first_attempt(number):
        if TaskContext.get().attemptNumber() == 0 and number == 1500:
            raise OSError("executor lost")
        return number

    table = lake.table("silver", "numbers")
    table.replace(
        spark.range(4000, numPartitions=2).select(
            fail_on_first_attempt("id").alias("id")
        )
    )
    assert_rows_equal(table.read(), [(number,) for number in range(4000)])


def test_commit_fails_after_concurrent_write(spark, table, rows):
    staged = table.stage(rows((FIRST, "slow")))
    Table.open(spark, table.path).append(rows((FIRST, "fast")))
    with pytest.raises(ConcurrentWriteError):
        table.publish(staged)
    assert_rows_equal(table.read(), [*STORED_ROWS, (FIRST, "fast")])


def test_schema_evolution_allows_adding_but_not_dropping_columns(table, rows):
    table.append(rows((FIRST, "d")).withColumn("gift.wrap", F.lit(True)))
    assert_rows_equal(table.read([FIRST]), [(FIRST, "a", None), (FIRST, "d", True)])
    with pytest.raises(ValueError, match="gift.wrap"):
        table.append(rows((FIRST, "e")))


def test_lake_discovers_stored_tables(lake, table, rows):
    unsafe_name_table = lake.table("bronze", "../up and away")
    unsafe_name_table.replace(rows(STORED_ROWS[0]))
    assert Path(unsafe_name_table.path).resolve().parent == Path(lake.root, "bronze")
    assert set(lake.stored_tables()) == {"example", unsafe_name_table.name}
    lake.create_views()
    assert_rows_equal(lake.spark.sql("SELECT * FROM datalake.example"), STORED_ROWS)


def test_rerun_overwrites_its_audit_records(lake, rows):
    audit_table = lake.audit("findings")
    audit_table.record("first", rows(*STORED_ROWS))
    audit_table.record("second", rows(STORED_ROWS[0]))
    audit_table.record("first", rows())
    assert_rows_equal(audit_table.read(), [(*STORED_ROWS[0], "second")])


def test_new_reader_finds_latest_journal_entry(spark, tmp_path):
    writer = Journal(spark, str(tmp_path))
    for version in range(12):
        writer.add({"step": version}, after=version)
        assert Journal(spark, str(tmp_path)).latest() == (
            version + 1,
            {"step": version},
        )

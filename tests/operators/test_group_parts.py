"""Test deduplication and a lookup join in a single shuffle that splits skewed groups."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, make_df
from tillhouse.operators import group_parts


@pytest.fixture(autouse=True)
def small_parts(monkeypatch, configure):
    monkeypatch.setattr(group_parts, "ROWS_PER_PART", 50)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


def run_distinct_with_lookup(spark, rows) -> DataFrame:
    df = make_df(spark, "owner string, id long", rows)
    lookup_df = make_df(
        spark, "owner string, label string", [("hot", "H"), ("quiet", "Q")]
    )
    group_sizes = group_parts.estimate_group_sizes(df, F.col("owner"), [F.col("id")])
    return group_parts.distinct_with_lookup(df, lookup_df, "owner", group_sizes)


def test_splits_skewed_group_and_joins_lookup_to_each_partition(spark):
    expected = [("hot", i, "H") for i in range(900)]
    expected += [
        ("quiet", 1, "Q"),
        ("quiet", None, "Q"),
        ("unknown", 1, None),
        (None, 1, None),
    ]
    result_df = run_distinct_with_lookup(spark, [row[:2] for row in expected] * 2)
    rows = result_df.select("*", F.spark_partition_id().alias("task")).collect()
    assert_rows_equal([row[:3] for row in rows], expected)
    assert max(Counter(row.task for row in rows).values()) < 300


def test_deduplicates_heavily_repeated_row_before_shuffle(spark, capsys):
    result_df = run_distinct_with_lookup(spark, [("hot", 1)] * 200 + [("quiet", 1)])
    result_df.explain()
    assert "HashAggregate" in capsys.readouterr().out
    assert_rows_equal(result_df, [("hot", 1, "H"), ("quiet", 1, "Q")])

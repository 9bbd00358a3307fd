"""Tests for the physical plan properties needed to scale to large and skewed inputs."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import broadcast_if_small, join_lookup
from tillhouse.reports import queries
from tillhouse.storage.scratch import materialize
from tillhouse.warehouse import fact, orders
from tillhouse.warehouse.star import ArchiveStarSchema

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return capture_plan


def test_partial_deduplication_runs_before_single_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(ArchiveStarSchema(spark, str(odd_dir)).silver_orders)
    _, before_shuffle = plan.split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)


def test_full_fact_build_shuffles_once_by_order_date(spark, odd_dir, plan_of):
    archive = ArchiveStarSchema(spark, str(odd_dir))
    lines = orders.deduplicate_lines_by_day(archive.order_loads)
    plan = plan_of(
        fact.build_fact_with_load_time(lines, materialize(archive.rates, "rates"))
    )
    (shuffle,) = re.findall(r" Exchange .*", plan)
    assert "hashpartitioning(order_date" in shuffle


def test_report_pushes_down_filters_and_prunes_columns(spark, odd_dir, plan_of):
    plan = plan_of(queries.monthly_aov_trend(spark, str(odd_dir)), "formatted")
    assert re.search(r"PushedFilters: .*GreaterThan\(unit_price,0", plan)
    assert "_batch_id" not in plan and "md5" not in plan


def test_only_rates_are_broadcast_if_dimensions_are_large(
    spark, odd_dir, configure, plan_of
):
    configure(NO_AUTO_BROADCAST_CONF)
    plan = plan_of(queries.monthly_revenue(spark, str(odd_dir)))
    (broadcast_join,) = re.findall(r"Broadcast\w+Join .*", plan)
    assert "currency_code" in broadcast_join and "Cartesian" not in plan


def test_lookup_of_large_or_unknown_size_is_not_broadcast(spark, configure, plan_of):
    configure(NO_AUTO_BROADCAST_CONF)
    df = spark.range(10)
    materialized = materialize(spark.range(10), "lookup")
    assert "Broadcast" in plan_of(df.join(broadcast_if_small(materialized), "id"))
    for lookup in (
        broadcast_if_small(materialized, max_bytes=10),
        broadcast_if_small(spark.range(10)),
    ):
        assert "Broadcast" not in plan_of(df.join(lookup, "id"))


def test_skewed_join_key_is_split_when_lookup_is_grouped_by_key(spark, configure):
    configure(
        NO_AUTO_BROADCAST_CONF
        | {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(60_000, numPartitions=8).select(
        key, F.md5(F.hex("id")).alias("payload")
    )
    joined = join_lookup(df, df.groupBy("key").count(), ["key"])
    hot_rows = F.count_if(F.col("count") == 20_000).alias("hot_rows")
    tasks = (
        joined.groupBy(F.spark_partition_id()).agg(hot_rows, F.max("payload")).collect()
    )
    assert sum(task.hot_rows for task in tasks) == 20_000
    assert max(task.hot_rows for task in tasks) <= 20_000 / 8


def test_daily_fact_build_reads_one_partition_without_shuffle(
    spark, lake, odd_dir, plan_of
):
    archive = ArchiveStarSchema(spark, str(odd_dir))
    day = date(2025, 10, 28)
    orders.replace_silver(lake, archive.order_loads)
    lines = lake.silver_orders.read([day])
    (file,) = lines.inputFiles()
    assert f"order_date={day}" in file
    assert " Exchange" not in plan_of(
        fact.build_fact_with_load_time(lines, materialize(archive.rates, "rates"))
    )

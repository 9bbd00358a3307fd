"""Tests for lake maintenance: compaction, purging, publishing, exports, summaries and rebuilds."""

from datetime import date, datetime, timedelta
from hashlib import md5
from pathlib import Path

from tests.helpers import (
    LOADED_AT,
    assert_matches_sql,
    assert_rows_equal,
    to_multiset,
    customer_row,
    make_df,
    make_order_row,
    write_inputs,
)
from tillhouse.plans import compaction, summaries
from tillhouse.plans.publishing import publish_passing_days
from tillhouse.plans.purge import purge_withdrawn, get_purge_audit_table
from tillhouse.plans.queries import compact_order_files
from tillhouse.plans.rebuild import rebuild_lake
from tillhouse.sources.inputs import read_input
from tillhouse.warehouse import bronze, orders
from tillhouse.warehouse.fact import build_fact_with_load_time
from tillhouse.warehouse.master_data import ENTITIES
from tillhouse.warehouse.star import ArchiveStarSchema

FIRST = date(2025, 11, 1)
SECOND = date(2025, 11, 2)
SECOND_DAY_TIMESTAMP = f"{SECOND}T10:00:00"


def test_compaction_preserves_rows_and_writes_one_file_per_small_partition(
    spark, odd_dir
):
    stats_df = compact_order_files(spark, str(odd_dir))
    assert_matches_sql(
        stats_df.drop("files_before", "files_after"), odd_dir, "order_rows_per_day"
    )
    assert stats_df.filter("files_before < load_count OR files_after != 1").isEmpty()


def test_compaction_splits_large_partitions_and_skips_compact_ones(
    spark, lake, tmp_path
):
    large_day_rows = [
        make_order_row(order_id=md5(bytes(i)).hexdigest()) for i in range(8000)
    ]
    small_day_rows = [make_order_row(order_ts=SECOND_DAY_TIMESTAMP)]
    null_date_rows = [
        make_order_row(LOADED_AT + timedelta(days), order_ts=None) for days in (0, 1, 1)
    ]
    write_inputs(tmp_path, order_loads=large_day_rows + small_day_rows + null_date_rows)
    table = lake.table("bronze", "log", "order_date")
    compaction.append_loads(table, read_input(spark, str(tmp_path), "order_loads"))
    rows_before = to_multiset(table.read())
    size_limits = (32_000, 128_000)

    assert set(compaction.compact(table, *size_limits)) == {FIRST, None}
    assert to_multiset(table.read()) == rows_before
    sizes = [
        size for day, size in compaction.file_sizes(table).collect() if day == FIRST
    ]
    assert len(sizes) > 1 and all(
        size_limits[0] <= size <= size_limits[1] for size in sizes
    )
    assert compaction.compact(table, *size_limits) == []


def test_purge_audits_deleted_rows_and_is_idempotent(spark, lake):
    first_load = [
        make_order_row(),
        make_order_row(order_id="O2"),
        make_order_row(order_ts=SECOND_DAY_TIMESTAMP),
    ]
    reload = [make_order_row(LOADED_AT + timedelta(5), status="SHIPPED")]
    loads_df = make_df(spark, "order_loads", first_load + reload)
    orders.replace_silver(lake, loads_df)
    bronze.replace_order_days(lake, loads_df, "run")
    empty_rates_df = make_df(
        spark, "currency_code string, rate_to_azn decimal(18,6)", []
    )
    lake.fact.replace(
        build_fact_with_load_time(lake.silver_orders.read(), empty_rates_df)
    )
    unaffected_dirs = lake.silver_orders.folders([SECOND])

    assert purge_withdrawn(lake, lake.bronze_orders.read()).count() == 2
    assert purge_withdrawn(lake, lake.bronze_orders.read()).isEmpty()
    assert_rows_equal(
        get_purge_audit_table(lake).read().select("order_id", "reason"),
        [("O1", "line_superseded"), ("O2", "order_withdrawn")],
    )
    for table in (lake.silver_orders, lake.fact):
        assert_rows_equal(table.read([FIRST]).select("order_status"), [("SHIPPED",)])
    assert lake.silver_orders.folders([SECOND]) == unaffected_dirs


def test_held_partition_is_published_once_missing_customers_exist(spark, lake):
    lines = [(day, "C1", None) for day in [FIRST] * 9 + [SECOND] * 8]
    lines += [(FIRST, "C2", "LOST"), (SECOND, "C2", "PAID")]
    fact_df = make_df(
        spark, "order_date date, customer_id string, order_status string", lines
    )

    def publish(*customer_ids: str) -> tuple[int, int]:
        publish_passing_days(
            lake, fact_df, make_df(spark, "customer_id string", zip(customer_ids))
        )
        return lake.published_fact.read().count(), lake.held_fact.read().count()

    assert publish("C1", "C1") == (10, 9)
    assert publish("C1", "C2") == (19, 0)


def test_summary_refresh_is_idempotent_and_updates_only_affected_months(spark, lake):
    october, november, december = (date(2025, month, 1) for month in (10, 11, 12))
    late_loaded_at = datetime(2025, 12, 9)
    summary = summaries.RevenueSummary(lake)
    empty_rates_df = make_df(
        spark, "currency_code string, rate_to_azn decimal(18,6)", []
    )
    first_load = [make_order_row(), make_order_row(order_ts=f"{october}T10:00:00")]
    late_load = [
        make_order_row(late_loaded_at),
        make_order_row(late_loaded_at, order_id="O2", unit_price=2.0),
    ]
    summary.add_loads(make_df(spark, "order_loads", first_load), empty_rates_df)
    summary.refresh(november)
    unaffected_dirs = summary.table.folders([october])
    # Deliberately corrupt October's files so that any read of that partition fails.
    for partition_dir in summary.arrivals.folders([october]):
        for file in Path(partition_dir).glob("*.parquet"):
            file.write_text("damaged")

    for month in (december, december, november):
        summary.add_loads(make_df(spark, "order_loads", late_load), empty_rates_df)
        summary.refresh(month)
    assert_rows_equal(
        summary.table.read(),
        [(november, october, 5, 1, 5), (december, november, 7, 2, 2)],
    )
    assert summary.table.folders([october]) == unaffected_dirs


def test_rebuild_overwrites_existing_data(lake, tmp_path):
    orders.replace_silver(
        lake,
        make_df(
            lake.spark, "order_loads", [make_order_row(order_ts=SECOND_DAY_TIMESTAMP)]
        ),
    )
    write_inputs(
        tmp_path, order_loads=[make_order_row()], customer_loads=[customer_row()]
    )
    archive = ArchiveStarSchema(lake.spark, str(tmp_path))
    assert rebuild_lake(
        lake, archive.order_loads, *map(archive.loads, ENTITIES), archive.rates
    )
    for table in (lake.silver_orders, lake.fact):
        assert_rows_equal(table.read().select("order_date"), [(FIRST,)])

"""Tests that streaming jobs produce the same tables regardless of batching, arrival order or crashes."""

import json
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    customer_row,
    make_df,
    make_order_row,
)
from tests.odd_tables import UNREADABLE_JSON
from tillhouse.storage.files import Journal
from tillhouse.streaming.dimensions import StreamingDimension
from tillhouse.streaming.order_lines import BronzeOrders, StreamingFact, SilverOrders
from tillhouse.streaming.order_metrics import HourlyRevenue, StatusFunnel
from tillhouse.streaming.order_state import OrderState, UnpaidOrders
from tillhouse.warehouse.master_data import CUSTOMERS, PRODUCTS

# Job factories, keyed by the name of the reference SQL query that defines the expected result.
JOBS = {
    "stream_bronze_orders": lambda lake, _: BronzeOrders(lake),
    "stream_silver_orders": lambda lake, _: SilverOrders(lake),
    "stream_fact_orders": StreamingFact,
    "stream_hourly_revenue": lambda lake, star: HourlyRevenue(lake, star.rates),
    "stream_status_funnel": lambda lake, _: StatusFunnel(lake),
    "stream_order_state": lambda lake, _: OrderState(lake),
    "stream_unpaid_orders": lambda lake, _: UnpaidOrders(lake),
    "dim_customer": lambda lake, _: StreamingDimension(lake, CUSTOMERS),
    "dim_product": lambda lake, _: StreamingDimension(lake, PRODUCTS),
}


class Crash(Exception):
    pass


def shuffled_batches(data_dir, source: str, batch_count: int) -> list[list[dict]]:
    rows = pq.read_table(data_dir / f"{source}.parquet").to_pylist()
    Random(1).shuffle(rows)
    return [rows[start::batch_count] for start in range(batch_count)]


def crash_after_commits(patch: pytest.MonkeyPatch, allowed: int) -> None:
    original_add = Journal.add
    commit_counter = count()

    def add_or_crash(self, record, after):
        if next(commit_counter) >= allowed:
            raise Crash
        original_add(self, record, after)

    patch.setattr(Journal, "add", add_or_crash)


@pytest.mark.parametrize(
    "name",
    [
        "stream_status_funnel",
        "stream_order_state",
        "stream_unpaid_orders",
        "dim_customer",
    ],
)
def test_single_row_batch_does_not_rewrite_full_state(spark, lake, name):
    job = JOBS[name](lake, None)

    def make_row(entity_id: int, hours: int, label: str):
        event_time = datetime(2026, 1, 1) + timedelta(hours=hours)
        if job.source == "customer_loads":
            return customer_row(event_time, customer_id=f"C{entity_id}", segment=label)
        line = make_order_row(order_id=f"O{entity_id}", status=label, _ingested_at=None)
        return (
            entity_id,
            hours,
            event_time,
            f"O{entity_id}",
            json.dumps(line | {"items": [line]}),
        )

    def count_stored_rows() -> int:
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(lake.root).rglob("*.parquet")
        )

    initial_rows = [make_row(entity_id, 0, "CREATED") for entity_id in range(2000)] + [
        make_row(-1, 5, "CREATED")
    ]
    job.apply(make_df(spark, job.source, initial_rows), 0)
    count_before = count_stored_rows()
    job.apply(make_df(spark, job.source, [make_row(7, 6, "PAID")]), 1)
    assert count_before > 2000 and 0 < count_stored_rows() - count_before < 10


def test_late_line_recomputes_only_affected_hour(spark, lake):
    job = HourlyRevenue(
        lake, make_df(spark, "currency_code string, rate_to_azn decimal(18,6)", [])
    )
    nine_am = datetime(2026, 1, 1, 9)
    ten_am = datetime(2026, 1, 1, 10)

    def make_paid_message(offset: int, event_time: datetime):
        values = {
            "order_id": f"O{offset}",
            "order_ts": event_time.isoformat(),
            "status": "PAID",
        }
        line = make_order_row(_ingested_at=None, **values)
        return offset, 0, event_time, f"O{offset}", json.dumps(line | {"items": [line]})

    job.apply(
        make_df(
            spark,
            "order_messages",
            [make_paid_message(1, nine_am), make_paid_message(2, ten_am)],
        ),
        0,
    )
    # Overwrite the counts with a sentinel value to detect which hours are recomputed.
    job.hours.replace(job.hours.read().replace(1, 99, "line_count"))
    job.apply(make_df(spark, "order_messages", [make_paid_message(3, nine_am)]), 1)
    assert_rows_equal(
        job.result().select("hour_start", "line_count"), [(nine_am, 2), (ten_am, 99)]
    )


def test_redelivered_message_is_quarantined_once_with_offset_and_partition(spark, lake):
    job = SilverOrders(lake)
    message = (5, 2, datetime(2026, 1, 1), "O1", '{"items": [{}, {}]}')
    for batch_id in range(2):
        job.apply(make_df(spark, "order_messages", [message] * 2), batch_id)
    rejected_df = job.quarantine.read().select(
        "topic_offset", "topic_partition", "item_pos"
    )
    assert_rows_equal(rejected_df, [(5, 2, 1), (5, 2, 2)])


def test_stream_resumes_from_checkpoint_after_mid_batch_crash(
    spark, lake, odd_dir, tmp_path, monkeypatch
):
    inbox_dir = tmp_path / "inbox"
    checkpoint_dir = str(tmp_path / "checkpoint")
    inbox_dir.mkdir()
    batches = shuffled_batches(odd_dir, "order_messages", 3)
    for batch_index, rows in enumerate(batches):
        pq.write_table(
            make_arrow_table("order_messages", rows),
            inbox_dir / f"{batch_index}.parquet",
        )
    job = BronzeOrders(lake)
    stream_df = job.read_inbox(spark, str(inbox_dir), files_per_batch=1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        crash_after_commits(patch, allowed=3)
        job.catch_up(stream_df, checkpoint_dir)
    job.catch_up(stream_df, checkpoint_dir)

    assert_matches_sql(job.result(), odd_dir, "stream_bronze_orders")
    values_by_offset = {
        row["topic_offset"]: row["message_value"] for rows in batches for row in rows
    }
    malformed_offsets = [
        offset for offset, value in values_by_offset.items() if value in UNREADABLE_JSON
    ]
    assert_rows_equal(
        job.dead_letters.read().select("topic_offset"), zip(malformed_offsets)
    )


def test_unpaid_alert_fires_on_event_time_and_is_retracted_by_late_message(spark, lake):
    job = UnpaidOrders(lake)
    created_at = datetime(2026, 1, 1, 23, 30)

    def process_message(
        offset: int, minutes: int, key: str | None, status: str
    ) -> list[str]:
        event_time = created_at + timedelta(minutes=minutes)
        value = json.dumps({"status": status})
        job.apply(
            make_df(spark, "order_messages", [(offset, 0, event_time, key, value)]),
            offset,
        )
        return [alert.message_key for alert in job.result().collect()]

    assert process_message(0, 0, "O1", "CREATED") == []
    assert process_message(1, 60, None, "SHIPPED") == []
    assert process_message(2, 61, None, "SHIPPED") == ["O1"]
    assert process_message(3, 60, "O1", " paid") == []


def test_stream_extends_scd2_history_and_rejects_older_extracts(spark, lake):
    def make_extract(month: int, segment: str):
        row = customer_row(datetime(2025, month, 1), segment=segment)
        return make_df(spark, "customer_loads", [row])

    CUSTOMERS.store_history(lake.snap_customers, make_extract(2, "household"))
    job = StreamingDimension(lake, CUSTOMERS)
    job.apply(make_extract(3, "premium"), 0)
    with pytest.raises(ValueError, match="batch job"):
        job.apply(make_extract(1, "business"), 1)
    versions_df = job.result().select("customer_segment", "is_current")
    assert_rows_equal(versions_df, [("HOUSEHOLD", False), ("PREMIUM", True)])

"""Per-order state from the order topic, based on producer timestamps rather than arrival order."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.functions.text import clean_code
from tillhouse.operators.dedup import deduplicate_by_key
from tillhouse.operators.keyed_log import KeyedLog
from tillhouse.sources import topic
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import cached
from tillhouse.streaming.runner import StreamJob

KEY = "message_key"

PAYMENT_TERM = timedelta(minutes=60)
SETTLING_STATUSES = ("PAID", "CANCELLED")


class OrderState(StreamJob):
    """Keeps the latest message for each order.

    Tombstones are stored as soft deletes so that older messages can't restore a deleted order.
    """

    def __init__(self, lake: Lake):
        self.state = KeyedLog(lake.table("silver", "order_state"), KEY)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        changes = (
            topic.parse_messages(batch.filter(F.isnotnull(KEY)))
            .filter(~topic.is_unreadable())
            .select(
                KEY,
                *topic.MESSAGE_SORT_COLUMNS,
                F.trim("order.customer_id").alias("customer_id"),
                clean_code("order.status").alias("order_status"),
                clean_code("order.currency").alias("currency_code"),
                F.array_size("order.items").alias("item_count"),
                topic.is_tombstone().alias("deleted"),
            )
        )
        latest_first = [F.desc(name) for name in topic.MESSAGE_SORT_COLUMNS]
        with cached(changes):
            self.state.put(
                deduplicate_by_key(self.state.with_stored(changes), [KEY], latest_first)
            )

    def result(self) -> DataFrame:
        active_orders = self.state.table.read().filter(~F.col("deleted"))
        internal_columns = (*topic.MESSAGE_ID_COLUMNS, "deleted")
        return active_orders.drop(*internal_columns).withColumnRenamed(
            "produced_at", "updated_at"
        )


class UnpaidOrders(StreamJob):
    """Records an alert for each order that is neither paid nor cancelled within the payment term.

    Deadlines are compared with the maximum producer timestamp seen. Each batch evaluates orders
    with a pending deadline as well as the orders it changes, so an on-time payment that arrives
    late retracts its alert. Pending deadlines are committed last so that a retried batch reads the
    same ones.
    """

    def __init__(self, lake: Lake, payment_term: timedelta = PAYMENT_TERM):
        self.times = KeyedLog(lake.table("state", "order_times"), KEY)
        self.alerts = KeyedLog(lake.table("gold", "unpaid_orders"), KEY)
        self.waiting = lake.table("state", "open_deadlines")
        self.term = payment_term

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_max_time = batch.agg(F.max("produced_at")).first()[0] or datetime.min
        max_event_time = max(
            batch_max_time,
            datetime.fromisoformat(self.waiting.notes.get("clock", "0001-01-01")),
        )
        deadline = F.col("created_at") + F.lit(self.term)
        is_unsettled = F.isnull("settled_at") | (F.col("settled_at") > deadline)
        is_overdue = deadline < timestamp_ntz_literal(max_event_time)
        with (
            cached(_status_times(batch)) as status_events,
            cached(_order_times(self.times.with_stored(status_events))) as updated,
        ):
            candidates = (
                updated.unionByName(self.waiting.read())
                if self.waiting.exists()
                else updated
            )
            unsettled = _order_times(candidates).filter(is_unsettled)
            self.alerts.put(unsettled.filter(is_overdue), clear=status_events)
            self.times.put(updated)
            self.waiting.replace(
                unsettled.filter(~is_overdue),
                notes={"clock": max_event_time.isoformat()},
            )

    def result(self) -> DataFrame:
        return self.alerts.table.read()


def _status_times(messages: DataFrame) -> DataFrame:
    status = clean_code("order.status")
    produced_at = F.col("produced_at")
    return (
        topic.parse_messages(messages.filter(F.isnotnull(KEY)))
        .filter(status.isin("CREATED", *SETTLING_STATUSES))
        .select(
            KEY,
            F.when(status == "CREATED", produced_at).alias("created_at"),
            F.when(status != "CREATED", produced_at).alias("settled_at"),
        )
    )


def _order_times(status_times: DataFrame) -> DataFrame:
    """Return the earliest creation and settlement timestamps for each order."""
    min_exprs = [F.min(name).alias(name) for name in ("created_at", "settled_at")]
    return status_times.groupBy(KEY).agg(*min_exprs)

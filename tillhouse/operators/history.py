"""SCD Type 2 history from successive full extracts.

The input is *snapshots*: one row per key and extract, with the extract time as ``seen_at``.
Windows are partitioned by key and hold at most one row per extract, so any number of extracts is
applied in one shuffle with no hot keys.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal


def build_history(
    snapshots: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    extract_times: DataFrame | None = None,
) -> DataFrame:
    """Return one row per version: key, tracked columns, ``valid_from`` and ``valid_to``.

    A key missing from an extract stays open, with a null ``valid_to``. If ``extract_times``
    (column ``seen_at``) lists all extracts, the version is closed at that extract instead, and
    ``end_reason`` distinguishes 'removed' from 'changed'.
    """
    if extract_times is None:
        return _versions(_select_states(snapshots, key, tracked_cols), key).drop(
            "end_reason"
        )
    return _versions(
        _states_with_tombstones(
            _with_next_extract_time(snapshots, extract_times), key, tracked_cols
        ),
        key,
    )


def update_history(
    history: DataFrame,
    snapshots: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    since: datetime,
    extract_times: DataFrame | None = None,
) -> DataFrame:
    """Roll ``history`` back to just before ``since``, then replay all extracts from that point.

    The latest extract needs no rollback. A redelivered or corrected extract replaces the original,
    and a late-arriving one is inserted in order provided the subsequent extracts are included.
    Versions closed before ``since`` pass through without a shuffle.
    """
    start = timestamp_ntz_literal(since)
    is_closed = F.coalesce(F.col("valid_to") < start, F.lit(False))
    active_versions = history.filter(~is_closed & (F.col("valid_from") < start)).select(
        key, *tracked_cols, F.col("valid_from").alias("seen_at")
    )
    snapshots = snapshots.select(active_versions.columns)
    if extract_times is None:
        replayed = build_history(active_versions.union(snapshots), key, tracked_cols)
    else:
        timeline = active_versions.withColumn("next_at", start).unionByName(
            _with_next_extract_time(snapshots, extract_times)
        )
        replayed = _versions(_states_with_tombstones(timeline, key, tracked_cols), key)
    return history.filter(is_closed).unionByName(replayed)


def build_change_records(
    snapshots: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    extract_times: DataFrame,
) -> DataFrame:
    """Return the changes between consecutive extracts: key, ``seen_at``, ``old`` and ``new``.

    ``old`` and ``new`` are structs of the tracked columns, null where the key is absent.
    """
    states = _states_with_tombstones(
        _with_next_extract_time(snapshots, extract_times), key, tracked_cols
    )
    return _detect_changes(states, key).select(
        key, "seen_at", "old", F.col("state").alias("new")
    )


def diff_history(
    before: DataFrame, after: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return the versions that differ, with ``repair`` set to 'added', 'removed' or 'end_moved'."""
    values = F.struct(*tracked_cols, "valid_to")
    joined = before.select(key, "valid_from", values.alias("old")).join(
        after.select(key, "valid_from", values.alias("new")),
        [key, "valid_from"],
        "full",
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(~F.col("old.valid_to").eqNullSafe(F.col("new.valid_to")), "end_moved")
    )
    latest_values = F.coalesce("new", "old")
    return joined.select(
        key,
        *[latest_values[name].alias(name) for name in tracked_cols],
        "valid_from",
        latest_values["valid_to"].alias("valid_to"),
        change_type.alias("repair"),
    ).filter(F.isnotnull("repair"))


def _with_next_extract_time(
    snapshots: DataFrame, extract_times: DataFrame
) -> DataFrame:
    """Add ``next_at``, the time of the next extract."""
    # The array holds one timestamp per extract.
    times = extract_times.agg(F.sort_array(F.collect_set("seen_at"))).scalar()
    position = F.array_position(times, F.col("seen_at")).cast("int")
    return snapshots.withColumn("next_at", F.get(times, position))


def _select_states(
    snapshots: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    return snapshots.select(key, "seen_at", F.struct(*tracked_cols).alias("state"))


def _states_with_tombstones(
    snapshots: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return the states, plus a tombstone (null state) at each extract where a key disappears."""
    next_seen_at = F.lead("seen_at").over(Window.partitionBy(key).orderBy("seen_at"))
    is_removed = ~next_seen_at.eqNullSafe(F.col("next_at"))
    record = F.struct("seen_at", F.struct(*tracked_cols).alias("state"))
    tombstone = F.struct(F.col("left_at").alias("seen_at"), F.lit(None).alias("state"))
    return (
        snapshots.withColumn("left_at", F.when(is_removed, F.col("next_at")))
        .select(key, F.inline(F.array(record, tombstone)))
        .filter(F.isnotnull("seen_at"))
    )


def _detect_changes(states: DataFrame, key: str) -> DataFrame:
    previous = F.lag("state").over(Window.partitionBy(key).orderBy("seen_at"))
    return states.withColumn("old", previous).filter(
        ~F.col("state").eqNullSafe(F.col("old"))
    )


def _versions(states: DataFrame, key: str) -> DataFrame:
    window = Window.partitionBy(key).orderBy("seen_at")
    is_closed = F.isnotnull("valid_to")
    has_successor = F.isnotnull("successor")
    return (
        _detect_changes(states, key)
        .withColumn("valid_to", F.lead("seen_at").over(window))
        .withColumn("successor", F.lead("state").over(window))
        .filter(F.isnotnull("state"))
        .select(
            key,
            "state.*",
            F.col("seen_at").alias("valid_from"),
            "valid_to",
            F.when(has_successor, "changed")
            .when(is_closed, "removed")
            .alias("end_reason"),
        )
    )

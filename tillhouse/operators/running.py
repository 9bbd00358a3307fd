"""Running aggregates over groups of any size.

A plain window processes each group, or the whole table if ungrouped, in a single task. Instead,
rows are range-partitioned into evenly sized slices. Each slice runs its own window, and a group
that spans slices carries over its aggregate from the preceding ones.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import broadcast_if_small, join_lookup
from tillhouse.storage.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` with a function to combine two nullable partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_preceding(value: Column) -> RunningAggregate:
    """Build a running sum over the preceding rows; 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def max_preceding(value: Column) -> RunningAggregate:
    """Build a running maximum over the preceding rows; null for the first row."""
    return RunningAggregate(value, F.max, F.greatest)


def with_running_aggregates(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add aggregates over the preceding rows in each group. ``order`` must have no ties."""
    sliced = materialize(
        df.repartitionByRange(*groups, *order).withColumn(
            "_slice", F.spark_partition_id()
        ),
        "slices",
    )
    slice_keys = [*groups, "_slice"]
    frame = (Window.unboundedPreceding, -1)
    preceding_slices = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(*frame)
    preceding_rows = Window.partitionBy(*slice_keys).orderBy(*order).rowsBetween(*frame)

    slice_totals = sliced.groupBy(*slice_keys).agg(
        *[spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items()]
    )
    cumulative_cols = [
        spec.aggregate(F.col(name)).over(preceding_slices).alias(name)
        for name, spec in aggregates.items()
    ]
    has_preceding_slice = F.count("*").over(preceding_slices) > 0
    # At most one group continues into each slice, so this has fewer rows than there are slices.
    carryover = slice_totals.select(
        *slice_keys,
        F.when(has_preceding_slice, F.struct(*cumulative_cols)).alias("_carried")
    )
    carryover = broadcast_if_small(
        materialize(carryover.filter(F.isnotnull("_carried")), "carried")
    )
    output_cols = {
        name: spec.combine(
            F.col("_carried")[name], spec.aggregate(spec.value).over(preceding_rows)
        )
        for name, spec in aggregates.items()
    }
    return (
        join_lookup(sliced, carryover, slice_keys)
        .withColumns(output_cols)
        .drop("_slice", "_carried")
    )


def with_previous_row(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of the prior row's ``order`` and ``value_cols``, like ``lag``."""
    return with_running_aggregates(
        df, groups, order, previous=max_preceding(F.struct(*order, *value_cols))
    )

"""Exact distinct counts for all subtotals of three dimensions.

``cube`` with two distinct counts expands every input row 24 times and shuffles most of the copies.
Instead, ids are deduplicated per cell, and each id's cells are sorted to flag its first occurrence
in every subtotal. Those flags are additive, so the cube itself runs on one row per cell, and no id
has more rows than the result.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cube_with_distinct_counts(
    df: DataFrame,
    dimensions: tuple[str, str, str],
    distinct_cols: Mapping[str, str],
    summed: str,
) -> DataFrame:
    """Aggregate every grouping set of ``dimensions``, with ``rolled_up`` as the grouping id.

    ``distinct_cols`` maps output columns to the id columns whose distinct non-null values they
    count. The id columns must share a type. The ``summed`` column is summed and keeps its name.
    """
    measure = F.col("_measure")
    id_cols = [F.col(column).alias(name) for name, column in distinct_cols.items()]
    first_measure_value = F.when(measure == next(iter(distinct_cols)), F.col(summed))
    occurrences = (
        df.unpivot([*dimensions, summed], id_cols, "_measure", "_id")
        .groupBy("_id", "_measure", *dimensions)
        .agg(F.sum(first_measure_value).alias(summed))
    )

    # Every subset of three dimensions is a prefix of one of their three rotations.
    is_first: dict[int, Column] = {}
    for start in range(len(dimensions)):
        order = dimensions[start:] + dimensions[:start]
        previous_col = f"_previous_{start}"
        window = Window.partitionBy("_id", "_measure").orderBy(*order)
        occurrences = occurrences.withColumn(
            previous_col, F.lag(F.struct(*dimensions)).over(window)
        )
        for size in range(len(dimensions) + 1):
            is_first[_grouping_id(dimensions, order[:size])] = _differs_from_previous(
                F.col(previous_col), order[:size]
            )

    first_counts = [
        F.count_if(F.isnotnull("_id") & is_first[grouping_id])
        for grouping_id in sorted(is_first)
    ]
    per_cell = occurrences.groupBy(*dimensions, "_measure").agg(
        F.sum(summed).alias(summed), F.array(*first_counts).alias("_entries")
    )
    grouping_cols = [
        F.when(F.getbit("rolled_up", F.lit(bit)) == 0, F.col(dim)).alias(dim)
        for bit, dim in zip((2, 1, 0), dimensions, strict=True)
    ]
    counts = [
        F.sum(F.when(measure == name, F.col("_count"))).alias(name)
        for name in distinct_cols
    ]
    return (
        per_cell.select("*", F.posexplode("_entries").alias("rolled_up", "_count"))
        .groupBy("rolled_up", *grouping_cols)
        .agg(F.sum(summed).alias(summed), *counts)
    )


def _grouping_id(dimensions: Sequence[str], grouping_set: Sequence[str]) -> int:
    return sum(
        2**bit
        for bit, dim in enumerate(reversed(dimensions))
        if dim not in grouping_set
    )


def _differs_from_previous(previous: Column, dimensions: Sequence[str]) -> Column:
    changes = [~previous[dim].eqNullSafe(F.col(dim)) for dim in dimensions]
    return reduce(or_, changes, previous.isNull())

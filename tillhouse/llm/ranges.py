"""Deterministic range partitioning, balanced by row weight.

Spark's built-in range partitioning uses a sample that depends on the input partitioning.
This module samples by key hash instead, so the boundaries are the same in every run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES_PER_RANGE = 32


def compute_range_boundaries(
    df: DataFrame, key: str, weight: Column, target_weight: int, min_ranges: int
) -> list[int]:
    """Return the lower bound of every range except the first.

    Each range has a total weight of about ``target_weight`` or less. Keys must be distinct
    integers. About ``SAMPLES_PER_RANGE`` keys per range are collected to the driver.
    """
    total_weight = df.agg(F.sum(weight)).first()[0] or 0
    n_ranges = max(min_ranges, -(-total_weight // target_weight))
    sample_interval = max(1, total_weight // (n_ranges * SAMPLES_PER_RANGE))
    sample = df.filter(F.pmod(F.xxhash64(key), F.lit(sample_interval)) < weight).select(
        key
    )
    keys = sorted(row[0] for row in sample.collect())
    return [
        keys[idx]
        for idx in sorted({len(keys) * i // n_ranges for i in range(n_ranges)} - {0})
    ]


def range_partition_id(key: Column, boundaries: Sequence[int]) -> Column:
    """Return the zero-based index of the range containing ``key``, using binary search."""
    if not boundaries:
        return F.lit(0)
    boundary_array = F.split(F.lit(",".join(map(str, boundaries))), ",").cast(
        "array<bigint>"
    )
    steps = F.lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])

    def advance(idx: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, idx + step - 1) <= key, idx + step
        ).otherwise(idx)

    return F.aggregate(steps, F.lit(0), advance)

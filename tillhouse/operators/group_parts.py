"""Deduplication and a lookup join in a single shuffle.

Rows are partitioned by the join key, their *group*, which the deduplication key must determine.
This co-locates duplicates with their lookup row. Large groups are salted with a hash of the
deduplication key, and the lookup row is replicated for each salt value.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.dedup import deduplicate_by_key

ROWS_PER_PART = 500_000
# Expected number of sampled rows for a group or key large enough to fill a partition.
SAMPLES_PER_PARTITION = 100


class GroupSizes(NamedTuple):
    """Estimated partition count per large group, and whether any single key fills a partition."""

    parts: dict[str, int]
    has_hot_key: bool


def estimate_group_sizes(
    rows: DataFrame, group: Column, keys: Sequence[Column]
) -> GroupSizes:
    """Detect large groups and hot keys from a small sample. Estimates only affect performance."""
    fraction = min(1.0, SAMPLES_PER_PARTITION / ROWS_PER_PART)
    sample = rows.sample(fraction, 0).select(
        group.alias("group"), F.xxhash64(*keys).alias("key")
    )
    fill_ratio = F.col("count") / (fraction * ROWS_PER_PART)
    large_groups = (
        sample.filter(F.isnotnull("group"))
        .groupBy("group", "key")
        .count()
        .groupBy("group")
        .agg(
            F.ceil(F.sum(fill_ratio)).alias("parts"),
            F.bool_or(fill_ratio > 1).alias("hot"),
        )
        .filter(F.col("parts") > 1)
        .collect()
    )
    return GroupSizes(
        {row.group: row.parts for row in large_groups},
        any(row.hot for row in large_groups),
    )


def distinct_with_lookup(
    rows: DataFrame, lookup: DataFrame, join_key: str, sizes: GroupSizes
) -> DataFrame:
    """Deduplicate rows and add the ``lookup`` columns, null for an unmatched or null join key.

    Hashing cannot split identical rows. If they would fill a partition, they are first
    deduplicated map-side, at the cost of an extra shuffle.
    """
    value_cols = [name for name in rows.columns if name != join_key]
    if sizes.has_hot_key:
        rows = rows.distinct()
    salt_counts = F.create_map(
        *[F.lit(entry) for pair in sizes.parts.items() for entry in pair]
    )
    num_salts = F.coalesce(
        salt_counts.cast("map<string, bigint>")[F.col(join_key)], F.lit(1)
    )
    salted_keys = [join_key, "_part"]
    salted = rows.withColumn(
        "_part", F.pmod(F.xxhash64(*value_cols), num_salts)
    ).repartition(*salted_keys)
    # The join reuses the deduplication sort, which also keeps similar rows adjacent.
    deduplicated = deduplicate_by_key(salted, [*salted_keys, *value_cols], [F.lit(0)])
    replicated_lookup = lookup.withColumn(
        "_part", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return deduplicated.join(replicated_lookup, salted_keys, "left").drop("_part")

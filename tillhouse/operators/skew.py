"""Skew handling that routes only oversized groups through a slower, distributed code path."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import broadcast_if_small, join_lookup
from tillhouse.storage.scratch import materialize

MAX_ROWS_PER_GROUP = 100_000

GroupTransform = Callable[[DataFrame], DataFrame]


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    transform_small: GroupTransform,
    transform_large: GroupTransform,
    max_rows: int = MAX_ROWS_PER_GROUP,
) -> DataFrame:
    """Apply ``transform_small`` to groups of up to ``max_rows`` rows, else ``transform_large``.

    Both must produce equivalent results. ``df`` is read more than once and should be materialized.
    """
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_size"))
    large_groups = group_sizes.filter(F.col("_size") > max_rows)
    if large_groups.isEmpty():
        return transform_small(df)
    flagged = join_lookup(
        df, broadcast_if_small(materialize(large_groups, "large-groups")), keys
    )
    is_large = F.isnotnull("_size")
    small_result = transform_small(flagged.filter(~is_large).drop("_size"))
    return small_result.unionByName(
        transform_large(flagged.filter(is_large).drop("_size"))
    )

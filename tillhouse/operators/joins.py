"""Joins between a large, skewed table and a lookup that may be too large to broadcast.

Spark broadcasts the lookup if it is small enough, and otherwise shuffles both sides and splits
skewed partitions. This skew handling requires both sides to come directly from a shuffle, which
Spark would skip for a lookup already grouped by the join key. Null-safe equality hashes
differently from a plain key, which keeps that shuffle in the plan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.storage.files import total_bytes

MAX_BROADCAST_BYTES = 8 * 2**20
MAX_BROADCAST_FILES = 256


def is_broadcastable(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether ``df`` is backed by a few files totalling at most ``max_bytes``."""
    files = df.inputFiles()
    has_few_files = 0 < len(files) <= MAX_BROADCAST_FILES
    return has_few_files and total_bytes(df.sparkSession, files) <= max_bytes


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the input files of ``lookup`` are small; otherwise it is shuffled.

    Intended for low-cardinality join keys, such as currencies or days, which shuffle unevenly.
    """
    return F.broadcast(lookup) if is_broadcastable(lookup, max_bytes) else lookup


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join ``lookup`` on ``keys`` with null-safe equality, adding its non-key columns."""
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def semi_join_on_keys(
    df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys occur in ``batch``. A small batch avoids shuffling ``df``."""
    return join_lookup(df, batch.select(*keys).distinct(), keys, "left_semi")


def join_as_of(
    df: DataFrame, dimension: DataFrame, key: str, time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``columns`` from the version with ``valid_from <= time_col < valid_to``, null if none."""
    versions = dimension.select(key, "valid_from", "valid_to", *columns)
    is_valid = (F.col("valid_from") <= F.col(time_col)) & (
        F.col(time_col) < F.col("valid_to")
    )
    return join_lookup(df, versions, [key], where=is_valid).drop(
        "valid_from", "valid_to"
    )

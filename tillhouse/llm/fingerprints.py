"""Homomorphic fingerprints of the multiset of a text's paragraphs.

Based on Bellare and Micciancio, "A New Paradigm for Collision-free Hashing" (Eurocrypt 1997). Each
paragraph is hashed to a wide vector, and a fingerprint is the element-wise sum of these vectors
modulo 2^32. Paragraph order doesn't matter, and updates are incremental: inserting or deleting a
paragraph adds or subtracts its vector without rereading the rest of the text.

A vector's elements (lanes) are uniformly distributed around zero and far smaller than the modulus,
so a fingerprint is also a random projection of the paragraph counts and can be used to estimate
cosine similarity. It protects against accidental collisions, not adversarial ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANES = 128
HASH_BITS = 12
SUM_BITS = 32


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a text as an array of ``LANES`` integers.

    Paragraphs are the non-empty segments between line feeds. Each is hashed in full, and duplicates
    are counted. A text with no paragraphs, such as a null or empty one, yields the zero vector.
    """
    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), "")
    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))

    def add_vector(sums: Column, digest: Column) -> Column:
        def add_lane(total: Column, lane: Column) -> Column:
            return total + F.shiftright(F.xxhash64(lane, digest), 64 - HASH_BITS)

        return F.transform(sums, add_lane)

    zero = F.array_repeat(F.lit(0).cast("long"), LANES)
    return F.aggregate(
        digests, zero, add_vector, lambda sums: F.transform(sums, _wrap_to_int32)
    )


def inserted(old_fingerprint: Column | str, paragraphs: Column | str) -> Column:
    """Return the updated fingerprint after inserting ``paragraphs`` anywhere in the text."""
    return F.zip_with(
        old_fingerprint,
        fingerprint(paragraphs),
        lambda a, b: _wrap_to_int32(a.cast("long") + b),
    )


def deleted(old_fingerprint: Column | str, paragraphs: Column | str) -> Column:
    """Return the updated fingerprint after deleting ``paragraphs`` from the text."""
    return F.zip_with(
        old_fingerprint,
        fingerprint(paragraphs),
        lambda a, b: _wrap_to_int32(a.cast("long") - b),
    )


def compute_group_fingerprints(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute one ``fingerprint`` over all ``text`` in each group, such as a shard or a corpus.

    The result is independent of row order, so two copies of a corpus always match. Null is a valid
    grouping key, duplicate rows are counted, and an empty input produces no groups.
    """
    group = F.struct(*keys).alias("group")
    lanes = docs.select(group, F.posexplode(fingerprint("text")).alias("lane", "value"))
    total = F.pmod(
        F.sum(F.col("value").cast("decimal(10)")), F.lit(2**SUM_BITS)
    ).cast("long")
    sums = lanes.groupBy("group", "lane").agg(_wrap_to_int32(total).alias("value"))
    vector = F.sort_array(F.collect_list(F.struct("lane", "value")))["value"]
    return (
        sums.groupBy("group")
        .agg(vector.alias("fingerprint"))
        .select("group.*", "fingerprint")
    )


def estimate_cosine_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity of two texts' paragraph counts, clamped to [0, 1].

    Equal fingerprints give exactly 1. Otherwise the standard error is at most 1 / sqrt(``LANES``).
    """

    def dot(u: Column, v: Column) -> Column:
        products = F.zip_with(u, v, lambda a, b: a.cast("double") * b)
        return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)

    cosine = F.try_divide(dot(left, right), F.sqrt(dot(left, left) * dot(right, right)))
    return F.when(left == right, 1.0).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), cosine))
    )


def to_hex(vector: Column | str) -> Column:
    """Format a fingerprint as a string with eight lowercase hex digits per lane."""

    def lane_to_hex(lane: Column) -> Column:
        return F.lpad(
            F.hex(lane.cast("long").bitwiseAND(2**SUM_BITS - 1)), SUM_BITS // 4, "0"
        )

    return F.lower(F.array_join(F.transform(vector, lane_to_hex), ""))


def _wrap_to_int32(total: Column) -> Column:
    """Reduce a sum modulo 2^32 to a signed 32-bit integer."""
    return F.shiftright(F.shiftleft(total, 64 - SUM_BITS), 64 - SUM_BITS).cast("int")

"""Generate candidate pairs for a Jaccard similarity join using adaptive prefix filtering.

Wang, Li and Feng, "Can We Beat the Prefix Filtering?" (SIGMOD 2012). Under a global token order,
two similar sets share a token in their minimal prefixes, plus one more for each token by which
both prefixes are extended. Longer prefixes cost more to compare but leave fewer pairs to verify,
so each set uses the length with the lowest estimated cost.

A pair's first common token is in both minimal prefixes, so only these go into the inverted index.
Additional matches are counted for the pairs that co-occur in a posting list.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arithmetic import ceil_div
from tillhouse.llm.shingles import PARITY_WORDS
from tillhouse.operators.joins import join_lookup
from tillhouse.storage.scratch import Workspace

MAX_MATCHES = 8
POSTINGS_PER_TILE = 512


def build_adaptive_prefixes(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``id`` and ``prefix`` for each set (``doc_id``, ``shingles``) that could have a match.

    Tokens are ordered by ascending frequency. Tokens unique to one set sort first, so they count
    towards its prefix length but don't need to be stored. A ``prefix`` has:

    - ``size`` and ``shared``: the set's token count, and how many also occur in another set;
    - ``tokens``: the shared tokens of the prefix, in order;
    - ``matches``: the number of common tokens that a prefix of this length can require;
    - ``crowding``: the mean length of its posting lists, which is highest at a cluster's centre.
    """
    tokens = shingle_sets.select(
        F.col("doc_id").alias("id"),
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles").alias("token"),
    )
    shared_token_counts = (
        tokens.groupBy("token")
        .agg((F.count("*") - 1).alias("others"))
        .filter("others > 0")
    )
    set_window = Window.partitionBy("id")
    reverse_window = set_window.orderBy(F.desc("others"), F.desc("token"))
    required_overlap = ceil_div(
        F.col("size") * threshold.numerator, threshold.denominator
    )
    # A prefix that ends with a token of level n can require n matches.
    level = required_overlap - F.col("remaining") + 1
    longest_prefixes = (
        join_lookup(tokens, shared_token_counts, ["token"], "inner")
        .withColumn("remaining", F.row_number().over(reverse_window).cast("long"))
        .filter(level <= MAX_MATCHES)
        .withColumn(
            "entries", F.sum("others").over(set_window.orderBy(F.desc("remaining")))
        )
        .withColumn("shared", F.max("remaining").over(set_window))
        .withColumn("met", F.max(F.when(level == 1, F.col("entries"))).over(set_window))
        .filter(F.col("shared") >= required_overlap)
    )
    # Each candidate costs a scan of the prefix, and each match costs a scan of the full set.
    # A match must account for ``level`` of the other occurrences of the prefix's tokens.
    estimated_matches = F.least("met", F.col("entries") / level)
    cost = F.col("met") * level + estimated_matches * F.col("size")
    sorted_tokens = F.sort_array(F.collect_list(F.struct(level, "token")))[
        "token"
    ].alias("tokens")
    mean_list_length = (F.col("met") / (F.col("size") - required_overlap + 1)).alias(
        "crowding"
    )
    return (
        longest_prefixes.withColumn("cost", F.when(level >= 1, F.struct(cost, level)))
        .withColumn("matches", F.min_by(level, "cost").over(set_window))
        .filter(level <= F.col("matches"))
        .groupBy("id", "size", "shared", "matches", "met")
        .agg(sorted_tokens)
        .select(
            "id",
            F.struct("size", "shared", "tokens", "matches", mean_list_length).alias(
                "prefix"
            ),
        )
    )


def build_postings(prefixes: DataFrame) -> DataFrame:
    """Emit a posting per minimal-prefix ``token``; ``remaining`` counts it and all later tokens."""
    minimal_prefix = F.slice(
        "tokens", 1, (F.size("tokens") - F.col("matches") + 1).cast("int")
    )
    exploded = prefixes.select("id", "prefix.*").select(
        "*", F.posexplode(minimal_prefix)
    )
    remaining = (F.col("shared") - F.col("pos")).alias("remaining")
    return exploded.select(
        F.col("col").alias("token"), "id", "size", remaining, "crowding"
    )


def find_hub_pairs(
    postings: DataFrame, hubs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each set's ``id`` with the hub (``token``, ``other``) it co-occurs with most often."""
    is_candidate = (F.col("id") != F.col("other.id")) & _passes_positional_filter(
        threshold
    )
    candidates = join_lookup(postings, hubs, ["token"], "inner", is_candidate)
    counts = candidates.groupBy("id", F.col("other.id").alias("other_id")).count()
    most_frequent_hub = F.max_by("other_id", F.struct("count", "other_id"))
    return counts.groupBy("id").agg(most_frequent_hub.alias("other_id"))


def find_posting_list_pairs(
    postings: DataFrame, parities: DataFrame, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Return the ``id``, ``other_id`` pairs that share a posting list and differ in ``label``.

    Sets with a list's most frequent label are indexed but never probe, so they are not paired with
    each other. Long lists are split into tiles to spread them across tasks. The join condition drops
    pairs whose ``parities`` differ in too many bits, which prunes nearly all pairs at the edge of a
    large cluster.
    """
    label_stats = postings.groupBy("token", "label").agg(
        F.count("*").alias("sets"), F.min("size").alias("least_size")
    )
    list_stats = label_stats.groupBy("token").agg(
        F.count("*").alias("labels"),
        F.max_by("label", F.struct("sets", "label")).alias("commonest"),
        F.min("least_size").alias("least_size"),
        ceil_div(F.sum("sets"), POSTINGS_PER_TILE).alias("tiles"),
    )
    can_match = F.col("remaining") >= min_overlap(
        F.col("size"), F.col("least_size"), threshold
    )
    is_probe = (F.col("label") != F.col("commonest")).alias("looks")
    entries = join_lookup(
        postings, list_stats.filter("labels > 1"), ["token"], "inner", can_match
    )
    entries = join_lookup(entries, parities, ["id"], "inner")
    posting_columns = ["id", "size", "remaining", "label", "parity"]
    entries = workspace.store(
        entries.select("token", "tiles", *posting_columns, is_probe), "lists"
    )

    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    probe_side = entries.filter("looks").select(
        "token", all_tiles.alias("tile"), *posting_columns
    )
    assigned_tile = F.pmod(F.xxhash64("id"), F.col("tiles")).alias("tile")
    index_side = entries.select(
        "token", assigned_tile, F.struct(*posting_columns, "looks").alias("other")
    )
    is_canonical_pair = ~F.col("other.looks") | (F.col("other.label") < F.col("label"))
    is_candidate = (
        is_canonical_pair
        & _passes_positional_filter(threshold)
        & _passes_bitmap_filter(threshold)
    )
    candidates = join_lookup(
        probe_side, index_side, ["token", "tile"], "inner", is_candidate
    )
    id_columns = ["id", "other.id"]
    return (
        candidates.select(F.greatest(*id_columns), F.least(*id_columns))
        .toDF("id", "other_id")
        .distinct()
    )


def prefixes_match(left: Column, right: Column, threshold: Fraction) -> Column:
    """Check that two prefixes share at least as many tokens as the smaller of their ``matches``."""
    required_matches = F.least(left.matches, right.matches)
    required_overlap = min_overlap(left["size"], right["size"], threshold)

    def truncate_prefix(prefix: Column) -> Column:
        length = F.greatest(
            prefix.shared - required_overlap + required_matches, F.lit(0)
        )
        return F.slice(prefix.tokens, 1, length.cast("int"))

    return (
        F.size(F.array_intersect(truncate_prefix(left), truncate_prefix(right)))
        >= required_matches
    )


def min_overlap(size: Column, other_size: Column, threshold: Fraction) -> Column:
    """Return the minimum overlap that sets of these sizes need to reach the Jaccard threshold."""
    numerator, denominator = threshold.as_integer_ratio()
    return ceil_div(
        (size.cast("long") + other_size) * numerator, numerator + denominator
    )


def _passes_positional_filter(threshold: Fraction) -> Column:
    required_overlap = min_overlap(F.col("size"), F.col("other.size"), threshold)
    return F.least("remaining", "other.remaining") >= required_overlap


def _passes_bitmap_filter(threshold: Fraction) -> Column:
    parity = F.col("parity")
    other_parity = F.col("other.parity")
    hamming_distance = sum(
        F.bit_count(parity[i].bitwiseXOR(other_parity[i])) for i in range(PARITY_WORDS)
    )
    size = F.col("size")
    other_size = F.col("other.size")
    return hamming_distance <= size + other_size - 2 * min_overlap(
        size, other_size, threshold
    )

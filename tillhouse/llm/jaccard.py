"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets, using the smallest document id as the representative.
2. Prune sets with too many exclusive shingles (found in no other document) to meet the threshold.
3. Build adaptive prefixes for the remaining sets, and verify candidate pairs that share enough
   prefix tokens against their full sets.

``docs`` requires ``doc_id`` and ``text``; other columns are ignored. A null, empty or blank text
has an empty set and matches nothing. Texts are never truncated. Rows are deduplicated by id,
keeping the maximum text, and rows with a null id are excluded from the join.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.prefixes import (
    build_adaptive_prefixes,
    find_hub_pairs,
    find_posting_list_pairs,
    min_overlap,
    build_postings,
    prefixes_match,
)
from tillhouse.llm.shingles import (
    count_exclusive_shingles,
    set_digests,
    build_shingle_sets,
)
from tillhouse.llm.tables import select_unique_keyed_rows, deduplicate_by_key
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import broadcast_if_small, join_lookup
from tillhouse.storage.scratch import Workspace

# Posting lists longer than this are matched against a hub first to reduce candidate pairs.
LONG_POSTING_LIST_THRESHOLD = 16


@dataclass(frozen=True)
class JaccardJoinResult:
    """Similarity links between distinct shingle sets, and the mapping from documents to sets.

    ``members`` has ``doc_id``, ``n_shingles`` and ``set_id``, the smallest id with the same set.
    ``links`` has the set ids ``high`` and ``low`` and their ``jaccard`` similarity.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    spanning: bool = False,
) -> JaccardJoinResult:
    """Link shingle sets whose Jaccard similarity is greater than or equal to ``threshold``.

    With ``spanning``, a link may be omitted if its endpoints are already connected. The connected
    components are unchanged, but n near-duplicates take about n comparisons instead of n squared.
    """
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    if not 0 < exact_threshold <= 1 or shingle_words < 1:
        raise ValueError("threshold must be in (0, 1] and shingle_words at least 1")
    docs = select_unique_keyed_rows(docs, "doc_id", "text")
    with Workspace(docs.sparkSession) as workspace:
        digests = workspace.store(set_digests(docs, shingle_words), "set-digests")
        members = workspace.keep(
            workspace.store(_assign_set_ids(digests), "set-members")
        )
        candidate_ids = workspace.store(
            _find_candidate_ids(docs, members, shingle_words, exact_threshold),
            "hopeful-sets",
        )
        candidate_docs = docs.join(
            broadcast_if_small(candidate_ids), "doc_id", "left_semi"
        )
        sets = workspace.store(
            build_shingle_sets(candidate_docs, shingle_words), "sets"
        )
        search = _SimilaritySearch(sets, exact_threshold, workspace)
        hub_links = search.links_to_hubs() if spanning else []
        links = reduce(
            DataFrame.union, hub_links, search.other_links(hub_links)
        ).select(
            F.greatest("id", "other_id").alias("high"),
            F.least("id", "other_id").alias("low"),
            "jaccard",
        )
        return JaccardJoinResult(
            members, workspace.keep(workspace.store(links.distinct(), "links"))
        )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and
    ``set_id`` for each document.
    """
    joined = jaccard_join(docs, shingle_words, threshold, spanning=True)
    set_ids = joined.members.filter(F.col("doc_id") == F.col("set_id")).select("set_id")
    components = find_connected_components(
        set_ids, "set_id", joined.links.select("high", "low")
    )
    return join_lookup(joined.members, components, ["set_id"]).select(
        "doc_id", "n_shingles", F.col("group_id").alias("component_id"), "set_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each component, plus any rows with a null id."""
    docs = deduplicate_by_key(docs, "doc_id", "text")
    components = group_near_duplicates(docs, shingle_words, threshold)
    with Workspace(docs.sparkSession) as workspace:
        duplicates = components.filter(F.col("doc_id") != F.col("component_id")).select(
            "doc_id"
        )
        duplicates = workspace.keep(workspace.store(duplicates, "copies"))
    return docs.join(
        broadcast_if_small(duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def _assign_set_ids(digests: DataFrame) -> DataFrame:
    groups = digests.filter("n_shingles > 0").groupBy("digest")
    digest_stats = groups.agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    return join_lookup(digests, digest_stats.filter("copies > 1"), ["digest"]).select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("set_id")
    )


def _find_candidate_ids(
    docs: DataFrame, members: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return the ids of sets that share enough shingles with other documents to possibly match."""
    total_shingles = members.agg(F.sum("n_shingles")).first()[0] or 0
    sets = members.filter("doc_id = set_id AND n_shingles > 0")
    n_shared = F.col("n_shingles") - F.zeroifnull("n_private")
    return (
        sets.join(
            count_exclusive_shingles(docs, shingle_words, total_shingles),
            "doc_id",
            "left",
        )
        .filter(n_shared >= min_overlap(F.col("n_shingles"), n_shared, threshold))
        .select("doc_id")
    )


class _SimilaritySearch:
    """Finds similarity links (``id``, ``other_id``, ``jaccard``) among stored shingle sets."""

    def __init__(self, sets: DataFrame, threshold: Fraction, workspace: Workspace):
        self.threshold, self.work = threshold, workspace
        self.sets = sets.select("doc_id", "shingles")
        self.parities = sets.select(F.col("doc_id").alias("id"), "parity")
        self.prefixes = workspace.store(
            build_adaptive_prefixes(sets, threshold), "prefixes"
        )

    def links_to_hubs(self) -> list[DataFrame]:
        """Compare the sets in each long posting list with its hub, the most central set.

        Repeats with new hubs for the unmatched sets while each round at least halves the number
        of pairs in the long lists.
        """
        hub_links = []
        unmatched = build_postings(self.prefixes)
        prev_pair_count = float("inf")
        hub = F.max(F.struct("crowding", "id", "size", "remaining")).alias("other")
        while True:
            posting_stats = unmatched.groupBy("token").agg(
                F.count("*").alias("sets"), hub
            )
            hubs = self.work.store(
                posting_stats.filter(F.col("sets") > LONG_POSTING_LIST_THRESHOLD),
                "hubs",
            )
            pair_count = hubs.agg(F.sum(F.pow("sets", 2))).first()[0]
            if not pair_count or pair_count > prev_pair_count / 2:
                return hub_links
            prev_pair_count = pair_count
            links = self._similar(
                find_hub_pairs(unmatched, broadcast_if_small(hubs), self.threshold)
            )
            hub_links.append(self.work.store(links, "hub-links"))
            resolved_ids = hub_links[-1].select("id").union(hubs.select("other.id"))
            unmatched = unmatched.join(
                broadcast_if_small(resolved_ids), "id", "left_anti"
            )

    def other_links(self, hub_links: list[DataFrame]) -> DataFrame:
        """Find all links except those between sets that ``hub_links`` connects to the same hub."""
        postings = build_postings(self.prefixes).withColumn("label", F.col("id"))
        if hub_links:
            hub_lookup = broadcast_if_small(reduce(DataFrame.union, hub_links))
            postings = postings.join(hub_lookup, "id", "left")
            postings = postings.withColumn("label", F.coalesce("other_id", "id"))
        return self._similar(
            find_posting_list_pairs(postings, self.parities, self.threshold, self.work)
        )

    def _similar(self, pairs: DataFrame) -> DataFrame:
        """Apply the prefix filter, then verify the remaining pairs against their full sets."""
        left, right = F.col("one"), F.col("other")
        candidates = self._with_both(pairs, self.prefixes)
        candidates = candidates.filter(prefixes_match(left, right, self.threshold))
        overlap = F.size(F.array_intersect(left, right))
        jaccard = overlap / (F.size(left) + F.size(right) - overlap)
        return (
            self._with_both(candidates, self.sets)
            .filter(overlap >= min_overlap(F.size(left), F.size(right), self.threshold))
            .select("id", "other_id", jaccard.alias("jaccard"))
        )

    def _with_both(self, pairs: DataFrame, lookup: DataFrame) -> DataFrame:
        """Join both sides of each pair to an (id, value) lookup, adding ``one`` and ``other``."""
        joined = pairs = self.work.store(pairs.select("id", "other_id"), "pairs")
        for key, value_col in (("id", "one"), ("other_id", "other")):
            filtered_lookup = lookup.toDF(key, value_col).join(
                broadcast_if_small(pairs), key, "left_semi"
            )
            joined = join_lookup(joined, filtered_lookup, [key], "inner")
        return joined

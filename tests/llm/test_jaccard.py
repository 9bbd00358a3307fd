import random
import re
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    apply_random_edits,
    random_words,
    random_text,
)
from tillhouse.llm import prefixes, shingles
from tillhouse.llm.jaccard import (
    drop_near_duplicates,
    jaccard_join,
    group_near_duplicates,
)


def shingle_set(text: str | None, size: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - size + 1, bool(words)))
    return frozenset(tuple(words[start : start + size]) for start in starts)


def brute_force_jaccard_join(docs, size: int, threshold: str):
    """Return each document's group assignment and all links between distinct shingle sets."""
    shingle_sets = {doc_id: shingle_set(text, size) for doc_id, text in sorted(docs)}
    first_id_by_set = {}
    set_ids = {
        i: first_id_by_set.setdefault(ngrams, i) if ngrams else i
        for i, ngrams in shingle_sets.items()
    }
    links = [
        (high_id, low_id, len(a & b) / len(a | b))
        for (a, low_id), (b, high_id) in combinations(first_id_by_set.items(), 2)
        if Fraction(len(a & b), len(a | b)) >= Fraction(threshold)
    ]
    group_ids = dict(set_ids)
    for high_id, low_id, _ in links:
        merged = {group_ids[high_id], group_ids[low_id]}
        group_ids = {
            i: min(merged) if group_id in merged else group_id
            for i, group_id in group_ids.items()
        }
    return [
        (i, len(shingle_sets[i]), group_ids[i], set_ids[i]) for i in shingle_sets
    ], links


def make_near_duplicate_docs() -> list[tuple[int, str]]:
    """Generate star and chain clusters of edited copies near the threshold; some share a passage."""
    rng, texts = random.Random(1), []
    for seed, num_copies in enumerate([2, 3, 5, 10, 40, 90]):
        words = random_words(seed, rng.randint(20, 120)) + random_words(99, 40) * (
            seed % 2
        )
        for _ in range(num_copies):
            variant = apply_random_edits(
                words, rng, rng.randint(0, 4), random_words(98, 9)
            )
            texts.append(" ".join(variant))
            words = variant if rng.random() < 0.1 else words
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(60)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.fixture(autouse=True)
def small_buckets_and_tiles(monkeypatch):
    monkeypatch.setattr(shingles, "SHINGLES_PER_BUCKET", 5000)
    monkeypatch.setattr(prefixes, "POSTINGS_PER_TILE", 7)


@pytest.mark.parametrize("size, threshold", [(4, "0.85"), (2, "0.5")])
def test_jaccard_join_matches_brute_force(spark, size, threshold):
    result = jaccard_join(
        make_df(spark, DOCUMENTS_SCHEMA, make_near_duplicate_docs()),
        size,
        float(threshold),
    )
    assert_rows_equal(
        result.links,
        brute_force_jaccard_join(make_near_duplicate_docs(), size, threshold)[1],
    )


def test_hub_based_grouping_matches_brute_force(spark):
    groups_df = group_near_duplicates(
        make_df(spark, DOCUMENTS_SCHEMA, make_near_duplicate_docs())
    )
    assert_rows_equal(
        groups_df, brute_force_jaccard_join(make_near_duplicate_docs(), 5, "0.8")[0]
    )


def test_spanning_join_emits_few_links_for_large_near_duplicate_group(spark):
    words = random_words(0, 200)
    docs = [
        (i, " ".join([*words[: i % 200], f"own{i}", *words[i % 200 :]]))
        for i in range(600)
    ]
    links_df = jaccard_join(make_df(spark, DOCUMENTS_SCHEMA, docs), spanning=True).links
    assert 599 <= links_df.count() < 1200


def test_adaptive_prefixes_are_extended_only_when_cheap(spark):
    frequent_shingles = list(range(100, 197))
    shingle_sets = [
        (0, [-1, -2, -3, *frequent_shingles]),
        (1, [-1, -2, -3, *frequent_shingles]),
        (2, list(range(100))),
    ]
    shingle_sets += [
        (3, list(range(100))),
        *[(i, frequent_shingles) for i in range(4, 200)],
    ]
    prefixes_df = prefixes.build_adaptive_prefixes(
        make_df(spark, "doc_id long, shingles array<long>", shingle_sets),
        Fraction("0.98"),
    )
    lengths_df = prefixes_df.filter("id IN (0, 2)").select(
        "id", "prefix.matches", F.size("prefix.tokens")
    )
    assert_rows_equal(lengths_df, [(0, 1, 3), (2, 8, 10)])


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 200_000)
    boundary_texts = [" ".join(f"w{i}" for i in range(count)) for count in (14, 12, 10)]
    texts = [
        None,
        "",
        " \t\n",
        "A b",
        "a\vB",
        "a b c",
        "É",
        "é",
        "a b",
        long_text,
        long_text + " x",
    ]
    docs = list(enumerate(texts + boundary_texts))
    docs_df = make_df(
        spark, DOCUMENTS_SCHEMA, [*docs, docs[3], (5, "a b"), (None, "a b")]
    )
    docs_df = docs_df.withColumns(
        {name: F.lit("x") for name in ("set_id", "row", "rank", "count")}
    )
    expected = brute_force_jaccard_join(docs, 5, "0.8")[0]
    assert [row[2] for row in expected] == [0, 1, 2, 3, 3, 5, 6, 7, 8, 9, 9, 11, 11, 13]
    assert_rows_equal(group_near_duplicates(docs_df), expected)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id"), {(row[2],) for row in expected} | {(None,)}
    )


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError):
        jaccard_join(make_df(spark, DOCUMENTS_SCHEMA, []), threshold=0)

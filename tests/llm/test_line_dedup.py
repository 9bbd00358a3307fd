import random
from functools import cache

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    apply_random_edits,
    is_native,
    random_text,
)
from tillhouse.llm.line_dedup import drop_duplicate_lines, repeated_lines
from tillhouse.llm.queries import deduplicated_lines


@cache
def within(left: str, right: str, max_edits: int) -> bool:
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    if not max_edits or left == right:
        return left == right
    subproblems = [(left[1:], right), (left, right[1:]), (left[1:], right[1:])]
    return any(within(*pair, max_edits - 1) for pair in subproblems)


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_character_level_duplicates_match_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    base_lines = [
        rng.choices("abé🙂", k=length) for length in (1, 3, 7, 8, 16, 17, 33, 70, 600)
    ]

    def make_line() -> str:
        return "".join(
            apply_random_edits(rng.choice(base_lines), rng, rng.randint(0, 3), "abé🙂")
        )

    docs = [(i, "\n".join(make_line() for _ in range(6))) for i in range(-5, 45)]
    lines = {
        (i, line_no): line
        for i, text in docs
        for line_no, line in enumerate(text.split("\n"))
        if line
    }
    expected = [
        key
        for key, line in lines.items()
        if any(
            within(line, lines[earlier_key], max_edits)
            for earlier_key in lines
            if earlier_key < key
        )
    ]
    duplicates = repeated_lines(
        make_df(spark, DOCUMENTS_SCHEMA, docs), max_edits
    ).collect()
    assert_rows_equal([row[:2] for row in duplicates], expected)
    for row in duplicates:
        pair = lines[row[:2]], lines[row[2:4]]
        assert row[2:4] < row[:2]
        assert row.distance == min(edits for edits in range(3) if within(*pair, edits))


def test_handles_edge_case_rows(spark):
    long_text = random_text(0, 100_000)
    text_with_typo = long_text[:300_000] + "#" + long_text[300_001:]
    docs = [
        (1, "a first line\n\n \na first line\nthe end\n"),
        (2, "new here\n\n \na first lime\nthe ends"),
        (3, "the end"),
        (3, "the end"),
        (4, None),
        (5, ""),
        (6, long_text),
        (7, f"{text_with_typo}\n{long_text}##"),
        (None, "the end"),
    ]
    conflicting_columns = {name: F.lit("x") for name in ("line", "gone", "row")}
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, docs).withColumns(conflicting_columns)
    deduped_df = drop_duplicate_lines(docs_df, removed="cut")
    assert is_native(deduped_df)
    assert_rows_equal(
        deduped_df.select(*conflicting_columns).distinct(), [("x", "x", "x")]
    )
    assert_rows_equal(
        deduped_df.drop(*conflicting_columns),
        [
            (1, "a first line\n\n \nthe end\n", [3]),
            (2, "new here\n\n ", [3, 4]),
            (3, "", [0]),
            (4, None, []),
            (5, "", []),
            (6, long_text, []),
            (7, f"{long_text}##", [0]),
            (None, "the end", []),
        ],
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_word_level_duplicates_match_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    words = ["an", "and", "bé", "cido", "🙂"]
    base_lines = [
        rng.choices(words, k=length) for length in (1, 4, 5, 6, 16, 17, 33, 150)
    ]

    def make_line() -> str:
        line = " ".join(
            apply_random_edits(rng.choice(base_lines), rng, rng.randint(0, 3), words)
        )
        return "".join(apply_random_edits(line, rng, rng.choice([0, 0, 1]), "a \t"))

    def is_near_duplicate(left: str, right: str, edits: int) -> bool:
        tokenized = tuple(left.split()), tuple(right.split())
        if min(map(len, tokenized)) >= 5 and within(*tokenized, edits):
            return True
        both_long = all(
            len(line.split()) >= 5 or len(line) >= 40 for line in (left, right)
        )
        return within(left, right, edits if both_long else 0)

    docs = [(i, "\n".join(make_line() for _ in range(6))) for i in range(40)]
    lines = {
        (i, line_no): line
        for i, text in docs
        for line_no, line in enumerate(text.split("\n"))
    }
    expected = [
        key
        for key, line in lines.items()
        if line.strip()
        and any(
            is_near_duplicate(line, lines[earlier_key], max_edits)
            for earlier_key in lines
            if earlier_key < key
        )
    ]
    duplicates = repeated_lines(
        make_df(spark, DOCUMENTS_SCHEMA, docs), max_edits, by_words=True
    ).collect()
    assert_rows_equal([row[:2] for row in duplicates], expected)
    for row in duplicates:
        pair = lines[row[:2]], lines[row[2:4]]
        assert row[2:4] < row[:2]
        assert row.distance == min(
            edits for edits in range(3) if is_near_duplicate(*pair, edits)
        )


def test_query_and_stage_drop_one_word_variants_except_short_lines(spark, tmp_path):
    # The lines and their misspellings are synthetic test data.
    originals = ["the old mill stands by the river", "It.", "see you soon", "河" * 50]
    duplicates = [
        "the old bakery stands by the river",
        "the old mill stands by the frozen river",
        "old mill stands by the river",
        "the oldmill stands by the river",
        "河" * 49 + "山",
        "It.",
    ]
    unique_lines = ["If.", "see you later", "a new mill stands by the river", "山" * 50]
    docs_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, "\n".join(originals)), (2, "\n".join(duplicates + unique_lines))],
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [(1, "\n".join(originals)), (2, "\n".join(unique_lines))]
    assert_rows_equal(
        deduplicated_lines(spark, str(tmp_path)).drop("removed_lines"), expected
    )
    assert_rows_equal(
        corpus_pipeline.dedup_lines(spark, docs_df, str(tmp_path)), expected
    )

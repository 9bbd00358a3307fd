import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import DOCUMENTS_SCHEMA, is_native, random_text
from tillhouse.llm import fingerprints
from tillhouse.llm.fingerprints import (
    to_hex,
    deleted,
    fingerprint,
    inserted,
    estimate_cosine_similarity,
)


def test_fingerprints_are_equal_iff_paragraph_multisets_are_equal(spark):
    long_text = random_text(0, 200_000)
    equivalence_classes = [
        [None, "", "\n\n"],
        ["a\nb", "b\na", "\nb\n\na\n"],
        ["a\nb\na", "a\na\nb"],
        ["a b"],
        ["a\n" * 2**16],
        [long_text],
        [long_text + "."],
    ]
    docs = [
        (class_id, text)
        for class_id, texts in enumerate(equivalence_classes)
        for text in texts
    ]
    result_df = make_df(spark, DOCUMENTS_SCHEMA, docs).select(
        "doc_id", to_hex(fingerprint("text"))
    )
    assert is_native(result_df)
    pairs = set(result_df.collect())
    assert (
        len(pairs) == len({digest for _, digest in pairs}) == len(equivalence_classes)
    )
    assert dict(pairs)[0] == "0" * 8 * fingerprints.LANES


def test_fingerprints_support_incremental_inserts_and_deletes(spark):
    max_fingerprint = F.array_repeat(F.lit(2**31 - 1), fingerprints.LANES)
    updated = deleted(
        inserted(fingerprint(F.lit("a\nb\nc")), F.lit("d\na")), F.lit("b")
    )
    invariants_df = spark.range(1).select(
        updated == fingerprint(F.lit("a\nd\nc\na")),
        deleted(inserted(max_fingerprint, F.lit("a")), F.lit("a")) == max_fingerprint,
    )
    assert_rows_equal(invariants_df, [(True, True)])


def test_cosine_similarity_approximates_paragraph_overlap(spark):
    def make_paragraphs(start: int) -> str:
        return "\n".join(random_text(seed, 8) for seed in range(start, start + 20))

    docs = [(start, make_paragraphs(start)) for start in (0, 2, 10, 20)] + [(99, None)]
    similarity = estimate_cosine_similarity(
        fingerprint("text"), fingerprint(F.lit(make_paragraphs(0)))
    )
    scores = dict(
        make_df(spark, DOCUMENTS_SCHEMA, docs).select("doc_id", similarity).collect()
    )
    assert (scores[0], scores[99]) == (1, 0)
    assert [scores[2], scores[10], scores[20]] == pytest.approx([0.9, 0.5, 0], abs=0.2)


def test_group_fingerprint_equals_fingerprint_of_concatenated_texts(spark):
    schema = "lane string, text string"
    docs_df = make_df(
        spark, schema, [("x", "a\nb"), ("x", "a\nb"), ("x", None), (None, "c")]
    )
    concatenated_df = make_df(spark, schema, [("x", "b\nb\na\na"), (None, "c")])
    expected_df = concatenated_df.select("lane", fingerprint("text"))
    assert_rows_equal(
        fingerprints.compute_group_fingerprints(docs_df, ["lane"]), expected_df
    )
    assert fingerprints.compute_group_fingerprints(docs_df.limit(0), ["lane"]).isEmpty()

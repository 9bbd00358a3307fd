from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import DOCUMENTS_SCHEMA, random_words, random_text
from tillhouse.llm.quality import TrainingConfig, fit, filter_by_quality, with_scores

FAST_TRAINING_CONFIG = TrainingConfig(buckets=2**14, steps=2000)


def made_up(seed: int) -> tuple[int, str, int]:
    """Return a synthetic document labelled 1 for plain text or 0 for all-caps or repeated words."""
    words = random_words(seed, 60)
    if seed % 4 == 0:
        return seed, " ".join(f"{word.upper()}!!" for word in words), 0
    if seed % 4 == 1:
        return seed, " ".join(f"{word} " * 4 for word in words), 0
    return seed, " ".join(words), 1


@pytest.fixture(scope="module")
def labelled(spark):
    return make_df(spark, f"{DOCUMENTS_SCHEMA}, label int", map(made_up, range(400)))


@pytest.fixture(scope="module")
def model(labelled):
    return fit(labelled, labelled.filter("doc_id < 300"), FAST_TRAINING_CONFIG)


def test_classifies_held_out_documents_accurately(labelled, model):
    held_out_rows = with_scores(labelled.filter("doc_id >= 300"), model).collect()
    assert sum((row.score >= 0.5) == row.label for row in held_out_rows) >= 98


def test_model_is_independent_of_partitioning_and_duplicate_rows(labelled, model):
    duplicated_df = labelled.union(labelled).repartition(5)
    retrained_model = fit(
        duplicated_df, duplicated_df.filter("doc_id < 300"), FAST_TRAINING_CONFIG
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


@pytest.mark.parametrize("bound", [{"max_examples": 0}, {"max_bytes": 10}])
def test_scores_are_neutral_without_training_examples(labelled, bound):
    untrained_model = fit(labelled, labelled, replace(FAST_TRAINING_CONFIG, **bound))
    assert_rows_equal(
        with_scores(labelled, untrained_model).select("score").distinct(), [(0.5,)]
    )


def test_handles_edge_case_rows(spark, model):
    text_with_noisy_suffix = random_text(0, 20_000) + " LOUD!!" * 200_000
    clean_text = random_text(1, 50)
    docs = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, text_with_noisy_suffix),
        (5, clean_text),
        (5, clean_text),
        (None, clean_text),
    ]
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, docs).withColumns(
        {"score": F.lit("x"), "row": F.lit("x")}
    )
    scores = {row.doc_id: row.score for row in with_scores(docs_df, model).collect()}
    assert 0 <= scores[1] == scores[2] == scores[3] <= 1
    assert scores[4] < 0.5 < scores[5] == scores[None]
    expected = [(*doc, "x", "x") for doc in docs if scores[doc[0]] >= 0.5]
    assert_rows_equal(filter_by_quality(docs_df, model, 0.5), expected)
    assert with_scores(docs_df.limit(0), model).isEmpty()

    labels_df = make_df(
        spark, "doc_id long, label int", [(1, 0), (2, 0), (3, None), (5, 1), (9, 1)]
    )
    assert_rows_equal(
        filter_by_quality(
            docs_df, fit(docs_df, labels_df, FAST_TRAINING_CONFIG), 0.5
        ).filter("doc_id < 4"),
        [],
    )

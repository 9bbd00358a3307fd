from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import make_arrow_table
from tests.llm.corpus import random_text
from tillhouse.llm.tables import read_table
from tillhouse.storage.scratch import materialize

CORPUS_SCHEMA = (
    "doc_id long, text string, source string, n_chars long, score string, row string"
)


def write_corpus(corpus_dir, docs, labels) -> str:
    rows = [
        (i, text, source, text and len(text) or 0, "x", None)
        for i, text, source in docs
    ]
    pq.write_table(
        make_arrow_table(CORPUS_SCHEMA, rows), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("doc_id long, quality int", labels),
        corpus_dir / "labels.parquet",
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    clean = {i: f"{random_text(i, 80)}\n{random_text(-i - 500, 9)}" for i in range(30)}
    # Synthetic low-quality documents.
    low_quality = {
        i: random_text(i, 80).upper().replace(" ", "!! ") for i in range(30, 40)
    }
    edge_cases = {
        40: clean[0],
        41: f"{random_text(1, 80)} and some more",
        42: f"{random_text(42, 80)}\n{random_text(-502, 9)}.",
        43: None,
        44: "",
        45: random_text(45, 50_000),
    }
    docs = [
        (i, text, ["a", "b", None][i % 3])
        for i, text in (clean | low_quality | edge_cases).items()
    ]
    labels = [(i, int(i not in low_quality)) for i in (*range(38), 43, 44)] + [
        (45, None)
    ]
    corpus_dir = write_corpus(
        tmp_path, [*docs, docs[3], (None, random_text(46, 80), "a")], labels
    )

    df = read_table(spark, corpus_dir, "documents")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert df.columns == ["doc_id", "text", "source", "n_chars", "score", "row"]
        df = materialize(stage(spark, df, corpus_dir), name)
        stage_outputs.append(df.collect())
    filtered, line_deduped, near_deduped, mixed, tokenized = (
        Counter(row.doc_id for row in rows) for rows in stage_outputs
    )
    assert filtered == Counter([*clean, *edge_cases, 3, None])
    assert filtered - line_deduped == Counter([3, 40])
    assert line_deduped - near_deduped == Counter([41])
    assert (
        mixed == tokenized
        and max(mixed.values()) == 3
        and not {43, 44, None} & set(mixed)
    )
    shortened_row = next(row for row in stage_outputs[1] if row.doc_id == 42)
    assert shortened_row[1:5] == (
        random_text(42, 80),
        "a",
        len(random_text(42, 80)),
        "x",
    )
    assert {row[:2] for row in stage_outputs[3]} == {
        (row.doc_id, row.text) for row in stage_outputs[4]
    }


@pytest.mark.parametrize("docs", [[], [(1, None, None)]])
def test_corpus_without_words_produces_no_tokens(spark, tmp_path, docs):
    tokens_df = corpus_pipeline.run(spark, write_corpus(tmp_path, docs, []))
    assert tokens_df.columns == ["doc_id", "ids", "n_tokens", "text"]
    assert tokens_df.isEmpty()

import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.helpers import assert_rows_equal
from tillhouse.crosscheck import crosscheck_sql
from tillhouse.llm import queries
from tillhouse.llm.bpe import tokenizer_path


def column_by_id(sample_dir, table: str, column: str) -> dict:
    rows = pq.read_table(sample_dir / f"{table}.parquet").to_pylist()
    return {row["doc_id"]: row[column] for row in rows}


@pytest.mark.parametrize(
    "query, table",
    [
        (queries.jaccard_groups, "documents"),
        (queries.archived_pages, "pages"),
        (queries.nearest_vectors, "embeddings"),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, table):
    result_df = query(spark, str(sample_dir))
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample_dir / table}.parquet'"
        )
        cursor = connection.execute(crosscheck_sql(query.__name__))
        assert result_df.columns == [column[0] for column in cursor.description]
        assert_rows_equal(result_df, cursor.fetchall())


def test_token_digests_match_reference_tokenizer(spark, sample_dir):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER))
    expected = []
    for doc_id, text in column_by_id(sample_dir, "documents", "text").items():
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256_hex(",".join(map(str, token_ids))),
                sha256_hex(text),
            )
        )
    assert_rows_equal(queries.token_digests(spark, str(sample_dir)), expected)


def test_predicts_quality_of_held_out_documents(spark, sample_dir):
    labels = column_by_id(sample_dir, "labels", "quality")
    rows = queries.quality_scores(spark, str(sample_dir)).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert sum(row.predicted == labels[row.doc_id] for row in eval_rows) >= 0.95 * len(
        eval_rows
    )


def test_each_source_meets_target_word_count(spark, sample_dir):
    rows = queries.source_mix(spark, str(sample_dir)).collect()
    words_by_source = Counter()
    for row in rows:
        words_by_source[row.source] += row.taken
    assert all(abs(words_by_source[row.source] - row.target) <= 0.5 for row in rows)
    assert all(row.taken <= 3 * row.size for row in rows)
    assert words_by_source.total() == pytest.approx(
        sum(row.size for row in rows), abs=len(words_by_source)
    )


def test_assigns_all_documents_to_balanced_shards(spark, sample_dir):
    rows = queries.document_shards(spark, str(sample_dir)).collect()
    texts = column_by_id(sample_dir, "documents", "text")
    payloads = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in payloads.items()
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    assert sorted(row.slot * 24 + row.shard for row in rows) == list(range(len(texts)))

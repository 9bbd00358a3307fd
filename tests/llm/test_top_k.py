import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, make_df
from tillhouse.llm.top_k import BlockIndex, quantized, top_k

VECTORS_SCHEMA = "vec_id long, terms array<long>"


def brute_force_top_k(queries, corpus, k: int) -> list[tuple]:
    rows = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in corpus
            if i != query_id
        ]
        rows += [
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return rows


@pytest.mark.parametrize("spread", [1, 10**6, 10**9])
def test_top_k_matches_brute_force_with_ties_and_large_values(spark, spread):
    rng = random.Random(spread)
    corpus = [
        (i, [rng.randint(-spread, spread) for _ in range(3)]) for i in range(-50, 250)
    ]
    queries = corpus[::7]
    input_dfs = make_df(spark, VECTORS_SCHEMA, queries), make_df(
        spark, VECTORS_SCHEMA, corpus
    )
    result_df = top_k(*input_dfs, k=5, block_size=3, segment_size=70, batch_size=20)
    assert_rows_equal(result_df, brute_force_top_k(queries, corpus, 5))


def test_prunes_blocks_that_cannot_reach_top_k():
    noise = np.random.default_rng(0).integers(-3, 4, (1600, 16))
    vectors = np.repeat(np.eye(16, dtype=np.int64) * 100, 100, axis=0) + noise
    index = BlockIndex(np.arange(1600), vectors, block_size=10)
    ids, _ = index.search(vectors[555], 5, None)
    assert list(ids) == list(np.argsort(-(vectors @ vectors[555]), kind="stable")[:5])
    assert index.blocks_scored <= 10


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [None, [1.0, None], [float("nan"), 1.0], [float("-inf"), 1.0]]
    rows = [(1, [0.5, -0.3]), (1, [0.5, -0.3]), (2, [1.0]), (3, []), (None, [1.0, 1.0])]
    vectors_df = make_df(
        spark,
        "vec_id long, embedding array<float>",
        [*rows, *enumerate(invalid_embeddings, 4)],
    )
    vectors_df = vectors_df.withColumns(
        {"terms": quantized("embedding", 4), "segment": F.lit("x")}
    )
    valid_vectors = [(1, [2, -2]), (2, [4]), (3, [])]
    assert_rows_equal(
        top_k(vectors_df, vectors_df, 5),
        brute_force_top_k(valid_vectors, valid_vectors, 5),
    )
    assert top_k(vectors_df, make_df(spark, VECTORS_SCHEMA, []), 5).isEmpty()
    assert top_k(make_df(spark, VECTORS_SCHEMA, []), vectors_df, 5).isEmpty()

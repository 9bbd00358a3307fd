"""Exact maximum inner product search with block-max pruning.

Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning" (SIGIR 2024).
Vectors with consecutive ids form a block, which stores each term's maximum and, for negative query
weights, its minimum. Their query-weighted sum is an upper bound on every score in the block. Blocks
are scored from the forward index in descending bound order, until a bound is below the k-th score.

The corpus is split into segments and the queries into batches. Each task searches one segment for
one batch, so its memory use is independent of both input sizes. Pruning is effective when adjacent
ids have similar or sparse vectors; with unordered dense vectors, nearly all blocks are scored.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arithmetic import floor_div
from tillhouse.llm.tables import select_unique_keyed_rows
from tillhouse.operators.running import sum_preceding, with_running_aggregates

# Initial number of blocks scored per wave, and its growth factor. Pruning runs after each wave.
FIRST_WAVE, WAVE_GROWTH = 4, 4


class BlockIndex:
    """Forward index with per-term minima and maxima for blocks of consecutive rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int):
        starts = np.arange(0, len(ids), block_size)
        self.maxima = np.maximum.reduceat(vectors, starts)
        self.minima = np.minimum.reduceat(vectors, starts)
        row_indices = starts[:, None] + np.arange(block_size)
        self.filled = row_indices < len(ids)
        self.ids = ids.take(row_indices, mode="clip")
        self.forward = vectors.take(row_indices, axis=0, mode="clip")
        self.blocks_scored = 0

    def search(
        self, query: np.ndarray, k: int, skip_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` rows, excluding ``skip_id``."""
        upper_bounds = self.maxima @ np.maximum(query, 0) + self.minima @ np.minimum(
            query, 0
        )
        pending = np.argsort(-upper_bounds)
        wave_size = FIRST_WAVE
        ids = np.empty(0, np.int64)
        scores = np.empty(0, query.dtype)
        kth_score = -np.inf
        while len(pending):
            blocks = pending[:wave_size]
            pending = pending[wave_size:]
            wave_size = wave_size * WAVE_GROWTH
            self.blocks_scored += len(blocks)
            wave_scores = self.forward[blocks] @ query
            wave_ids = self.ids[blocks]
            is_candidate = self.filled[blocks] & (wave_scores >= kth_score)
            if skip_id is not None:
                is_candidate &= wave_ids != skip_id
            ids = np.concatenate([ids, wave_ids[is_candidate]])
            scores = np.concatenate([scores, wave_scores[is_candidate]])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            if len(top_indices) == k:
                # A block whose bound equals the k-th score may contain a tie with a smaller id.
                kth_score = scores[-1]
                pending = pending[upper_bounds[pending] >= kth_score]
        return ids, scores.astype(np.int64)


def quantized(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``; null and non-finite values become null."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(value * scale))

    return F.transform(vector, quantize_component)


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_own: bool = True,
    block_size: int = 16,
    segment_size: int = 8192,
    batch_size: int = 2048,
) -> DataFrame:
    """Return ``query_id``, one-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k``.

    Both inputs need ``vec_id`` and ``terms``, an integer array; other columns are ignored. Ties are
    broken by the smaller id, and ``skip_own`` excludes the row with the query's own id. A query
    with fewer than ``k`` candidates returns all of them. Scores must fit in 64 bits.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Rows are
    deduplicated by id, keeping the greatest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, corpus = _filter_valid_vectors(queries), _filter_valid_vectors(corpus)
    n_segments = max(1, -(-corpus.count() // segment_size))
    n_batches = max(1, -(-queries.count() // batch_size))

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))

    indexed = with_running_aggregates(
        corpus, [], ["vec_id"], place=sum_preceding(F.lit(1))
    )
    tile_keys = ["segment", "batch"]
    corpus_tiles = indexed.select(
        floor_div(F.col("place"), segment_size),
        explode_range(n_batches),
        *corpus.columns
    )
    query_tiles = queries.select(
        explode_range(n_segments), F.pmod(F.xxhash64("vec_id"), F.lit(n_batches)), "*"
    )
    corpus_tiles, query_tiles = (
        df.toDF(*tile_keys, *corpus.columns).groupBy(*tile_keys)
        for df in (corpus_tiles, query_tiles)
    )
    search = partial(_search_tile, k=k, skip_own=skip_own, block_size=block_size)
    hits = corpus_tiles.cogroup(query_tiles).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("terms").cast("array<long>")
    )
    return select_unique_keyed_rows(typed, "vec_id", "terms").filter(
        F.forall("terms", F.isnotnull)
    )


def _search_tile(
    rows: pa.Table, queries: pa.Table, *, k: int, skip_own: bool, block_size: int
) -> pa.Table:
    hits = [np.empty((3, 0), np.int64)]
    if len(rows) and len(queries):
        rows = rows.sort_by("vec_id")
        vectors = _to_matrix(
            pa.chunked_array(rows["terms"].chunks + queries["terms"].chunks)
        )
        index = BlockIndex(rows["vec_id"].to_numpy(), vectors[: len(rows)], block_size)
        for query_id, query in zip(queries["vec_id"].to_numpy(), vectors[len(rows) :]):
            ids, scores = index.search(query, k, query_id if skip_own else None)
            hits.append(np.stack([np.full_like(ids, query_id), ids, scores]))
    return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as matrix rows, using the fastest dtype that keeps all inner products exact."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(1, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    max_score = max(int(matrix.max()), -int(matrix.min())) ** 2 * matrix.shape[1]
    dtype_limits = {
        np.float32: 2**24,
        np.float64: 2**53,
        np.int64: 2**63,
        object: np.inf,
    }
    return matrix.astype(
        next(dtype for dtype, limit in dtype_limits.items() if max_score < limit)
    )

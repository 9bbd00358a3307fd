"""Build word shingle sets and count the shingles exclusive to each document.

Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size yields
a single shingle of all its words, and a text with no words yields none. Each shingle is
represented by a 64-bit hash.
"""

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays

SHINGLES_PER_BUCKET = 2**20
PARITY_WORDS = 16


def set_digests(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and a 128-bit ``digest`` that matches for equal sets."""

    def compute_digests(doc_ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
        digests = [hashlib.sha256(shingles).digest()[:16] for shingles in sets]
        return pa.record_batch(
            {"doc_id": doc_ids, "n_shingles": _set_sizes(sets), "digest": digests}
        )

    return _map_shingle_sets(
        docs,
        shingle_words,
        compute_digests,
        "doc_id long, n_shingles long, digest binary",
    )


def build_shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each ``doc_id`` with its distinct ``shingles`` and a ``parity`` bitmap.

    Each shingle flips one bit, so the Hamming distance between two bitmaps is a lower bound on
    the size of the sets' symmetric difference.
    """

    def compute_parity(shingles: np.ndarray) -> np.ndarray:
        n_bits = 64 * PARITY_WORDS
        flip_counts = np.bincount(
            (shingles % n_bits).astype(np.int64), minlength=n_bits
        )
        return np.packbits(flip_counts % 2).view(np.int64)

    def build_batch(doc_ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
        shingles = arrays.to_list_array(
            _set_sizes(sets), np.concatenate(sets).view(np.int64)
        )
        parities = [compute_parity(shingle_set) for shingle_set in sets]
        return pa.record_batch(
            {"doc_id": doc_ids, "shingles": shingles, "parity": parities}
        )

    schema = "doc_id long, shingles array<long>, parity array<long>"
    return _map_shingle_sets(docs, shingle_words, build_batch, schema)


def count_exclusive_shingles(
    docs: DataFrame, shingle_words: int, total_shingles: int
) -> DataFrame:
    """Return ``doc_id`` and ``n_private``, a lower bound on its number of exclusive shingles.

    Every shingle in the corpus is counted, keyed by its bucket and 32 more hash bits. The bucket
    count scales with the corpus, so collisions stay rare, and they can only lower the bound. Each
    input batch emits a shingle at most twice, and skewed buckets are compacted as they are read.
    """
    n_buckets = 1 + total_shingles // SHINGLES_PER_BUCKET

    def partition_shingles(doc_ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
        owners = np.repeat(doc_ids.to_numpy(), _set_sizes(sets))
        shingles, owners = _limit_to_two_per_key(np.concatenate(sets), owners)
        bucket_ids = ((shingles >> 32) % n_buckets).astype(
            np.min_scalar_type(n_buckets)
        )
        return arrays.pack_by_bucket(
            bucket_ids, keys=shingles.astype(np.int32), owners=owners
        )

    def count_exclusive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays.release_unused_memory()
        keys, owners = _merge_bucket_keys(batches)
        order = np.argsort(keys)
        is_boundary = np.concatenate([[True], np.diff(keys[order]) != 0, [True]])
        exclusive_indices = order[is_boundary[:-1] & is_boundary[1:]]
        owners, counts = np.unique(owners[exclusive_indices], return_counts=True)
        bucket_ids = arrays.mix64(owners.view(np.uint64)) % n_buckets
        yield arrays.pack_by_bucket(
            bucket_ids, owners=owners, counts=counts.astype(np.int32)
        )

    def sum_counts(table: pa.Table) -> pa.Table:
        owners, inverse = np.unique(
            arrays.flatten_list_column(table, "owners"), return_inverse=True
        )
        sums = np.bincount(inverse, arrays.flatten_list_column(table, "counts")).astype(
            np.int64
        )
        return pa.table({"doc_id": owners, "n_private": sums})

    return (
        _map_shingle_sets(
            docs,
            shingle_words,
            partition_shingles,
            "bucket long, keys array<int>, owners array<long>",
        )
        .groupBy("bucket")
        .applyInArrow(
            count_exclusive, "bucket long, owners array<long>, counts array<int>"
        )
        .groupBy("bucket")
        .applyInArrow(sum_counts, "doc_id long, n_private long")
    )


def _limit_to_two_per_key(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep at most two occurrences of each key, which is enough to show it isn't exclusive."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    excess_indices = order[2:][sorted_keys[2:] == sorted_keys[:-2]]
    return np.delete(keys, excess_indices), np.delete(owners, excess_indices)


def _merge_bucket_keys(
    batches: Iterator[pa.RecordBatch], thin_after: int = 2 * SHINGLES_PER_BUCKET
) -> tuple[np.ndarray, np.ndarray]:
    """Merge a bucket's keys and owners, compacting periodically to bound memory for hot keys."""
    chunks, n_uncompacted = [], 0
    for batch in batches:
        keys = arrays.flatten_list_column(batch, "keys")
        chunks.append((keys, arrays.flatten_list_column(batch, "owners")))
        n_uncompacted += len(keys)
        if n_uncompacted > thin_after:
            chunks = [_limit_to_two_per_key(*map(np.concatenate, zip(*chunks)))]
            n_uncompacted = 0
    return tuple(map(np.concatenate, zip(*chunks)))


def _map_shingle_sets(
    docs: DataFrame,
    shingle_words: int,
    func: Callable[[pa.Array, list[np.ndarray]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield func(batch["doc_id"], _shingle_texts(batch["text"], shingle_words))

    texts = docs.select(
        F.col("doc_id").cast("long"), "text", F.octet_length("text").alias("bytes")
    )
    return arrays.map_blocks(texts, process_batches, schema)


def _shingle_texts(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    word_counts, word_ids, vocabulary = arrays.split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that a short one still produces a single complete shingle.
    padding = np.arange(len(texts)) * shingle_words
    padded = np.zeros(len(word_ids) + len(texts) * shingle_words, np.uint64)
    positions = np.arange(len(word_ids)) + np.repeat(padding, word_counts)
    padded[positions] = arrays.hash_words(vocabulary)[word_ids]
    shingles = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    for offset in range(shingle_words):
        shingles = arrays.mix64(shingles + padded[offset : offset + len(shingles)])
    starts = arrays.lengths_to_offsets(word_counts)[:-1] + padding
    stops = starts + np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    return [_sorted_unique(shingles[start:stop]) for start, stop in zip(starts, stops)]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _set_sizes(sets: list[np.ndarray]) -> np.ndarray:
    return np.fromiter(map(len, sets), np.int64)

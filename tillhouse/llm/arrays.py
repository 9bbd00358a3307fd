"""Helpers for working with Arrow and NumPy arrays inside a Spark task."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Texts are processed in blocks of this size to bound Python worker memory.
TEXT_BLOCK_BYTES = 4 * 2**20
ROW_OVERHEAD_BYTES = 16
WORDS_PER_SLICE = 4096
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: word counts per text, dictionary indices and distinct words."""

    counts: np.ndarray
    places: np.ndarray
    distinct: pa.StringArray


def map_blocks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
    block_bytes: int = TEXT_BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` to blocks of rows sized by the ``bytes`` column.

    Sets the session's Arrow batch size limit to ``TEXT_BLOCK_BYTES``. Several copies of each batch
    are held off-heap, so the 64 MB default uses much of an executor's memory overhead.
    """
    df.sparkSession.conf.set(ARROW_BATCH_BYTES_KEY, str(TEXT_BLOCK_BYTES))
    return df.mapInArrow(
        lambda batches: func(_iter_blocks(batches, block_bytes)), schema
    )


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks, ending each block at the row that reaches ``block_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        release_unused_memory()
        ends = np.cumsum(batch["bytes"].fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES)
        while len(batch):
            count = min(
                np.searchsorted(ends, block_bytes - buffered_bytes) + 1, len(batch)
            )
            buffer.append(batch[:count])
            buffered_bytes += ends[count - 1]
            batch = batch[count:]
            ends = ends[count:] - ends[count - 1]
            if buffered_bytes >= block_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
    release_unused_memory()


def release_unused_memory() -> None:
    """Return unused memory to the OS. Arrow's default allocator keeps a worker at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace. Null texts produce no words."""
    splits = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    is_word = pc.greater(pc.binary_length(splits.flatten()), 0)
    text_indices = pc.list_parent_indices(splits).filter(is_word).to_numpy()
    words = splits.flatten().filter(is_word).dictionary_encode()
    counts = np.bincount(text_indices, minlength=len(texts))
    return TokenizedTexts(counts, words.indices.to_numpy(), words.dictionary)


def iter_slices(words: pa.StringArray) -> Iterator[pa.StringArray]:
    """Yield small slices of ``words`` for memory-intensive operations, always at least one."""
    for start in range(0, max(1, len(words)), WORDS_PER_SLICE):
        yield words[start : start + WORDS_PER_SLICE]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_string_array(lengths: np.ndarray, data: np.ndarray) -> pa.StringArray:
    offsets = pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32))
    return pa.StringArray.from_buffers(
        len(lengths), offsets, pa.py_buffer(data.astype(np.uint8))
    )


def bytes_of(strings: pa.StringArray | pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte length of each string and a zero-copy view of their concatenated bytes."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32)[strings.offset :][: len(strings) + 1]
    return (
        np.diff(offsets),
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_words(words: pa.StringArray) -> np.ndarray:
    """Compute a 64-bit hash of each word by summing the hashes of its (position, byte) pairs."""
    hashes = []
    for lengths, data in map(bytes_of, iter_slices(words)):
        starts = lengths_to_offsets(lengths)[:-1]
        positions = np.arange(1, len(data) + 1) - np.repeat(starts, lengths)
        byte_hashes = mix64(mix64((positions << 8 | data).astype(np.uint64)))
        hashes.append(np.add.reduceat(byte_hashes, starts))
    return np.concatenate(hashes)


def pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Build one row of lists per ``bucket``, far cheaper to shuffle than one row per value."""
    order = np.argsort(buckets, kind="stable")
    bucket_ids, lengths = np.unique(buckets, return_counts=True)
    lists = {
        name: to_list_array(lengths, values[order]) for name, values in columns.items()
    }
    return pa.record_batch({"bucket": pa.array(bucket_ids, pa.int64())} | lists)


def flatten_list_column(table: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(table[column]).to_numpy()

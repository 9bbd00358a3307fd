"""Compressed encodings for sending integer arrays through a shuffle."""

from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from tillhouse.llm.arrays import lengths_to_offsets

COMPRESSION_LEVEL = 1


class RaggedArray(NamedTuple):
    """Variable-length lists: their lengths, flattened values, and the number of lists per chunk."""

    lengths: np.ndarray
    values: np.ndarray
    per_parcel: np.ndarray


def compress_lists(lists: RaggedArray) -> pa.BinaryArray:
    """Compress each chunk. The dtype's maximum terminates each list, so it must not be a value.

    Chunks shrink as the number of shuffle destinations grows, down to one list each, so the array
    operations are vectorized across all chunks.
    """
    lengths, values, lists_per_chunk = lists
    data = np.insert(
        values, lengths_to_offsets(lengths)[1:], np.iinfo(values.dtype).max
    ).tobytes()
    byte_offsets = (
        lengths_to_offsets(lengths + 1)[lengths_to_offsets(lists_per_chunk)]
        * values.itemsize
    )
    compress = zstandard.ZstdCompressor(COMPRESSION_LEVEL).compress
    chunks = [
        compress(data[start:stop]) for start, stop in pairwise(byte_offsets.tolist())
    ]
    return pa.array(chunks, pa.binary())


def decompress_lists(
    chunks: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> RaggedArray:
    """Decompress any chunks that ``compress_lists`` produced from values of ``dtype``."""
    buffers = list(map(zstandard.ZstdDecompressor().decompress, chunks.to_pylist()))
    delimited = np.frombuffer(b"".join(buffers), dtype)
    is_sentinel = delimited == np.iinfo(dtype).max
    list_ends = np.flatnonzero(is_sentinel)
    chunk_offsets = (
        lengths_to_offsets(np.fromiter(map(len, buffers), np.int64))
        // delimited.itemsize
    )
    lengths = np.diff(list_ends, prepend=-1) - 1
    return RaggedArray(
        lengths,
        delimited[~is_sentinel],
        np.diff(np.searchsorted(list_ends, chunk_offsets)),
    )


def compress_int_arrays(*arrays: np.ndarray) -> list[bytes]:
    """Compress each array of 32-bit integers as byte planes, least significant first."""
    compressed = []
    for values in arrays:
        width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
        planes = values.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :width].T
        compressed.append(
            bytes([width]) + zstandard.compress(planes.tobytes(), COMPRESSION_LEVEL)
        )
    return compressed


def decompress_int_arrays(compressed: Iterable[bytes]) -> list[np.ndarray]:
    """Decompress the arrays encoded by ``compress_int_arrays``."""
    arrays = []
    for data in compressed:
        planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
            data[0], -1
        )
        arrays.append(
            sum(plane.astype(np.uint32) << 8 * i for i, plane in enumerate(planes))
        )
    return arrays

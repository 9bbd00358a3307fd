import numpy as np
import pytest

from tillhouse.llm.packing import (
    RaggedArray,
    compress_lists,
    compress_int_arrays,
    decompress_lists,
    decompress_int_arrays,
)


@pytest.mark.parametrize("value_type", [np.uint8, np.uint16, np.uint32])
def test_decompresses_any_subset_of_chunks(value_type):
    max_value = np.iinfo(value_type).max - 1
    values = np.array([0, max_value, 7, 8, 9, 1], value_type)
    chunks = compress_lists(
        RaggedArray(np.array([2, 0, 3, 1]), values, np.array([2, 0, 1, 1]))
    )
    decompressed = decompress_lists(chunks.take([3, 1, 0]), value_type)
    assert [array.tolist() for array in decompressed] == [
        [1, 2, 0],
        [1, 0, max_value],
        [1, 0, 2],
    ]


def test_empty_input_produces_no_chunks():
    empty = np.array([], np.uint8)
    chunks = compress_lists(RaggedArray(empty, empty, empty))
    assert [len(array) for array in (chunks, *decompress_lists(chunks, np.uint8))] == [
        0,
        0,
        0,
        0,
    ]


def test_int_arrays_round_trip_at_every_byte_width():
    int_lists = [[], [0], [255, 256], [2**24, 3], [2**32 - 1]]
    compressed = compress_int_arrays(
        *[np.array(values, np.int64) for values in int_lists]
    )
    assert [
        values.tolist() for values in decompress_int_arrays(compressed)
    ] == int_lists

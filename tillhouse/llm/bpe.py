"""Byte-level BPE tokenization using a lookup table of distinct words.

Merging is the expensive part of BPE and depends only on the word, so each distinct word in the
corpus is encoded once:

1. Spark splits the texts into words. Each block of texts is dictionary-encoded into its distinct
   words and a layout that maps each position to one of them.
2. The words are hash-partitioned into buckets. Each bucket holds one shard of the lookup table: it
   encodes its words once and responds to every requesting block. Even a frequent word is requested
   only once per block.
3. The responses are shuffled back to their block and joined to its layout by position.

Words, token ids and layouts are shuffled as compressed arrays, because one row per word would make
the shuffle several times larger than the corpus.
"""

import json
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from tillhouse.llm import arrays
from tillhouse.llm.packing import (
    RaggedArray,
    compress_lists,
    compress_int_arrays,
    decompress_lists,
    decompress_int_arrays,
)

# A word includes its leading whitespace. No token crosses from non-whitespace into whitespace,
# so a word encodes the same in isolation as in context.
WORD_PATTERN = r"(?U)\s*+\S+|\s+"
BLOCKS_PER_BUCKET = 4
# Messages are exchanged between buckets (ids from 0 up) and blocks (ids from -1 down).
MESSAGE_SCHEMA = pa.schema(
    {
        "sender": pa.int64(),
        "to": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "layout": pa.list_(pa.binary()),
        "parcel": pa.binary(),
    }
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return a tokenizer file's path in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def encode(
    docs: DataFrame, tokenizer_file: str, block_bytes: int = 4 * 2**20
) -> DataFrame:
    """Tokenize ``text`` and return ``doc_id`` and the token ``ids`` for every row.

    Token ids match those of the ``tokenizers`` library without added special tokens, truncation or
    padding; a special token that appears literally in a text is encoded as its id. Null and empty
    texts produce no tokens, and long texts are encoded in full. ``doc_id`` may be null or
    duplicated, and other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer = _load_tokenizer(tokenizer_file)
    id_type = np.min_scalar_type(_token_id_count(tokenizer))
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = spark.sparkContext.defaultParallelism
    buckets = max(parallelism, total_bytes // (BLOCKS_PER_BUCKET * block_bytes))
    # Sort so that a retried task produces the same blocks regardless of input row order.
    words = texts.sortWithinPartitions("doc_id", "text").select(
        "doc_id",
        F.octet_length("text").alias("bytes"),
        F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("words"),
    )
    schema = from_arrow_schema(MESSAGE_SCHEMA)

    def encode_bucket(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_requested_words(requests, tokenizer_bc, id_type)

    # Both consumers of the messages reuse the same exchange, so layouts are shuffled only once.
    messages = arrays.map_blocks(
        words, partial(_build_encode_requests, buckets=buckets), schema, block_bytes
    )
    responses = messages.groupBy("to").applyInArrow(encode_bucket, schema)
    blocks = messages.groupBy("to").cogroup(responses.groupBy("to"))
    return blocks.applyInArrow(
        partial(_assemble_token_ids, id_type=id_type), "doc_id long, ids array<int>"
    )


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``ids`` into ``text``, including special tokens. Other columns are preserved.

    Null arrays, null ids and unknown ids decode to an empty string. Invalid UTF-8 becomes U+FFFD.
    The vocabulary table is small, so it is sent to every task as an array and indexed by token id
    within each row. The input is never exploded or shuffled.
    """
    vocab = build_vocab_table(encoded.sparkSession, tokenizer_file)
    pieces_by_id = F.sort_array(F.collect_list(F.struct("id", "piece")))["piece"].cast(
        "array<string>"
    )
    rows = encoded.select(
        F.struct("*").alias("row"), vocab.agg(pieces_by_id).scalar().alias("pieces")
    )
    pieces = F.transform(
        F.coalesce("row.ids", F.array()), lambda token_id: F.get("pieces", token_id)
    )
    text = F.make_valid_utf8(F.array_join(pieces, ""))
    return rows.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def build_vocab_table(spark: SparkSession, tokenizer_file: str) -> DataFrame:
    """Return one row per token ``id``, from 0 to the maximum, with its bytes in ``piece``."""
    # The vocabulary stores printable Latin-1 bytes as is and maps the rest to U+0100 and up.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)).difference(printable))
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {chr(code): byte for code, byte in enumerate(non_printable, 0x100)}

    def token_to_bytes(token: str) -> bytes:
        return (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )

    tokenizer = _load_tokenizer(tokenizer_file)
    ids = range(_token_id_count(tokenizer))
    pieces = [token_to_bytes(tokenizer.id_to_token(token_id) or "") for token_id in ids]
    return spark.createDataFrame(pa.table({"id": ids, "piece": pieces}))


def _load_tokenizer(tokenizer_file: str) -> Tokenizer:
    """Load the tokenizer and validate that it encodes words independently of their context."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(tokenizer.to_str())
    expected_pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    added_tokens_match_whitespace = any(
        token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
        for token in config["added_tokens"]
    )
    is_plain_byte_level = (
        expected_pre_tokenizer.items() <= (config["pre_tokenizer"] or {}).items()
    )
    if config["normalizer"] or added_tokens_match_whitespace or not is_plain_byte_level:
        raise ValueError(f"{tokenizer_file} is not a plain byte-level tokenizer")
    return tokenizer


def _token_id_count(tokenizer: Tokenizer) -> int:
    return max(tokenizer.get_vocab(with_added_tokens=True).values()) + 1


def _build_encode_requests(
    blocks: Iterable[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit messages routing each block's layout to itself and its distinct words to buckets."""
    block_ids = count(-1 - (TaskContext.get().partitionId() << 32), -1)
    for block_id, block in zip(block_ids, blocks):
        words = block["words"].flatten().cast(pa.string()).dictionary_encode()
        word_indices = words.indices.to_numpy()
        # Give frequent words the smallest indices, which compress best.
        by_frequency = np.argsort(-np.bincount(word_indices), kind="stable")
        distinct_words = words.dictionary.take(by_frequency)
        bucket_ids = (arrays.hash_words(distinct_words) % buckets).astype(np.int64)
        layout = compress_int_arrays(
            pc.list_value_length(block["words"]).to_numpy(),
            np.argsort(by_frequency).astype(np.uint32)[word_indices],
            bucket_ids,
        )
        yield _build_message_batch(
            [block_id],
            [block_id],
            doc_ids=[block["doc_id"].to_pylist()],
            layout=[layout],
        )

        target_buckets, counts = np.unique(bucket_ids, return_counts=True)
        lengths, data = arrays.bytes_of(
            distinct_words.take(np.argsort(bucket_ids, kind="stable"))
        )
        # Byte 255 never occurs in UTF-8, so it is safe to use as the word terminator.
        payloads = compress_lists(RaggedArray(lengths, data, counts))
        yield _build_message_batch(
            np.full_like(target_buckets, block_id), target_buckets, parcel=payloads
        )


def _encode_requested_words(
    requests: Iterable[pa.RecordBatch], tokenizer_bc: Broadcast, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Encode each distinct word in a bucket once and respond to each request with token ids.

    A bucket containing a frequent word receives a request from every block, so requests are
    streamed and only the bucket's shard of the lookup table is kept in memory.
    """
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    id_list_type = pa.list_(pa.from_numpy_dtype(id_type))

    def encode_words(words: pa.StringArray) -> pa.ListArray:
        encodings = tokenizer_bc.value.encode_batch_fast(
            words.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], id_list_type)

    cached_words = pa.array([], pa.string())
    cached_ids = pa.array([], id_list_type)
    for batch in requests:
        if batch["to"][0].as_py() < 0:
            return
        arrays.release_unused_memory()
        lengths, data, counts = decompress_lists(batch["parcel"], np.uint8)
        # Dictionary encoding preserves first-seen order, so cached words keep their indices.
        words = pa.concat_arrays(
            [cached_words, arrays.to_string_array(lengths, data)]
        ).dictionary_encode()
        new_words = words.dictionary[len(cached_words) :]
        word_indices = words.indices[len(cached_words) :]
        cached_ids = pa.concat_arrays(
            [cached_ids, *map(encode_words, arrays.iter_slices(new_words))]
        )
        cached_words = words.dictionary
        ids = cached_ids.take(word_indices)
        responses = RaggedArray(
            ids.value_lengths().to_numpy(), ids.flatten().to_numpy(), counts
        )
        yield _build_message_batch(
            batch["to"], batch["sender"], parcel=compress_lists(responses)
        )


def _assemble_token_ids(
    own: pa.Table, responses: pa.Table, *, id_type: np.dtype
) -> pa.Table:
    """Assemble each document's token ids from the block layout in ``own`` and the responses."""
    if own["to"][0].as_py() >= 0:
        return pa.table({})
    arrays.release_unused_memory()
    word_counts, word_indices, bucket_ids = decompress_int_arrays(
        own["layout"][0].as_py()
    )
    lengths, ids, _ = decompress_lists(responses.sort_by("sender")["parcel"], id_type)
    ids_by_word = arrays.to_list_array(lengths, ids.astype(np.int32))
    ids_by_position = ids_by_word.take(
        np.argsort(np.argsort(bucket_ids, kind="stable"))
    ).take(word_indices)
    offsets = ids_by_position.offsets.take(arrays.lengths_to_offsets(word_counts))
    ids_by_document = pa.ListArray.from_arrays(offsets, ids_by_position.values)
    return pa.table({"doc_id": own["doc_ids"][0].values, "ids": ids_by_document})


def _build_message_batch(
    senders: Sequence[int], recipients: Sequence[int], **columns: Sequence
) -> pa.RecordBatch:
    null_columns = {
        field.name: pa.nulls(len(recipients), field.type) for field in MESSAGE_SCHEMA
    }
    return pa.record_batch(
        null_columns | columns | {"sender": senders, "to": recipients},
        schema=MESSAGE_SCHEMA,
    )

import random
import sys

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import DOCUMENTS_SCHEMA, random_text
from tillhouse.llm.bpe import decode, encode, tokenizer_path


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return tokenizer_path("byte_bpe_50k.json")


def test_encode_matches_reference_tokenizer_and_round_trips(
    spark, configure, vocabulary
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    whitespace = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    fragments = [
        *whitespace,
        *"    \n\n\0a1.'é漢🙂\U00011f04",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    fragments += [
        "\N{MONGOLIAN VOWEL SEPARATOR}",
        "\N{ZERO WIDTH SPACE}",
        "\N{BYTE ORDER MARK}",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(2000)]
    docs = list(
        enumerate([None, "", " ", "x" * 50_000, random_text(0, 30_000), *texts])
    )
    docs += [docs[7], (7, "another text"), (None, "no id")]
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, docs).withColumns(
        {"ids": F.lit("x"), "words": F.lit("x")}
    )
    reference = Tokenizer.from_file(vocabulary)
    expected = [(i, reference.encode(text or "").ids, text or "") for i, text in docs]
    assert_rows_equal(
        decode(encode(docs_df, vocabulary, block_bytes=4000), vocabulary), expected
    )


def test_encode_handles_bucket_lookups_spanning_arrow_batches(
    spark, configure, vocabulary
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    docs = [
        (i, f"everywhere {random_text(i, 12)} {random_text(i // 7, 5)}")
        for i in range(150)
    ]
    reference = Tokenizer.from_file(vocabulary)
    encoded_df = encode(
        make_df(spark, DOCUMENTS_SCHEMA, docs), vocabulary, block_bytes=50
    )
    assert_rows_equal(encoded_df, [(i, reference.encode(text).ids) for i, text in docs])


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(spark, vocabulary):
    rng = random.Random(0)
    id_sequences = [rng.choices(range(300), k=12) for _ in range(200)]
    id_sequences += [list(range(50_257)), [60_000, 64], []]
    reference = Tokenizer.from_file(vocabulary)
    expected = [
        ("x", ids, reference.decode(ids, skip_special_tokens=False))
        for ids in id_sequences
    ]
    expected += [("x", None, ""), ("x", [None, 64], "a")]
    encoded_df = make_df(
        spark, "piece string, ids array<int>", [row[:2] for row in expected]
    )
    assert_rows_equal(decode(encoded_df, vocabulary), expected)


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_null_or_empty_text(spark, vocabulary, docs):
    decoded_df = decode(
        encode(make_df(spark, DOCUMENTS_SCHEMA, docs), vocabulary), vocabulary
    )
    assert_rows_equal(decoded_df, [(doc_id, [], "") for doc_id, _ in docs])


def test_rejects_tokenizer_that_normalizes_input(spark):
    with pytest.raises(ValueError):
        encode(
            make_df(spark, DOCUMENTS_SCHEMA, []), tokenizer_path("word_bpe_49k.json")
        )

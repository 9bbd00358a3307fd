"""A fastText-style quality classifier based on supervised subword embeddings.

Joulin et al., "Bag of Tricks for Efficient Text Classification" (EACL 2017). Words, word bigrams
and the character n-grams of words are hashed into an embedding table. A text is represented by the
mean of its embeddings, which a softmax layer maps to the probabilities of low and high quality.

The model is fitted by stochastic gradient descent on a bounded sample, and has a fixed size. Its
scores depend only on the text.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from tillhouse.llm import arrays
from tillhouse.llm.tables import select_unique_keyed_rows

NUM_CLASSES = 2
# Each example updates the output layer in full but embeddings by frequency, so its rate is lower.
OUTPUT_LEARNING_RATE = 0.0005
CHAR_NGRAM_SIZES = (1, 2, 3)
# Words and bigrams use about 15 times the memory of the raw text.
BLOCK_BYTES = 2 * 2**20
# Two embedding rows are reserved. END_OF_TEXT occurs once per text, which signals the text's length.
# REPEATED_WORD covers all bigrams of equal words, so repetition is detected even for unseen words.
END_OF_TEXT, REPEATED_WORD, RESERVED = 0, 1, 2


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    ``max_examples`` and ``max_bytes`` bound the sample of labelled texts, which are not truncated.
    """

    buckets: int = 2**18
    dimensions: int = 8
    max_examples: int = 5000
    max_bytes: int = 32 * 2**20
    steps: int = 15_000
    learning_rate: float = 20.0
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """An embedding per hash bucket, and the weights and biases of the softmax layer."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray


class SparseFeatures(NamedTuple):
    """Feature occurrences: ``rows`` indexes an embedding table, and ``owners`` the word or text."""

    rows: np.ndarray
    owners: np.ndarray


def fit(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on the ``text`` of the documents whose ``doc_id`` has a ``label`` of 0 or 1.

    Examples are sampled by a hash of the id, so training is deterministic. Null texts are treated
    as empty. Rows are deduplicated by id, keeping the greatest text and label. With no training
    examples, every text scores 0.5.
    """
    labels = select_unique_keyed_rows(
        labels.filter(F.col("label").isin(0, 1)), "doc_id", "label"
    )
    docs = select_unique_keyed_rows(docs, "doc_id", "text")
    sizes = docs.select("doc_id", F.zeroifnull(F.octet_length("text")).alias("bytes"))
    sample_key = F.xxhash64(F.lit(config.seed), "doc_id")
    eligible = sizes.filter(F.col("bytes") <= config.max_bytes).join(labels, "doc_id")
    candidates = (
        eligible.orderBy(sample_key, "doc_id").limit(config.max_examples).toArrow()
    )
    sample_size = sum(
        total <= config.max_bytes
        for total in accumulate(candidates["bytes"].to_pylist())
    )
    sample = F.broadcast(
        docs.sparkSession.createDataFrame(candidates[:sample_size], eligible.schema)
    )
    examples = docs.join(sample, "doc_id").toArrow().sort_by("doc_id")
    model = _train_sgd(
        examples["text"].combine_chunks(), examples["label"].to_pylist(), config
    )
    # Feature extraction allocates many small arrays whose memory the process would otherwise retain.
    pa.system_memory_pool().release_unused()
    return model


def with_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Set ``score``, the probability of label 1, on every row. Other columns are kept.

    Texts are not truncated, and null texts are scored as empty.
    """
    scored = _score_documents(docs.drop("score"), model)
    return scored.select("row.*", "score")


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with all columns unchanged."""
    return (
        _score_documents(docs, model)
        .filter(F.col("score") >= min_score)
        .select("row.*")
    )


def _score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    # The output layer is linear, so apply it once to the embedding table instead of to each mean.
    projected = model.embeddings @ model.weights + model.biases
    logit_table = np.column_stack([projected, np.ones(len(projected), projected.dtype)])
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        np.asfortranarray(logit_table)
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _softmax(
                _compute_logits(batch["row"].field("text"), broadcast_table.value)
            )[:, 1]
            yield pa.record_batch({"row": batch["row"], "score": scores})

    rows = docs.select(
        F.struct("*").alias("row"), F.octet_length("text").alias("bytes")
    )
    schema = StructType([rows.schema["row"]]).add("score", DoubleType())
    return arrays.map_blocks(rows, score_batches, schema, BLOCK_BYTES)


def _compute_logits(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """Average each text's rows of ``table``, whose all-ones last column gives the feature count."""
    words = arrays.split_words(texts)
    buckets = len(table)
    vocab_chunks = arrays.iter_slices(words.distinct)
    word_sums = np.concatenate(
        [
            _sum_embeddings(_extract_word_features(chunk, buckets), table, len(chunk))
            for chunk in vocab_chunks
        ]
    )
    occurrences = SparseFeatures(
        words.places, np.repeat(np.arange(len(texts)), words.counts)
    )
    sums = _sum_embeddings(
        _extract_bigram_features(words, buckets), table, len(texts)
    ) + _sum_embeddings(occurrences, word_sums, len(texts))
    return sums[:, :-1] / sums[:, -1:]


def _extract_word_features(words: pa.StringArray, buckets: int) -> SparseFeatures:
    """Hash each word and its character n-grams into buckets."""
    hashes = [arrays.hash_words(words)]
    word_indices = [np.arange(len(words))]

    # Pad each word with spaces to mark its boundaries.
    padded = pc.binary_join_element_wise(" ", words, " ", "")
    utf32_bytes = arrays.bytes_of(padded)[1].tobytes().decode().encode("utf-32-le")
    code_points = np.frombuffer(utf32_bytes, "<u4")
    char_to_word = np.repeat(word_indices[0], pc.utf8_length(padded).to_numpy())
    ngram_hashes = np.zeros(len(code_points) + 1, np.uint64)
    for length in range(1, max(CHAR_NGRAM_SIZES) + 1):
        ngram_hashes = arrays.mix64(ngram_hashes[:-1] + code_points[length - 1 :])
        if length in CHAR_NGRAM_SIZES:
            in_same_word = (
                char_to_word[: len(ngram_hashes)] == char_to_word[length - 1 :]
            )
            hashes.append(ngram_hashes[in_same_word])
            word_indices.append(char_to_word[: len(ngram_hashes)][in_same_word])
    return SparseFeatures(
        _hash_to_bucket(np.concatenate(hashes), buckets), np.concatenate(word_indices)
    )


def _extract_bigram_features(
    words: arrays.TokenizedTexts, buckets: int
) -> SparseFeatures:
    """Hash each text's word bigrams into buckets and add its end-of-text feature."""
    hashes = arrays.hash_words(words.distinct)[words.places]
    text_indices = np.arange(len(words.counts))
    first, second = hashes[:-1], hashes[1:]
    bigrams = _hash_to_bucket(arrays.mix64(first) + second, buckets)
    bigrams[first == second] = REPEATED_WORD
    word_to_text = np.repeat(text_indices, words.counts)
    in_same_text = word_to_text[:-1] == word_to_text[1:]
    return SparseFeatures(
        np.append(
            bigrams[in_same_text], np.full(len(text_indices), END_OF_TEXT, np.int32)
        ),
        np.append(word_to_text[1:][in_same_text], text_indices),
    )


def _hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (RESERVED + hashes % (buckets - RESERVED)).astype(np.int32)


def _sum_embeddings(
    features: SparseFeatures, table: np.ndarray, num_owners: int
) -> np.ndarray:
    """Sum the rows of ``table`` for each owner (a word or text)."""
    sums = [
        np.bincount(features.owners, column[features.rows], num_owners)
        for column in table.T
    ]
    return np.stack(sums, axis=-1)


def _bag_of_features(text: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature buckets of one text and their relative frequencies."""
    words = arrays.split_words(text)
    word_features = _extract_word_features(words.distinct, buckets)
    bigram_features = _extract_bigram_features(words, buckets)
    word_counts = np.bincount(words.places)[word_features.owners]
    bucket_ids, inverse = np.unique(
        np.append(word_features.rows, bigram_features.rows), return_inverse=True
    )
    counts = np.bincount(
        inverse, np.append(word_counts, np.ones(len(bigram_features.rows)))
    )
    return bucket_ids, (counts / counts.sum()).astype(np.float32)


def _train_sgd(
    texts: pa.Array, labels: Sequence[int], config: TrainingConfig
) -> QualityModel:
    """Minimize cross-entropy loss with SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((config.buckets, config.dimensions), np.float32)
    weights = rng.normal(size=(config.dimensions, NUM_CLASSES)).astype(np.float32)
    biases = np.zeros(NUM_CLASSES, np.float32)
    bags = [
        _bag_of_features(texts[i : i + 1], config.buckets) for i in range(len(texts))
    ]
    order = rng.permutation(config.steps) % len(bags) if bags else []
    for step, example_index in enumerate(order):
        learning_rate = config.learning_rate * (1 - step / config.steps)
        bucket_ids, frequencies = bags[example_index]
        vectors = embeddings.take(bucket_ids, axis=0)
        mean = frequencies @ vectors
        error = _softmax(mean @ weights + biases)
        error[labels[example_index]] -= 1
        embeddings[bucket_ids] = vectors - np.outer(
            frequencies, learning_rate * (weights @ error)
        )
        weights -= OUTPUT_LEARNING_RATE * learning_rate * np.outer(mean, error)
        biases -= OUTPUT_LEARNING_RATE * learning_rate * error
    return QualityModel(embeddings, weights, biases)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)

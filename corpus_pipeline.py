"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
but the last preserve their input columns, including extra ones, and all accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe
from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.line_dedup import drop_duplicate_lines
from tillhouse.llm.mixing import mix_documents, assign_cyclic_weights
from tillhouse.llm.quality import filter_by_quality
from tillhouse.llm.queries import (
    MIN_QUALITY_SCORE,
    SOURCE_WEIGHTS,
    TOKENIZER,
    train_quality_model,
)
from tillhouse.llm.tables import read_table
from tillhouse.storage.scratch import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows with a classifier trained on the labels in ``sf_dir``. Treat null text as empty."""
    return filter_by_quality(docs, train_quality_model(docs, sf_dir), MIN_QUALITY_SCORE)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents left blank as a result, and recompute ``n_chars``.

    Keeps one row per id. Rows with a null id or no duplicate lines pass through.
    """
    deduped_df = drop_duplicate_lines(docs, keep_emptied=False, by_words=True)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate group, plus any with no words or a null id."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, up to three copies each. Drop those with no words."""
    return mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row and return ``doc_id``, token ``ids``, ``n_tokens`` and decoded ``text``."""
    tokenizer_file = bpe.tokenizer_path(TOKENIZER)
    encoded_df = bpe.encode(docs, tokenizer_file).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )
    return bpe.decode(encoded_df, tokenizer_file)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("ngram_jaccard_join", dedup_documents),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    with Workspace(spark) as workspace:
        for name, stage in STAGES:
            docs = workspace.store(stage(spark, docs, sf_dir), name)
            workspace.free(*previous_outputs)
            previous_outputs = [docs]
        return workspace.keep(docs)

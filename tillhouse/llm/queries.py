"""Corpus queries that run the operators with production settings on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe, quality, warc
from tillhouse.llm.chat import render_per_speaker
from tillhouse.llm.jaccard import group_near_duplicates
from tillhouse.llm.line_dedup import drop_duplicate_lines
from tillhouse.llm.mixing import mix_sources, assign_cyclic_weights
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.tables import read_table
from tillhouse.llm.top_k import quantized, top_k
from tillhouse.storage.scratch import materialize, scratch_path

MIN_QUALITY_SCORE = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "byte_bpe_50k.json"
ROW_HEADER_BYTES = 8


def jaccard_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    docs = read_table(spark, sf_dir, "documents")
    return group_near_duplicates(docs, shingle_words=4, threshold=0.85)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines within one word or character of an earlier line and report their line numbers."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return drop_duplicate_lines(docs, removed="removed_lines", by_words=True)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip all pages through WARC archives and return each page's record metadata."""
    path = scratch_path(spark, "warc")
    warc.write_archives(read_table(spark, sf_dir, "pages"), path)
    metadata_cols = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records = (
        warc.read_archives(spark, path)
        .withColumns(metadata_cols)
        .drop("payload", "url")
    )
    return warc.resolve_revisits(records, list(metadata_cols)).select(
        "page_id", *metadata_cols, "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document word usage for a mix with source weights 5, 2, 1 and three epochs."""
    docs = read_table(spark, sf_dir, "documents")
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).usage()


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 5 inner-product matches for every 50th embedding, quantized to 1/256 steps."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantized("embedding", 256).alias("terms")
    )
    vectors = materialize(vectors, "quantized")
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards whose row counts differ by at most one."""
    payload = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(payload).cast("long") + ROW_HEADER_BYTES).alias("size"),
        F.crc32(payload).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    # With bounded loads, the key alone doesn't determine a row's shard after a shard is added.
    return assign_shards(docs, "doc_id", 24).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each text, returning digests of the token ids and the decoded text."""
    tokenizer = bpe.tokenizer_path(TOKENIZER)
    encoded = bpe.encode(read_table(spark, sf_dir, "documents"), tokenizer)
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render each conversation as ChatML with a loss mask, once per speaker as the assistant."""
    return render_per_speaker(read_table(spark, sf_dir, "conversations"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the 20% holdout labels."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return quality.with_scores(docs, train_quality_model(docs, sf_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def train_quality_model(docs: DataFrame, sf_dir: str) -> quality.QualityModel:
    """Train a model on the quality labels in ``sf_dir``, holding out 20% for evaluation."""
    labels = read_table(docs.sparkSession, sf_dir, "labels").filter(~_is_held_out())
    return quality.fit(docs, labels.select("doc_id", F.col("quality").alias("label")))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0

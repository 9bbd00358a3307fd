from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import is_native, random_text
from tillhouse.llm.mixing import mix_sources, mix_documents, assign_cyclic_weights

DOCUMENTS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_redistributes_excess_until_all_sources_are_within_epoch_limit(spark):
    sizes = {"A": 10, "B": 50, "a": 500, "é": 0, None: 440}
    docs = [
        (i, random_text(i, size), source)
        for i, (source, size) in enumerate(sizes.items())
    ]
    docs += [(5, None, "a"), docs[0], (None, "no id", "a")]
    docs_df = make_df(spark, DOCUMENTS_WITH_SOURCE_SCHEMA, docs).withColumns(
        {"size": F.lit("x"), "weight": F.lit("x")}
    )
    usage_df = mix_sources(
        docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)), block_words=64
    ).usage()
    assert is_native(usage_df)
    assert_rows_equal(
        usage_df.drop("source", "first_slot"),
        [
            (0, 10, 10, 30.0, 30),
            (1, 50, 50, 150.0, 150),
            (2, 500, 500, 820 / 3, 273),
            (3, 0, 0, 0.0, 0),
            (4, 440, 440, 1640 / 3, 547),
            (5, 0, 500, 820 / 3, 0),
        ],
    )


def test_every_schedule_prefix_approximates_source_weights(spark):
    docs = [(i, random_text(i, 5 + i % 90), "abcc"[i % 4]) for i in range(400)]
    weights = {"a": 0.6, "b": 0.3, "c": 0.1}
    weights_df = make_df(spark, WEIGHTS_SCHEMA, weights.items())
    spans = mix_sources(
        make_df(spark, DOCUMENTS_WITH_SOURCE_SCHEMA, docs), weights_df, block_words=16
    ).spans.collect()
    reordered_mix = mix_sources(
        make_df(spark, DOCUMENTS_WITH_SOURCE_SCHEMA, docs[::-1]).repartition(3),
        weights_df,
        block_words=16,
    )
    assert_rows_equal(reordered_mix.spans, spans)

    offsets_by_slot = defaultdict(list)
    source_by_slot = {}
    word_counts = Counter()
    for span in sorted(spans):
        offsets_by_slot[span.slot] += range(span.offset, span.offset + span.words)
        assert source_by_slot.setdefault(span.slot, span.source) == span.source
        assert span.first_word + span.words <= 5 + span.doc_id % 90
        word_counts.update(
            (span.doc_id, span.epoch, span.first_word + offset)
            for offset in range(span.words)
        )
    assert set(word_counts.values()) == {1}
    assert sum(
        offsets != list(range(16)) for offsets in offsets_by_slot.values()
    ) <= len(weights)
    source_counts = Counter()
    for count, source in enumerate(source_by_slot.values(), 1):
        source_counts[source] += 1
        assert all(
            abs(source_counts[name] - count * weight) < 6
            for name, weight in weights.items()
        )


def test_mix_is_independent_of_source_partitioning(spark, configure):
    docs = [
        (i, random_text(i, 1 + i * i % 97), f"host-{i % 300}" if i else None)
        for i in range(500)
    ]
    docs_df = make_df(spark, DOCUMENTS_WITH_SOURCE_SCHEMA, docs)
    coalesced_usage_df = mix_sources(
        docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)), block_words=8
    ).usage()
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    partitioned_mix = mix_sources(
        docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)), block_words=8
    )
    assert len(partitioned_mix.sources.inputFiles()) > 1
    assert_rows_equal(partitioned_mix.usage(), coalesced_usage_df.collect())


def test_repeats_documents_per_epoch_and_excludes_unweighted_sources(spark):
    docs = [
        (1, "one two", "a"),
        (2, "three four", "b"),
        (3, "five", "c"),
        (4, None, "a"),
    ]
    docs_df = make_df(spark, DOCUMENTS_WITH_SOURCE_SCHEMA, docs).withColumn(
        "uses", F.lit("x")
    )
    mixed_df = mix_documents(
        docs_df, make_df(spark, WEIGHTS_SCHEMA, [("a", 1.0), ("b", 0.0)])
    )
    assert_rows_equal(mixed_df, [(1, "one two", "a", "x")] * 3)


def test_returns_documents_in_schedule_order(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs_df = make_df(
        spark,
        DOCUMENTS_WITH_SOURCE_SCHEMA,
        [(i, random_text(i, 12), "abc"[i // 100]) for i in range(300)],
    )
    weights = {"a": 0.6, "b": 0.3, "c": 0.1}
    weights_df = make_df(spark, WEIGHTS_SCHEMA, weights.items())
    spans = sorted(mix_sources(docs_df, weights_df, block_words=16).spans.collect())
    doc_epochs = dict.fromkeys((span.doc_id, span.epoch) for span in spans)
    mixed_rows = mix_documents(docs_df, weights_df, block_words=16).collect()
    assert [row.doc_id for row in mixed_rows] == [doc_id for doc_id, _ in doc_epochs]
    source_counts = Counter()
    for count, row in enumerate(mixed_rows, 1):
        source_counts[row.source] += 1
        assert all(
            abs(source_counts[name] - count * weight) < 8
            for name, weight in weights.items()
        )

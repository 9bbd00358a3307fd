from collections import Counter

import pyarrow as pa

from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import DOCUMENTS_SCHEMA
from tillhouse.llm import shingles


def test_counts_only_shingles_exclusive_to_one_document(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    docs = [
        (i, f"everywhere pair-{i // 2} own-{i} Own-{i} also-{i}") for i in range(40)
    ]
    docs_df = make_df(
        spark, DOCUMENTS_SCHEMA, [*docs, (40, "everywhere"), (41, None)]
    ).repartition(7)
    counts_df = shingles.count_exclusive_shingles(
        docs_df, 1, total_shingles=3 * shingles.SHINGLES_PER_BUCKET
    )
    assert_rows_equal(counts_df, [(i, 2) for i in range(40)])


def test_bucket_merge_limits_duplicates_of_hot_key():
    batches = (
        pa.record_batch({"keys": [[0, 0, i]], "owners": [[i] * 3]})
        for i in range(1, 500)
    )
    keys, owners = shingles._merge_bucket_keys(batches, thin_after=30)
    assert 2 <= Counter(keys)[0] <= 30
    assert list(keys[keys > 0]) == list(owners[keys > 0]) == list(range(1, 500))

from bisect import bisect_left
from collections import defaultdict

from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import DOCUMENTS_SCHEMA, is_native, random_text
from tillhouse.llm.sharding import assign_shards


def loads(rows) -> list[int]:
    """Return the row count of each shard, asserting that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [len(slots_by_shard[shard]) for shard in sorted(slots_by_shard)]


def test_shards_are_balanced_and_adding_a_shard_reassigns_few_rows(spark):
    keys_df = spark.range(5003)
    before, after = (
        sorted(assign_shards(keys_df, "id", num_shards).collect())
        for num_shards in (10, 11)
    )
    assert loads(before) == [501] * 3 + [500] * 7
    assert set(loads(after)) == {454, 455}
    assert (
        sum(old.shard != new.shard for old, new in zip(before, after)) < 2 * 5003 / 11
    )
    assert_rows_equal(assign_shards(keys_df.repartition(3), "id", 10), before)


def test_keys_skip_only_full_shards_on_hash_ring(spark):
    def hash_to_ring(*columns):
        return F.shiftrightunsigned(F.xxhash64(*columns), 2).alias("point")

    nodes_df = make_df(
        spark, "shard int, replica long", [(s, r) for s in range(6) for r in range(2)]
    )
    ring = sorted(nodes_df.select(hash_to_ring("shard", "replica"), "shard").collect())
    keys_df = spark.range(600).select("id", hash_to_ring("id"))
    assignments = assign_shards(keys_df, "id", 6, virtual_nodes=2, slack=0.25).collect()
    shard_sizes = loads(assignments)
    assert max(shard_sizes) == 125
    for row in assignments:
        start = bisect_left(ring, (row.point,))
        probe_order = [node.shard for node in ring[start:] + ring[:start]]
        assert all(
            shard_sizes[shard] == 125
            for shard in probe_order[: probe_order.index(row.shard)]
        )


def test_handles_edge_case_rows(spark):
    docs = [(7, "a hot key")] * 40 + [
        (None, None),
        (None, ""),
        (1, random_text(0, 100_000)),
    ]
    conflicting_columns = {
        name: F.lit("x") for name in ("shard", "node", "row", "_slice")
    }
    sharded_df = assign_shards(
        make_df(spark, DOCUMENTS_SCHEMA, docs).withColumns(conflicting_columns),
        "doc_id",
        4,
    )
    assert is_native(sharded_df)
    assert loads(sharded_df.collect()) == [11, 11, 11, 10]
    assert_rows_equal(
        sharded_df.drop("shard", "slot"), [(*doc, "x", "x", "x") for doc in docs]
    )
    assert loads(assign_shards(spark.range(2), "id", 1, virtual_nodes=1).collect()) == [
        2
    ]
    assert assign_shards(make_df(spark, DOCUMENTS_SCHEMA, []), "doc_id", 4).isEmpty()

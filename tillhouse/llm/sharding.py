"""Balanced sharding using a consistent-hash ring with virtual nodes and bounded loads.

Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (SODA 2018). A key maps
to the next virtual node clockwise. If that node's shard is full, it overflows to the next node with
spare capacity. All keys on an arc follow the same probe sequence, so overflow is resolved on one
row per virtual node, regardless of the key count. Keys are then matched to allocations by rank.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.arithmetic import floor_div
from tillhouse.operators.joins import broadcast_if_small, join_lookup
from tillhouse.operators.running import sum_preceding, with_running_aggregates
from tillhouse.storage.scratch import Workspace

RING_BITS = 62


def assign_shards(
    df: DataFrame, key: str, n_shards: int, virtual_nodes: int = 256, slack: float = 0.0
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, a contiguous zero-based index within the shard.

    Without ``slack``, shard row counts differ by at most one. With it, a shard may hold up to
    ``1 + slack`` times the mean, rounded up, and fewer rows move when rows or shards are added.

    Every row is assigned. Null is treated as a regular key, and rows with the same key are
    co-located until their shard is full. Existing ``shard`` and ``slot`` columns are overwritten;
    other columns are preserved.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    cell_shift = RING_BITS - (n_shards * virtual_nodes).bit_length()
    with Workspace(df.sparkSession) as workspace:
        ring = workspace.store(
            _build_hash_ring(df.sparkSession, n_shards, virtual_nodes), "ring"
        )
        points = df.select(
            F.struct("*").alias("row"), _ring_position(F.col(key)).alias("point")
        )
        keys = workspace.store(
            _assign_virtual_nodes(points, ring, cell_shift), "ring-keys"
        )
        counts = keys.groupBy("node").agg(F.count("*").alias("keys"))
        arcs = ring.join(counts, "node", "left").select(
            "node",
            "shard",
            _shard_capacity(keys.count(), n_shards, slack).alias("capacity"),
            F.zeroifnull("keys").alias("keys"),
        )
        allocations = workspace.keep(
            workspace.store(_allocate_slots(arcs, workspace), "ring-grants")
        )
        order_by = ["point", "content", "copy"]
        ranked = with_running_aggregates(
            keys, ["node"], order_by, rank=sum_preceding(F.lit(1))
        )
    offset = F.col("rank") - F.col("first_rank")
    in_range = (offset >= 0) & (offset < F.col("granted"))
    assigned = join_lookup(
        ranked, broadcast_if_small(allocations), ["node"], "inner", in_range
    )
    row = F.col("row").withField("shard", F.col("shard"))
    return assigned.select(
        F.inline(F.array(row.withField("slot", F.col("first_slot") + offset)))
    )


def _ring_position(*values: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*values), 64 - RING_BITS)


def _build_hash_ring(
    spark: SparkSession, n_shards: int, virtual_nodes: int
) -> DataFrame:
    """Return each virtual node's ring position (``node``), ``shard`` and arc ``length``."""
    shard = floor_div(F.col("id"), virtual_nodes).cast("int")
    nodes = spark.range(n_shards * virtual_nodes, numPartitions=1).select(
        _ring_position(shard, F.col("id") % virtual_nodes).alias("node"),
        shard.alias("shard"),
    )
    wraparound_node = F.max("node").over(Window.partitionBy()) - 2**RING_BITS
    previous_node = F.coalesce(
        F.lag("node").over(Window.orderBy("node")), wraparound_node
    )
    return nodes.withColumn("length", F.col("node") - previous_node)


def _assign_virtual_nodes(
    points: DataFrame, ring: DataFrame, cell_shift: int
) -> DataFrame:
    """Add each point's ``node`` using a range join binned by ring cell, plus tie-breakers."""
    arc_bounds = [F.col("node") - F.col("length") + 1, F.col("node")]
    cell_range = F.sequence(*[F.shiftright(bound, cell_shift) for bound in arc_bounds])
    cells = F.transform(
        cell_range, lambda cell: F.pmod(cell, F.lit(2 ** (RING_BITS - cell_shift)))
    )
    arcs = ring.select(
        "node", "length", F.explode(F.array_distinct(cells)).alias("cell")
    )
    on_arc = F.pmod(F.col("node") - F.col("point"), F.lit(2**RING_BITS)) < F.col(
        "length"
    )
    points = points.withColumn("cell", F.shiftright("point", cell_shift))
    return join_lookup(
        points, broadcast_if_small(arcs), ["cell"], "inner", on_arc
    ).select(
        "row",
        "node",
        "point",
        F.xxhash64(F.to_json("row")).alias("content"),
        F.monotonically_increasing_id().alias("copy"),
    )


def _shard_capacity(total_rows: int, n_shards: int, slack: float) -> Column:
    if slack:
        return F.lit(math.ceil((1 + slack) * total_rows / n_shards))
    return F.lit(total_rows // n_shards) + (
        F.col("shard") < total_rows % n_shards
    ).cast("long")


def _allocate_slots(arcs: DataFrame, workspace: Workspace) -> DataFrame:
    """Allocate slot ranges, each covering ``granted`` keys of a ``node`` from ``first_rank`` on.

    Each pass routes every arc's unassigned keys to the next node with spare capacity. A shard that
    overflows stays full, so there are at most as many passes as shards.
    """
    has_capacity = F.col("load") < F.col("capacity")
    candidate = F.when(has_capacity, F.struct("node", "shard", "load", "capacity"))
    next_target = F.min(candidate).over(Window.orderBy(F.desc("node")))
    wraparound_target = F.min(candidate).over(Window.partitionBy())
    pending = F.col("keys") - F.col("placed")
    shard_window = Window.partitionBy("target.shard")
    first_slot = (
        F.col("target.load")
        + F.sum(pending).over(shard_window.orderBy("node"))
        - pending
    )
    granted = F.greatest(
        F.lit(0), F.least(pending, F.col("target.capacity") - F.col("first_slot"))
    )

    arcs = arcs.withColumns({"load": F.lit(0), "placed": F.lit(0)})
    allocations = []
    while not allocations or not arcs.filter(pending > 0).isEmpty():
        added_load = F.when(
            has_capacity, F.sum("granted").over(shard_window)
        ).otherwise(0)
        updated_arcs = (
            arcs.coalesce(1)
            .withColumn("target", F.coalesce(next_target, wraparound_target))
            .withColumns({"first_slot": first_slot, "first_rank": F.col("placed")})
            .withColumn("granted", granted)
            .withColumn("load", F.col("load") + added_load)
            .withColumn("placed", F.col("placed") + F.col("granted"))
        )
        arcs = workspace.store(updated_arcs, "ring-pass")
        allocations.append(
            arcs.select("node", "first_rank", "granted", "target.shard", "first_slot")
        )
    return reduce(DataFrame.union, allocations).filter("granted > 0").coalesce(1)

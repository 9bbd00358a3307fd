"""Traverse linked lists of any length using pointer doubling.

A recursive query would need one Spark job per link. Pointer doubling needs about log2(length)
steps: the first n nodes of a path and every node's n-th successor give the first 2n nodes and
the 2n-th successors. Typical chains are processed as arrays within a single row. Chains too long
for one row fall back to iterative joins.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.skew import MAX_ROWS_PER_GROUP, apply_by_group_size
from tillhouse.storage.scratch import Workspace, materialize


def traverse_chains(
    links: DataFrame, start: int, max_nodes_in_row: int = MAX_ROWS_PER_GROUP
) -> DataFrame:
    """Return the rows of ``links`` reachable from node ``start`` of each chain.

    ``links`` has one row per ``chain`` and ``node``, with the ``next`` node and any other narrow
    columns. Traversal stops when ``next`` is null, unknown or already visited. The result adds a
    one-based ``hop`` and ``next_exists``, which indicates a cycle when true on the last node.
    """
    array_func = partial(_traverse_with_arrays, start=start)
    join_func = partial(_traverse_with_joins, start=start)
    return apply_by_group_size(
        links, ["chain"], array_func, join_func, max_nodes_in_row
    )


def _traverse_with_arrays(links: DataFrame, start: int) -> DataFrame:
    other_cols = [name for name in links.columns if name != "chain"]
    chain_window = Window.partitionBy("chain").orderBy(F.col("node") != start, "node")
    indexed = links.withColumn("_at", F.row_number().over(chain_window) - 1)
    targets = indexed.select(
        "chain", F.col("node").alias("next"), F.col("_at").alias("_to")
    )
    chains = (
        indexed.join(targets, ["chain", "next"], "left")
        .groupBy("chain")
        .agg(
            F.sort_array(F.collect_list(F.struct("_at", "_to", *other_cols))).alias(
                "nodes"
            )
        )
        .filter(F.col("nodes")[0]["node"] == start)
    )

    def double_pointers(state: Column, _step: Column) -> Column:
        def advance(positions: Column) -> Column:
            return F.transform(
                positions, lambda position: F.get(state["jump"], position)
            )

        walk = F.concat(state["walk"], advance(state["walk"]))
        return F.struct(walk.alias("walk"), advance(state["jump"]).alias("jump"))

    positions = F.aggregate(
        F.sequence(F.lit(0), F.floor(F.log2(F.size("nodes")))),
        F.struct(F.array(F.lit(0)).alias("walk"), F.col("nodes._to").alias("jump")),
        double_pointers,
        lambda state: F.array_distinct(F.array_compact(state["walk"])),
    )
    visited = F.transform(positions, lambda position: F.get("nodes", position))
    return chains.select("chain", F.posexplode(visited).alias("_step", "_link")).select(
        "chain",
        *[F.col("_link")[name].alias(name) for name in other_cols],
        (F.col("_step") + 1).cast("long").alias("hop"),
        F.col("_link._to").isNotNull().alias("next_exists"),
    )


def _traverse_with_joins(links: DataFrame, start: int) -> DataFrame:
    links = materialize(links, "long-chains")
    join_keys = ["chain", "node"]
    targets = links.select("chain", F.col("node").alias("next"))
    jumps = links.join(targets, ["chain", "next"], "left_semi").select(
        *join_keys, "next"
    )
    successor_flags = jumps.select(*join_keys, F.lit(True).alias("next_exists"))
    visited = links.filter(F.col("node") == start).select(
        *join_keys, F.lit(1).cast("long").alias("hop")
    )
    stride = 1
    with Workspace(links.sparkSession) as workspace:
        visited, jumps = workspace.store(visited, "reached"), workspace.store(
            jumps, "jumps"
        )
        while not visited.filter(F.col("hop") == stride).isEmpty():
            successors = visited.join(jumps, join_keys).select(
                "chain", "next", F.col("hop") + stride
            )
            expanded = (
                visited.union(successors)
                .groupBy(*join_keys)
                .agg(F.min("hop").alias("hop"))
            )
            visited = workspace.replace(visited, expanded, "reached")
            next_jumps = jumps.toDF("chain", "via", "next")
            doubled = jumps.withColumnRenamed("next", "via").join(
                next_jumps, ["chain", "via"]
            )
            jumps = workspace.replace(
                jumps, doubled.select(*join_keys, "next"), "jumps"
            )
            stride *= 2
        workspace.keep(visited)
    return (
        links.join(visited, join_keys)
        .join(successor_flags, join_keys, "left")
        .fillna({"next_exists": False})
    )

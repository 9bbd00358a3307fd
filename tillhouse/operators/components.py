"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count never
grows and the number of iterations is roughly logarithmic in the longest path. Each step is a
partial aggregate and a join, so a node's neighbours are never collected in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.storage.scratch import Workspace


def build_shared_key_edges(
    df: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Build edges (``high``, ``low``) from each node to the minimum node sharing its key."""
    node_bounds = df.groupBy(*keys).agg(
        F.min(node_col).alias("low"), F.max(node_col).alias("_greatest")
    )
    shared_keys = node_bounds.filter(F.col("low") < F.col("_greatest"))
    return (
        join_lookup(df, shared_keys, keys, "inner")
        .select(F.col(node_col).alias("high"), "low")
        .filter(F.col("high") > F.col("low"))
    )


def find_connected_components(
    nodes: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add ``group_id``, the minimum node in each node's component, and ``group_size``.

    ``nodes`` has one row per node; ``edges`` has columns ``high`` and ``low`` with high > low.
    """
    with Workspace(nodes.sparkSession) as workspace:
        edges = workspace.store(edges.distinct(), "edges")
        while not _is_star_forest(edges):
            edges = workspace.replace(edges, _small_star(_large_star(edges)), "edges")
        workspace.keep(edges)
    component_sizes = (
        edges.groupBy("low").agg(F.count("*") + 1).toDF("group_id", "group_size")
    )
    labelled = (
        nodes.join(edges.withColumnRenamed("high", node_col), node_col, "left")
        .withColumn("group_id", F.coalesce("low", node_col))
        .drop("low")
    )
    return join_lookup(labelled, component_sizes, ["group_id"]).fillna(
        {"group_size": 1}
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a lower node has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("edges") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum lower neighbour, if any."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    relinked = join_lookup(edges, min_neighbours, ["low"]).select(
        "high", F.coalesce("least", "low").alias("low")
    )
    return relinked.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        join_lookup(edges, min_neighbours, ["high"])
        .select(new_high, "least")
        .toDF("high", "low")
        .distinct()
    )

"""Exact frequent pair and itemset mining for baskets of any size.

The input is read several times and must be materialized, distinct (``basket``, ``item``) rows.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.storage.scratch import Workspace, materialize

TILE_ITEMS = 32


def frequent_pairs(
    basket_items: DataFrame, min_baskets: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` with support (``baskets``) of at least ``min_baskets``.

    Baskets of up to ``tile_items`` items generate pairs from a single array. Larger ones use a
    prefix filter: each item's largest baskets are deferred, too few to make a pair frequent on
    their own. A very large basket therefore generates no candidates. It is only probed for
    candidates from other baskets, to complete their counts.
    """
    small_baskets, large_baskets = split_by_basket_size(
        basket_items, min_baskets, tile_items
    )
    pairs = _pairs_from_arrays(small_baskets).union(
        _pairs_from_tiles(large_baskets.filter("NOT held"), tile_items)
    )
    candidates = pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("baskets"))
    return _complete_pair_counts(candidates, large_baskets, min_baskets)


def split_by_basket_size(
    basket_items: DataFrame, min_baskets: int, tile_items: int = TILE_ITEMS
) -> tuple[DataFrame, DataFrame]:
    """Split rows into small and large baskets, the latter with ``width`` and ``held`` (deferred)."""
    large_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("width"))
    large_sizes = materialize(
        large_sizes.filter(F.col("width") > tile_items), "wide-baskets"
    )
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("width"), "basket")
    )
    large_baskets = join_lookup(
        basket_items, large_sizes, ["basket"], "inner"
    ).withColumn("held", rank < min_baskets)
    small_baskets = join_lookup(basket_items, large_sizes, ["basket"]).filter(
        F.isnull("width")
    )
    return small_baskets, materialize(large_baskets, "wide-entries")


def frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return sorted arrays of two or more ``items`` with support (``baskets``) >= ``min_baskets``.

    Itemsets grow by one item per iteration. For each frequent prefix it contains, a basket is
    projected onto the later items known to extend that prefix. Identical projections are merged.
    """
    frequent_items = (
        basket_items.groupBy("item")
        .count()
        .filter(F.col("count") >= min_baskets)
        .select("item")
    )
    basket_items = materialize(
        join_lookup(basket_items, frequent_items, ["item"], "inner"), "common-entries"
    )
    pairs = materialize(frequent_pairs(basket_items, min_baskets), "pairs")
    pair_extensions = (
        pairs.groupBy("item_a").agg(F.collect_list("item_b")).toDF("last", "partners")
    )
    paired_items = pairs.select(
        F.explode(F.array("item_a", "item_b")).alias("item")
    ).distinct()

    level = pairs.select(F.array("item_a"), "item_b", "baskets").toDF(
        "prefix", "item", "baskets"
    )
    projections = (
        join_lookup(basket_items, paired_items, ["item"], "inner")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("rest"))
        .filter(F.size("rest") > 2)
        .select(F.slice("rest", 1, 0).alias("prefix"), "rest", F.lit(1).alias("weight"))
    )
    levels = [level]
    with Workspace(basket_items.sparkSession) as workspace:
        projections = workspace.store(projections, "holders")
        while not level.isEmpty():
            extensions = level.groupBy("prefix").agg(
                F.collect_list("item").alias("extensions")
            )
            pruned = (
                join_lookup(
                    _extend_prefix(projections), extensions, ["prefix"], "inner"
                )
                .withColumn("rest", F.array_intersect("rest", "extensions"))
                .filter(F.size("rest") > 1)
                .groupBy("prefix", "rest")
                .agg(F.sum("weight").alias("weight"))
            )
            projections = workspace.replace(projections, pruned, "holders")
            level = materialize(
                join_lookup(
                    _extend_prefix(projections), pair_extensions, ["last"], "inner"
                )
                .withColumn("item", F.explode(F.array_intersect("rest", "partners")))
                .groupBy("prefix", "item")
                .agg(F.sum("weight").alias("baskets"))
                .filter(F.col("baskets") >= min_baskets),
                "sets",
            )
            levels.append(level)
    itemsets = reduce(DataFrame.union, levels)
    return itemsets.select(
        F.array_append("prefix", F.col("item")).alias("items"), "baskets"
    )


def _slice_after(array_col: str, index_col: str) -> Column:
    return F.slice(array_col, F.col(index_col) + 2, F.size(array_col))


def _extend_prefix(projections: DataFrame) -> DataFrame:
    """Emit a row per item in ``rest``, appending it to ``prefix`` and keeping the later items."""
    num_items = F.size("rest")
    small_rows = projections.filter(num_items <= TILE_ITEMS).withColumn(
        "run", F.sequence(F.lit(0), num_items - 1)
    )
    # A large row explodes to many times its size, so distribute its items across tasks in chunks.
    chunk_size = F.ceil(F.sqrt(num_items)).cast("int")
    chunks = F.transform(
        F.sequence(F.lit(0), num_items - 1, chunk_size),
        lambda start: F.sequence(start, F.least(start + chunk_size, num_items) - 1),
    )
    large_rows = projections.filter(num_items > TILE_ITEMS).withColumn(
        "run", F.explode(chunks)
    )
    chunked = small_rows.union(
        large_rows.repartition(projections.sparkSession.sparkContext.defaultParallelism)
    )
    exploded = chunked.withColumn("index", F.explode("run"))
    return exploded.withColumn("last", F.col("rest")[F.col("index")]).select(
        F.array_append("prefix", F.col("last")).alias("prefix"),
        _slice_after("rest", "index").alias("rest"),
        "last",
        "weight",
    )


def _pairs_from_arrays(small_baskets: DataFrame) -> DataFrame:
    return (
        small_baskets.groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .select("items", F.posexplode("items").alias("index", "item_a"))
        .select("item_a", F.explode(_slice_after("items", "index")).alias("item_b"))
    )


def _pairs_from_tiles(large_baskets: DataFrame, tile_items: int) -> DataFrame:
    """Hash each basket's items into tiles and join every item to every tile, across all tasks."""
    tile_count = F.ceil(F.col("width") / tile_items)
    tiles = large_baskets.groupBy(
        "basket", F.pmod(F.xxhash64("item"), tile_count).alias("tile")
    ).agg(F.collect_list("item").alias("items"))
    return (
        large_baskets.withColumn(
            "tile", F.explode(F.sequence(F.lit(0), tile_count - 1))
        )
        .join(tiles, ["basket", "tile"])
        .select(F.col("item").alias("item_a"), F.explode("items").alias("item_b"))
        .filter(F.col("item_a") < F.col("item_b"))
    )


def _complete_pair_counts(
    candidates: DataFrame, large_baskets: DataFrame, min_baskets: int
) -> DataFrame:
    """Add support from baskets that were deferred for one item of a pair and contain the other.

    Pairs whose support upper bound is below ``min_baskets`` are pruned first.
    """
    deferred = large_baskets.filter("held")
    pair_cols = ["item_a", "item_b"]
    deferred_counts = deferred.groupBy("item").count()
    for item in pair_cols:
        candidates = join_lookup(
            candidates, deferred_counts.toDF(item, f"held_{item}"), [item]
        )
    max_uncounted = F.least(
        *[F.zeroifnull(f"held_{item}") for item in pair_cols]
    ).alias("most_missed")
    viable_pairs = candidates.select(*pair_cols, "baskets", max_uncounted)
    viable_pairs = materialize(
        viable_pairs.filter(f"baskets + most_missed >= {min_baskets}"), "hopeful-pairs"
    )

    def find_uncounted_pairs(
        deferred_col: str, other_col: str, basket_items: DataFrame
    ) -> DataFrame:
        baskets = deferred.select("basket", F.col("item").alias(deferred_col))
        probes = join_lookup(
            viable_pairs.filter("most_missed > 0"), baskets, [deferred_col], "inner"
        )
        other_items = basket_items.select("basket", F.col("item").alias(other_col))
        return probes.join(other_items, ["basket", other_col]).select(
            *pair_cols, F.lit(1)
        )

    return (
        viable_pairs.drop("most_missed")
        .union(find_uncounted_pairs("item_a", "item_b", large_baskets))
        .union(
            find_uncounted_pairs("item_b", "item_a", large_baskets.filter("NOT held"))
        )
        .groupBy(pair_cols)
        .agg(F.sum("baskets").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
    )

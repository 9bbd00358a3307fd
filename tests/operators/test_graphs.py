"""Test chain traversal, connected components and itemsets against pure Python implementations."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest

from tests.helpers import assert_rows_equal, make_df
from tillhouse.operators.chains import traverse_chains
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.itemsets import (
    frequent_pairs,
    frequent_itemsets,
    split_by_basket_size,
)


def random_chains() -> list[dict[int, int | None]]:
    rng = Random(3)
    chains = [{2: None}, {1: 1}, {1: None, 2: 1}]
    for length in (1, 2, 3, 4, 5, 8, 9, 17):
        nodes = [1, *rng.sample(range(2, 100), length - 1)]
        for tail_successor in (None, 1000, rng.choice(nodes)):
            chains.append(dict(pairwise([*nodes, tail_successor])) | {-5: 1})
    return chains


@pytest.mark.parametrize(
    "max_nodes_in_row", [1000, 4], ids=["in rows", "long ones by joins"]
)
def test_traversal_stops_at_chain_end_or_cycle(spark, max_nodes_in_row):
    chains, expected = random_chains(), []
    for chain_id, successors in enumerate(chains):
        path, node = [], 1
        while node in successors and node not in path:
            path.append(node)
            node = successors[node]
            expected.append((chain_id, path[-1], len(path), node in successors))
    edges = [
        (chain_id, *edge)
        for chain_id, edges in enumerate(chains)
        for edge in edges.items()
    ]
    edges = make_df(spark, "chain long, node long, next long", edges)
    traversed_df = traverse_chains(edges, 1, max_nodes_in_row)
    assert_rows_equal(
        traversed_df.select("chain", "node", "hop", "next_exists"), expected
    )


def test_traverses_long_chain_completely(spark):
    edges_df = spark.range(1, 30_001).selectExpr(
        "0L AS chain", "id AS node", "id + 1 AS next"
    )
    assert traverse_chains(edges_df, start=1).filter("hop = node").count() == 30_000


def test_finds_components_of_paths_stars_and_isolated_nodes(spark):
    rng = Random(4)
    pairs = list(pairwise(rng.sample(range(60), 60))) + [
        (99, node) for node in range(60, 80)
    ]
    pairs += [rng.sample(range(100, 200), 2) for _ in range(60)]
    component_by_node = {node: {node} for node in range(200)}
    for src, dst in pairs:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    edges_df = make_df(
        spark, "high long, low long", [(max(pair), min(pair)) for pair in pairs]
    )
    components_df = find_connected_components(spark.range(200), "id", edges_df)
    assert_rows_equal(
        components_df,
        [
            (node, min(members), len(members))
            for node, members in component_by_node.items()
        ],
    )


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return make_df(spark, "basket int, item int", rows)


@pytest.mark.parametrize("min_baskets", [1, 3, 12])
def test_pair_counts_are_exact_across_basket_sizes(spark, min_baskets):
    rng = Random(5)
    baskets = [rng.sample(range(30), rng.choice([1, 2, 4, 5, 19])) for _ in range(120)]
    baskets += [range(100), range(20, 90)]
    counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    pairs_df = frequent_pairs(
        make_basket_items_df(spark, baskets), min_baskets, tile_items=4
    )
    assert_rows_equal(
        pairs_df,
        [(*pair, count) for pair, count in counts.items() if count >= min_baskets],
    )


def test_finds_frequent_itemsets_of_every_size(spark):
    rng = Random(6)
    baskets = [set(rng.sample(range(10), rng.randrange(1, 6))) for _ in range(50)]
    baskets += [{1, 3, 5, 7, 9}] * 2 + [set(range(200))]
    candidates = [
        items for size in range(2, 11) for items in combinations(range(10), size)
    ]
    counts = {
        items: sum(basket.issuperset(items) for basket in baskets)
        for items in candidates
    }
    itemsets_df = frequent_itemsets(make_basket_items_df(spark, baskets), min_baskets=3)
    assert_rows_equal(
        itemsets_df, [(items, count) for items, count in counts.items() if count >= 3]
    )


@pytest.mark.parametrize("count", [12, 40])
def test_large_baskets_below_min_support_generate_no_candidate_pairs(spark, count):
    basket_items_df = make_basket_items_df(spark, [range(1000)] * count)
    small_baskets_df, large_baskets_df = split_by_basket_size(
        basket_items_df, min_baskets=50
    )
    assert small_baskets_df.isEmpty() and large_baskets_df.filter("NOT held").isEmpty()


def test_large_basket_counts_toward_itemset_support(spark):
    triples = [tuple(range(start, start + 3)) for start in range(0, 60, 3)]
    itemsets_df = frequent_itemsets(
        make_basket_items_df(spark, [*triples, range(70)]), min_baskets=2
    )
    subsets = [
        items for triple in triples for items in (triple, *combinations(triple, 2))
    ]
    assert_rows_equal(itemsets_df, [(items, 2) for items in subsets])

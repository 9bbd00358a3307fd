"""Tests that each model beats a baseline on held-out data, avoids leakage and handles edge cases."""

from collections import Counter, defaultdict
from datetime import date
from math import isfinite

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    assert_rows_equal,
    customer_row,
    expected_rows,
    make_df,
    make_order_row,
    write_inputs,
)
from tillhouse.learning import queries
from tillhouse.learning.recommendations import taste_groups

DECEMBER = date(2025, 12, 1)


def load_purchase_split(data_dir) -> tuple[dict[str, set], set[tuple]]:
    """Return each customer's pre-December products and the held-out (customer, product) pairs."""
    history, holdout = defaultdict(set), set()
    for _, _, customer, product, order_date, *_ in expected_rows(
        data_dir, "silver_orders"
    ):
        if order_date < DECEMBER:
            history[customer].add(product)
        else:
            holdout.add((customer, product))
    return history, holdout


def area_under_curve(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def get_validated_recommendations(spark, data_dir) -> set[tuple]:
    """Validate each customer's recommendations and return them as (customer, product) pairs."""
    history, _ = load_purchase_split(data_dir)
    catalogue = set().union(*history.values())
    recommendations = defaultdict(list)
    for row in sorted(queries.product_recommendations(spark, str(data_dir)).collect()):
        recommendations[row.customer_id].append(row)
    assert recommendations.keys() <= history.keys()
    for customer, purchased in history.items():
        candidates, rows = catalogue - purchased, recommendations[customer]
        assert [row.product_rank for row in rows] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len(candidates & {row.product_id for row in rows}) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
    return {
        (row.customer_id, row.product_id)
        for rows in recommendations.values()
        for row in rows
    }


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    history, holdout = load_purchase_split(sample_dir)
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (customer, product)
        for customer, purchased in history.items()
        for product in [product for product in popular if product not in purchased][:10]
    }
    assert len(get_validated_recommendations(spark, sample_dir) & holdout) >= 1.1 * len(
        baseline & holdout
    )


def test_buyers_of_only_rare_products_form_separate_clusters(spark):
    purchases = [
        (f"heavy{n}", f"P{product}") for n in range(4) for product in range(2500)
    ]
    purchases += [
        (f"{n} {kind}", f"{kind}{i}")
        for kind in "ab"
        for n in range(2)
        for i in range(9)
    ]
    clusters_df = taste_groups(
        make_df(spark, "customer_id string, product_id string", purchases)
    )
    cluster_ids = dict(clusters_df.select("customer_id", "group").collect())
    assert (
        cluster_ids["0 a"]
        == cluster_ids["1 a"]
        != cluster_ids["0 b"]
        == cluster_ids["1 b"]
    )


def test_recommends_remaining_products_when_almost_all_are_purchased(spark, tmp_path):
    purchases = {"everything": range(90), "almost": range(87), "": [89]}
    rows = [
        make_order_row(customer_id=key, product_id=f"P{n}")
        for key in purchases
        for n in purchases[key]
    ]
    recommendations = get_validated_recommendations(
        spark, write_inputs(tmp_path, order_loads=rows)
    )
    assert Counter(customer for customer, _ in recommendations) == {"almost": 3, "": 10}


@pytest.mark.parametrize(
    ("query", "lead"),
    [
        (queries.missing_segment_prediction, 0.08),
        (queries.missing_category_prediction, 0.3),
    ],
)
def test_predicted_labels_beat_majority_class_baseline(spark, sample_dir, query, lead):
    # Only the larger sample has enough held-out rows for a reliable comparison.
    rows = query(spark, str(sample_dir.with_name("sf0.1"))).collect()
    train_counts = Counter(label for _, label, split, _ in rows if split == "train")
    assert {row[3] for row in rows} <= train_counts.keys()
    labels, predictions = np.array(
        [(row[1], row[3]) for row in rows if row.split_name == "test"]
    ).T
    assert (predictions == labels).mean() >= (
        labels == max(train_counts, key=train_counts.get)
    ).mean() + lead


@pytest.mark.parametrize(
    ("query", "cutoff", "outcome"),
    [
        (queries.product_recommendations, "2025-12-01", []),
        (queries.category_demand_forecast, "2025-12-18", ["actual_units"]),
    ],
)
def test_held_out_rows_do_not_leak_into_predictions(
    spark, odd_dir, tmp_path, query, cutoff, outcome
):
    order_lines = pq.read_table(odd_dir / "order_loads.parquet").to_pylist()
    products = pq.read_table(odd_dir / "product_loads.parquet").to_pylist()
    history = [line for line in order_lines if (line["order_ts"] or "") < cutoff]
    write_inputs(tmp_path, order_loads=history, product_loads=products)
    predictions = query(spark, str(odd_dir)).drop(*outcome).collect()
    assert predictions and all(
        isfinite(row[-1]) and row[-1] >= 0 for row in predictions
    )
    assert_rows_equal(query(spark, str(tmp_path)).drop(*outcome), predictions)


@pytest.mark.parametrize(
    ("query", "rows_for_twins"),
    [
        (queries.category_demand_forecast, 14),
        (queries.product_recommendations, 0),
        (queries.missing_segment_prediction, 2),
        (queries.missing_category_prediction, 0),
    ],
)
@pytest.mark.parametrize("customers", [[], ["C1", "C2"]], ids=["nobody", "twins"])
def test_handles_insufficient_training_data(
    spark, tmp_path, query, rows_for_twins, customers
):
    write_inputs(
        tmp_path,
        order_loads=[make_order_row(customer_id=key) for key in customers],
        customer_loads=[customer_row(customer_id=key) for key in customers],
    )
    assert len(query(spark, str(tmp_path)).collect()) == (
        rows_for_twins if customers else 0
    )

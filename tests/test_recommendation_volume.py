"""Test that recommendation candidates are ranked within each customer's partition. All purchases are synthetic."""

import random

import pytest

from tallyhouse.models import recommendations
from tests.helpers import (
    NO_BROADCAST_CONF,
    create_df,
    settings,
    count_shuffled_rows,
    collect_sorted_tuples,
)

CUSTOMERS, PRODUCTS, TASTES = 1000, 200, 12


def test_selects_top_candidates_without_shuffling_them(spark, monkeypatch):
    rng = random.Random(1)
    basket_sizes = [53, 54, 55, 150, 195] + [2] * (CUSTOMERS - 5)
    purchases = {
        f"C{n}": {f"P{p}" for p in rng.sample(range(PRODUCTS), size)}
        for n, size in enumerate(basket_sizes)
    }
    history = create_df(
        spark,
        "customer_id string, product_id string",
        [(c, p) for c in purchases for p in sorted(purchases[c])],
    )
    factor_dfs = []
    fit_factors = recommendations._learn_tastes
    actual = []
    monkeypatch.setattr(
        recommendations,
        "_learn_tastes",
        lambda *args: factor_dfs.extend(fit_factors(*args)) or factor_dfs,
    )
    with settings(spark, NO_BROADCAST_CONF):
        shuffled_rows = count_shuffled_rows(
            spark,
            lambda: actual.extend(
                collect_sorted_tuples(recommendations.recommend_products(history))
            ),
        )

    customers, products = (df.collect() for df in factor_dfs)
    top_by_factor = [
        sorted(products, key=lambda p: (-p.appeals[factor], p.rank))[:30]
        for factor in range(TASTES)
    ]
    expected = []
    for customer in customers:
        customer_id, weights = customer.customer_id, customer.likes
        candidates = [p for p in products if p.rank <= len(purchases[customer_id]) + 10]
        candidates += [
            p
            for weight, factor in sorted(zip(weights, range(TASTES)))[-3:]
            if weight > 0
            for p in top_by_factor[factor]
        ]
        unpurchased = (
            p for p in candidates if p.product_id not in purchases[customer_id]
        )
        top_k = sorted(
            {
                (-sum(a * b for a, b in zip(weights, p.appeals)), p.rank, p.product_id)
                for p in unpurchased
            }
        )[:10]
        expected += [
            (customer_id, rank, product, pytest.approx(-neg_score))
            for rank, (neg_score, _, product) in enumerate(top_k, 1)
        ]
    assert actual == expected
    assert shuffled_rows < 50 * CUSTOMERS

"""Basket analysis under skew: one order spans the entire catalog and would expand to over a billion pairs."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.baskets.bundles import find_frequent_itemsets
from tallyhouse.baskets.centrality import compute_copurchase_rank, count_neighbours
from tallyhouse.baskets.contents import get_basket_items
from tallyhouse.baskets.pairs import compute_association_rules
from tests.helpers import (
    create_df,
    count_shuffled_rows,
    collect_stage_metrics,
    collect_sorted_tuples,
)

RANGE = 50_000


@pytest.fixture(scope="module")
def contents(spark):
    wholesale_df = spark.range(RANGE).select(
        F.lit(0).cast("long").alias("order_id"), F.col("id").alias("product_id")
    )
    retail_rows = [
        (order, product) for order in range(1, 5) for product in (1, 2, 2, 3)
    ] + [(1, RANGE), (9, -1)]
    return get_basket_items(
        wholesale_df.union(
            create_df(spark, "order_id long, product_id long", retail_rows)
        )
    )


def test_large_basket_counts_toward_pair_support(contents):
    rules_df = compute_association_rules(contents)
    assert collect_sorted_tuples(rules_df) == [
        (a, b, 5, 1.0, 1.0, 1.2) for a, b in ((1, 2), (1, 3), (2, 3))
    ]


def test_large_basket_counts_toward_itemset_min_support(contents):
    assert collect_sorted_tuples(
        find_frequent_itemsets(contents), "products", "baskets"
    ) == [("1,2", 5), ("1,2,3", 5), ("1,3", 5), ("2,3", 5)]


def test_large_basket_connects_all_its_products(contents):
    ranks = {
        row.product_id: row
        for row in compute_copurchase_rank(contents, iterations=3).collect()
    }
    assert [ranks[product].neighbours for product in (0, 1, RANGE)] == [
        RANGE - 1,
        RANGE,
        3,
    ]
    assert -1 not in ranks and ranks[1].score > ranks[0].score > ranks[RANGE].score
    assert sum(row.score for row in ranks.values()) == pytest.approx(1)


def test_shuffle_is_linear_for_overlapping_large_baskets(spark):
    lines_df = spark.range(2 * RANGE).selectExpr(
        "id % 2 AS order_id", "id div 2 + 1000 * (id % 2) AS product_id"
    )
    items_df, actual = get_basket_items(lines_df), []
    n_shuffled = count_shuffled_rows(
        spark,
        lambda: actual.extend(
            collect_sorted_tuples(
                count_neighbours(items_df).groupBy("neighbours").count()
            )
        ),
    )
    assert (
        actual == [(RANGE - 1, 2000), (RANGE + 999, RANGE - 1000)]
        and n_shuffled < 10 * RANGE
    )


def test_shuffle_is_linear_for_many_large_baskets_below_min_support(spark):
    wholesale_df = spark.range(20 * RANGE).selectExpr(
        f"id div {RANGE} AS order_id", f"id % {RANGE} AS product_id"
    )
    single_item_df = spark.range(RANGE).selectExpr("id + 100", "id")
    items_df = get_basket_items(
        wholesale_df.union(single_item_df).union(
            create_df(spark, "a long, b long", [(99, 1), (99, 2)])
        )
    )
    actual = []
    n_shuffled = count_shuffled_rows(
        spark,
        lambda: actual.extend(
            collect_sorted_tuples(
                find_frequent_itemsets(items_df, 21, 0), "products", "baskets"
            )
        ),
    )
    assert actual == [("1,2", 21)] and n_shuffled < 5 * 20 * RANGE


def test_small_basket_pairs_are_materialized_in_one_direction_only(spark):
    n_baskets, size = 300, 20
    lines_df = spark.range(n_baskets * size).selectExpr(
        f"id div {size} AS order_id", f"id - id div {size} AS product_id"
    )
    # Add a unique order per product so that no two products are grouped together.
    unique_orders_df = spark.range(2 * n_baskets * size).selectExpr(
        "-1 - id div 2", "if(id % 2 = 0, id div 2, -1 - id)"
    )
    items_df = get_basket_items(lines_df.union(unique_orders_df))
    actual = []

    def collect_degree_distribution():
        actual.extend(
            collect_sorted_tuples(
                count_neighbours(items_df).groupBy("neighbours").count()
            )
        )

    output_counts = collect_stage_metrics(
        spark, collect_degree_distribution, "outputRecords"
    )
    n_shared = n_baskets - 1
    assert actual == [
        (1, n_baskets * size + n_shared),
        (size, n_baskets * size - 2 * n_shared),
        (2 * size - 1, n_shared),
    ]
    assert max(output_counts) < 0.7 * n_baskets * size * size

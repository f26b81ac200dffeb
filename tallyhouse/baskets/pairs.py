"""Exact counts of frequent product pairs, avoiding a full self-join of very large baskets.

If two products share n baskets, at least one of those is outside the n - 1 largest baskets of either product. Candidate
generation therefore skips each product's largest baskets, and large baskets are then probed only for the
candidates. Wholesale orders generate no candidates unless they reach the threshold on their own.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.baskets.contents import (
    BASKET_ITEM_KEYS,
    SMALL_BASKET_THRESHOLD,
    compute_product_support,
)
from tallyhouse.functions.numbers import safe_divide
from tallyhouse.operators.joins import lookup_join, grid_join
from tallyhouse.operators.ordering import add_running_aggregates, sum_so_far
from tallyhouse.runtime.scratch import materialize

PAIR_KEYS = ["product_a", "product_b"]


def find_frequent_pairs(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return the product pairs that co-occur in at least ``min_baskets`` baskets, with ``product_a < product_b``."""
    is_large = F.col("basket_size") > SMALL_BASKET_THRESHOLD
    support = basket_items.groupBy("product_id").agg(
        F.count("*").alias("support"), F.count_if(is_large).alias("large")
    )
    frequent_products = materialize(
        support.filter(F.col("support") >= min_baskets).drop("support")
    )
    frequent_items = lookup_join(
        basket_items.filter("basket_size > 1"),
        frequent_products,
        ["product_id"],
        "semi",
        spread_by="order_id",
    )
    size_order = [F.desc("basket_size"), "order_id"]
    large_basket_items = materialize(
        add_running_aggregates(
            frequent_items.filter(is_large),
            ["product_id"],
            size_order,
            place=sum_so_far(F.lit(1)),
        )
    )
    remaining_large_items = large_basket_items.filter(
        F.col("place") >= min_baskets
    ).drop("place")
    candidate_items = materialize(
        frequent_items.filter(~is_large).unionByName(remaining_large_items)
    )
    left, right = (
        candidate_items.withColumnRenamed("product_id", key) for key in PAIR_KEYS
    )
    candidates = (
        grid_join(left, right.drop("basket_size"), ["order_id"], *PAIR_KEYS)
        .filter("product_a < product_b")
        .groupBy(*PAIR_KEYS)
        .agg(F.count_if(~is_large).alias("baskets"))
    )
    for key, other_key in (PAIR_KEYS, reversed(PAIR_KEYS)):
        key_occurrences = candidate_items.withColumnRenamed("product_id", key)
        large_basket_counts = frequent_products.toDF(key, f"large_{key}")
        candidates = lookup_join(
            candidates,
            large_basket_counts,
            [key],
            spread_by=other_key,
            census=key_occurrences,
        )
    viable_candidates = materialize(
        candidates.filter(
            f"baskets + least(large_product_a, large_product_b) >= {min_baskets}"
        )
    )
    partial_counts = viable_candidates.select(*PAIR_KEYS, "baskets").union(
        _find_shared_large_baskets(
            viable_candidates, large_basket_items.select(*BASKET_ITEM_KEYS)
        )
    )
    return (
        partial_counts.groupBy(*PAIR_KEYS)
        .agg(F.sum("baskets").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
    )


def compute_association_rules(
    basket_items: DataFrame, min_baskets: int = 3
) -> DataFrame:
    """Compute lift and confidence in both directions for each frequent pair."""
    pairs = pairs_with_support = materialize(
        find_frequent_pairs(basket_items, min_baskets)
    )
    for key, other_key in (PAIR_KEYS, reversed(PAIR_KEYS)):
        support = compute_product_support(basket_items).toDF(key, f"with_{key}")
        pairs_with_support = lookup_join(
            pairs_with_support, support, [key], spread_by=other_key, census=pairs
        )
    total_baskets = basket_items.agg(F.count_distinct("order_id")).scalar()
    confidence = safe_divide("baskets", "with_product_a")
    return pairs_with_support.select(
        *PAIR_KEYS,
        "baskets",
        confidence.alias("confidence_a_to_b"),
        safe_divide("baskets", "with_product_b").alias("confidence_b_to_a"),
        (confidence * safe_divide(total_baskets, "with_product_b")).alias("lift"),
    )


def _find_shared_large_baskets(
    candidates: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and large basket containing it, probing from the product with fewer large baskets."""
    rarer_first = F.when(
        F.col("large_product_a") <= F.col("large_product_b"), F.array(*PAIR_KEYS)
    ).otherwise(F.array(*PAIR_KEYS[::-1]))
    probe_keys = candidates.select(
        *PAIR_KEYS, rarer_first[0].alias("product_id"), rarer_first[1].alias("partner")
    )
    probes = materialize(
        grid_join(probe_keys, large_basket_items, ["product_id"], "partner", "order_id")
    )
    partner_items = large_basket_items.toDF("order_id", "partner")
    return lookup_join(
        probes, partner_items, partner_items.columns, "semi", spread_by="product_id"
    ).select(*PAIR_KEYS, F.lit(1))

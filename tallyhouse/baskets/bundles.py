"""Level-wise frequent itemset mining with Apriori (Agrawal and Srikant, 1994).

A candidate is counted only if all its subsets are frequent, and only in the baskets that contain its less
frequent products. Cost therefore scales with the frequent itemsets rather than with basket size.
MLlib's FP-growth has no maximum itemset size, so a few identical wholesale orders would make it enumerate
all of their subsets.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.baskets.contents import BASKET_ITEM_KEYS, compute_product_support
from tallyhouse.baskets.pairs import PAIR_KEYS, find_frequent_pairs
from tallyhouse.operators.joins import lookup_join, grid_join
from tallyhouse.runtime.scratch import materialize


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(1, 2000),
    max_size: int = 4,
) -> DataFrame:
    """Find itemsets of two to ``max_size`` products that meet both ``min_baskets`` and ``min_support``."""
    total_baskets = basket_items.select("order_id").distinct().count()
    threshold = max(min_baskets, math.ceil(min_support * total_baskets))
    pairs = materialize(
        _order_items_by_support(
            materialize(find_frequent_pairs(basket_items, threshold)),
            compute_product_support(basket_items),
        )
    )
    levels = [pairs]
    occurrences = None
    for size in range(3, max_size + 1):
        candidates = materialize(_generate_candidates(levels[-1], pairs, size))
        if candidates.isEmpty():
            break
        eligible_items = basket_items.filter(F.col("basket_size") >= size).select(
            *BASKET_ITEM_KEYS
        )
        if occurrences is None:
            singletons = eligible_items.select(
                "order_id", F.array("product_id").alias("items")
            )
            prefixes = candidates.select(
                F.slice("items", 1, 2).alias("items")
            ).distinct()
            occurrences = _find_itemset_occurrences(
                prefixes, singletons, eligible_items
            )
        occurrences = _find_itemset_occurrences(candidates, occurrences, eligible_items)
        support_counts = occurrences.groupBy("items").agg(F.count("*").alias("baskets"))
        levels.append(materialize(support_counts.filter(F.col("baskets") >= threshold)))
    return reduce(DataFrame.unionByName, levels).select(
        F.array_join(F.sort_array("items").cast("array<string>"), ",").alias(
            "products"
        ),
        F.size("items").alias("set_size"),
        "baskets",
        (F.col("baskets") / total_baskets).alias("support"),
    )


def _order_items_by_support(pairs: DataFrame, support: DataFrame) -> DataFrame:
    input_pairs = pairs
    for key, other_key in (PAIR_KEYS, reversed(PAIR_KEYS)):
        pairs = lookup_join(
            pairs,
            support.toDF(key, f"with_{key}"),
            [key],
            spread_by=other_key,
            census=input_pairs,
        )
    is_ordered = F.col("with_product_a") <= F.col("with_product_b")
    items = F.when(is_ordered, F.array(*PAIR_KEYS)).otherwise(
        F.array(*reversed(PAIR_KEYS))
    )
    return pairs.select(items.alias("items"), "baskets")


def _generate_candidates(itemsets: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    extensions = pairs.select(
        F.col("items")[0].alias("last"), F.col("items")[1].alias("next")
    )
    extended = grid_join(
        itemsets.withColumn("last", F.element_at("items", -1)),
        extensions,
        ["last"],
        "items",
        "next",
    )
    candidates = extended.select(F.array_append("items", F.col("next")).alias("items"))
    frequent_subsets = itemsets.select(F.col("items").alias("subset"))
    for excluded_index in range(size - 1):
        subset = F.array_remove("items", F.col("items")[excluded_index])
        candidates = candidates.join(
            frequent_subsets, subset == F.col("subset"), "semi"
        )
    return candidates


def _find_itemset_occurrences(
    itemsets: DataFrame, prefix_occurrences: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Find the baskets that contain each itemset, among those that contain its prefix (all but the last item)."""
    extensions = itemsets.select(
        F.slice("items", 1, F.size("items") - 1).alias("items"),
        F.element_at("items", -1).alias("product_id"),
    )
    matches = lookup_join(
        prefix_occurrences, extensions, ["items"], spread_by="order_id"
    ).join(basket_items, BASKET_ITEM_KEYS, "semi")
    return materialize(
        matches.select(
            "order_id", F.array_append("items", F.col("product_id")).alias("items")
        )
    )

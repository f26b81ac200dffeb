"""PageRank on the co-purchase graph, without materializing its product-to-product edges.

Two products have one edge per shared basket, so a product's incoming score is the sum of all contributions to
its baskets minus its own. Each iteration propagates scores from products to baskets and back. Its cost is
linear in the number of order lines, whereas an explicit edge list would be quadratic in basket size.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.baskets.contents import SMALL_BASKET_THRESHOLD
from tallyhouse.operators.joins import SaltedRows, lookup_join, grid_join
from tallyhouse.runtime.parallel import run_concurrently
from tallyhouse.runtime.scratch import materialize

ITERATIONS_PER_CHECKPOINT = 4
# Basket size classes used to count neighbours, each mapped to its exclusive lower bound.
SIZE_CLASSES = {"huge": 400, "large": SMALL_BASKET_THRESHOLD, "small": 1}


def compute_copurchase_rank(
    basket_items: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the degree (``neighbours``) and weighted PageRank (``score``) of each co-purchased product."""
    copurchases = basket_items.filter("basket_size > 1")
    neighbours, scores = run_concurrently(
        basket_items.sparkSession,
        lambda: materialize(count_neighbours(copurchases)),
        lambda: compute_pagerank(copurchases, iterations, damping),
    )
    return neighbours.join(scores, "product_id")


def compute_pagerank(
    copurchases: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Run PageRank from uniform initial scores. Every basket must contain at least two products."""
    products = materialize(
        copurchases.groupBy("product_id").agg(
            F.sum(F.col("basket_size") - 1).alias("weight"),
            F.count("*").alias("baskets"),
        )
    )
    uniform_score = 1 / max(products.count(), 1)
    # Add a negatively weighted self-loop per product to cancel its own contribution to its baskets.
    # Each iteration then references the scores only once, so the query plan does not double per iteration.
    basket_edges = lookup_join(
        copurchases, products, ["product_id"], spread_by="order_id"
    ).select(
        "product_id",
        "weight",
        F.col("order_id").alias("pool"),
        F.lit(False).alias("own"),
        F.lit(1).alias("takes"),
    )
    self_loops = products.select(
        "product_id", "weight", "product_id", F.lit(True), -F.col("baskets")
    )
    edges = materialize(basket_edges.union(self_loops))
    out_edges = SaltedRows(edges, ["product_id"], spread_by="pool")
    in_edges = SaltedRows(edges, ["pool", "own"], spread_by="product_id")

    scores = products.select("product_id", F.lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        contribs = (
            out_edges.join(scores)
            .groupBy("pool", "own")
            .agg(F.sum(F.col("score") / F.col("weight")).alias("pooled"))
        )
        incoming_score = F.sum(F.col("pooled") * F.col("takes"))
        scores = (
            in_edges.join(contribs)
            .groupBy("product_id")
            .agg(
                ((1 - damping) * uniform_score + damping * incoming_score).alias(
                    "score"
                )
            )
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return scores


def count_neighbours(copurchases: DataFrame) -> DataFrame:
    """Compute the exact number of distinct products that each product shares a basket with.

    Products that appear in exactly the same huge baskets have the same neighbours in them, so they are grouped and
    only the groups are paired. This repeats for each smaller size class with finer groups, excluding pairs already
    counted in a larger class. For example, two overlapping wholesale orders reduce to three groups.
    Pairs dominate the data volume, so each is stored in one direction only, with the lower group id first.
    """
    size = F.col("basket_size")
    products = _assign_product_groups(copurchases)
    grouped_items = lookup_join(
        copurchases, products, ["product_id"], spread_by="order_id"
    )
    size_class = F.coalesce(
        *(
            F.when(size > lower_bound, name)
            for name, lower_bound in SIZE_CLASSES.items()
        )
    )
    pairs_by_class, partial_counts = {}, []
    for name in SIZE_CLASSES:
        group_cols, other_cols = [*pairs_by_class, name], [
            f"other_{group}" for group in (*pairs_by_class, name)
        ]
        basket_groups = materialize(
            grouped_items.filter(size_class == name)
            .select("order_id", *group_cols)
            .distinct()
        )
        joined = grid_join(
            basket_groups,
            basket_groups.toDF("order_id", *other_cols),
            ["order_id"],
            name,
            other_cols[-1],
        )
        lower = (
            F.least(group, other).alias(group)
            for group, other in zip(group_cols, other_cols)
        )
        higher = (
            F.greatest(group, other).alias(other)
            for group, other in zip(group_cols, other_cols)
        )
        pairs = new_pairs = materialize(
            joined.filter(F.col(name) <= F.col(other_cols[-1]))
            .select(*lower, *higher)
            .distinct()
        )
        for larger_class, seen_pairs in pairs_by_class.items():
            new_pairs = lookup_join(
                new_pairs,
                seen_pairs,
                [larger_class, f"other_{larger_class}"],
                "anti",
                spread_by=name,
                census=pairs,
            )
        pairs_by_class[name] = pairs
        group_sizes = products.groupBy(F.col(name).alias(other_cols[-1])).count()
        edges = materialize(new_pairs.select(name, other_cols[-1]))
        symmetric_edges = edges.union(
            edges.filter(F.col(name) != F.col(other_cols[-1])).select(
                other_cols[-1], name
            )
        )
        neighbours = lookup_join(
            symmetric_edges, group_sizes, other_cols[-1:], spread_by=name
        ).groupBy(name)
        group_degrees = neighbours.agg(F.sum("count").alias("count"))
        partial_counts.append(
            lookup_join(products, group_degrees, [name], spread_by="product_id").select(
                "product_id", "count"
            )
        )
    # Subtract one because every product was counted as its own neighbour.
    return (
        reduce(DataFrame.union, partial_counts)
        .groupBy("product_id")
        .agg((F.sum("count") - 1).alias("neighbours"))
    )


def _assign_product_groups(copurchases: DataFrame) -> DataFrame:
    """Assign each product to a group per size class. The group id is the lowest product id in the group."""

    def build_signature(lower_bound: int) -> Column:
        exceeds_bound = F.col("basket_size") > lower_bound
        return F.struct(
            *(
                F.bit_xor(F.when(exceeds_bound, F.xxhash64(F.lit(seed), "order_id")))
                for seed in (1, 2)
            )
        )

    signatures = (
        build_signature(lower_bound).alias(f"{name}_signature")
        for name, lower_bound in SIZE_CLASSES.items()
    )
    products = product_signatures = materialize(
        copurchases.groupBy("product_id").agg(*signatures)
    )
    for name in SIZE_CLASSES:
        groups = product_signatures.groupBy(f"{name}_signature").agg(
            F.min("product_id").alias(name)
        )
        products = lookup_join(
            products,
            groups,
            [f"{name}_signature"],
            spread_by="product_id",
            census=product_signatures,
        )
    return materialize(products.select("product_id", *SIZE_CLASSES))

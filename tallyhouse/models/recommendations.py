"""Top-N product recommendations that avoid scoring every customer-product pair.

Implicit-feedback ALS (Hu, Koren and Volinsky, 2008) learns customer and product latent factors from all purchases
in linear time. A product's score is the dot product of the two factor vectors. Candidates are limited to the top
products of the customer's strongest factors, plus enough best sellers to give every customer a full list. Nearly
all candidates come from a few broadcast shortlists, so each customer's candidates are scored and ranked within a
single row.
"""

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.dedupe import top_per_group
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import number_rows
from tallyhouse.runtime.parallel import run_concurrently
from tallyhouse.runtime.scratch import materialize

OWNERSHIP = ["customer_id", "product_id"]
# ALS confidence weight for observed purchases (alpha) and L2 penalty on the factors (regParam).
CONFIDENCE, REGULARIZATION = 5.0, 0.3
ITERATIONS = 8
# Number of top factors used per customer, and candidates per factor as a multiple of the requested list size.
STRONGEST_TASTES, OFFERS_PER_PLACE = 3, 3
PURCHASES_PER_BLOCK = 2_000_000
RANKS_PER_TASK = 10_000
# Number of best sellers to broadcast. The few customers who need more are joined to the rest of the ranking.
LISTED_RANKS = 64


def recommend_products(
    history: DataFrame, top_n: int = 10, tastes: int = 12
) -> DataFrame:
    """Rank ``top_n`` unpurchased products for each customer in ``history``, or all of them if fewer remain.

    ``tastes`` is the number of ALS latent factors.
    """
    purchases = materialize(history.select(*OWNERSHIP).distinct())
    buyer_counts = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    popularity, numbers = run_concurrently(
        history.sparkSession,
        lambda: number_rows(buyer_counts, [F.desc("buyers"), "product_id"], "rank"),
        lambda: number_rows(
            purchases.select("customer_id").distinct(), ["customer_id"], "number"
        ),
    )
    customers, products = _learn_tastes(purchases, numbers, popularity, tastes)
    top_products = _select_top_products_per_factor(products, top_n)
    customers = _add_purchase_history(
        customers, purchases, products, top_products, top_n
    )
    shortlisted = _rank_shortlisted_products(
        customers, products, top_products, top_n, tastes
    )
    exceeds_shortlist = F.col("depth") > LISTED_RANKS
    remaining = _score_remaining_best_sellers(
        customers.filter(exceeds_shortlist), purchases, products, tastes
    )
    scored = (
        shortlisted.filter(exceeds_shortlist)
        .select(*remaining.columns)
        .union(remaining)
        .distinct()
    )
    reranked = top_per_group(scored, ["customer_id"], [F.desc("score"), "rank"], top_n)
    output_columns = ("customer_id", "place", "product_id", "score")
    return (
        shortlisted.filter(~exceeds_shortlist)
        .select(*output_columns)
        .union(reranked.select(*output_columns))
    )


def _learn_tastes(
    purchases: DataFrame, numbers: DataFrame, popularity: DataFrame, tastes: int
) -> list[DataFrame]:
    """Fit ALS and return customers with user factors (``likes``) and products with item factors (``appeals``)."""
    num_purchases = purchases.count()
    if not num_purchases:
        null_factors = F.lit(None).cast("array<float>")
        return [
            numbers.withColumn("likes", null_factors),
            popularity.withColumn("appeals", null_factors),
        ]
    indexed = lookup_join(purchases, numbers, ["customer_id"], spread_by="product_id")
    ratings = lookup_join(
        indexed, popularity, ["product_id"], spread_by="customer_id", census=purchases
    )
    als = ALS(
        rank=tastes,
        maxIter=ITERATIONS,
        regParam=REGULARIZATION,
        alpha=CONFIDENCE,
        implicitPrefs=True,
        nonnegative=True,
        userCol="number",
        itemCol="rank",
        seed=0,
    )
    model = als.setNumBlocks(num_purchases // PURCHASES_PER_BLOCK + 2).fit(
        ratings.withColumn("rating", F.lit(1.0))
    )
    return run_concurrently(
        purchases.sparkSession,
        lambda: materialize(
            numbers.join(model.userFactors.toDF("number", "likes"), "number")
        ),
        lambda: materialize(
            popularity.join(model.itemFactors.toDF("rank", "appeals"), "rank")
        ),
    )


def _select_top_products_per_factor(products: DataFrame, top_n: int) -> DataFrame:
    """Select the highest-weighted products per latent factor. The result size is bounded regardless of input size."""
    factor_weights = products.select(
        "rank", F.posexplode("appeals").alias("taste", "appeal")
    )
    top_products = top_per_group(
        factor_weights, ["taste"], [F.desc("appeal"), "rank"], OFFERS_PER_PLACE * top_n
    )
    return materialize(products.join(F.broadcast(top_products), "rank"))


def _add_purchase_history(
    customers: DataFrame,
    purchases: DataFrame,
    products: DataFrame,
    top_products: DataFrame,
    top_n: int,
) -> DataFrame:
    """Add ``depth``, the popularity rank cutoff that guarantees the customer ``top_n`` unpurchased products.

    ``owned`` holds the ranks of shortlisted purchases only, so it stays small even for a walk-in account.
    """
    best_sellers = products.filter(F.col("rank") <= LISTED_RANKS).select(
        "product_id", "rank"
    )
    shortlist = F.broadcast(
        best_sellers.union(top_products.select("product_id", "rank")).distinct()
    )
    purchase_summary = (
        purchases.join(shortlist, "product_id", "left")
        .groupBy("customer_id")
        .agg(
            (F.count("*") + top_n).alias("depth"), F.collect_list("rank").alias("owned")
        )
    )
    return materialize(
        customers.select("customer_id", "likes").join(purchase_summary, "customer_id")
    )


def _rank_shortlisted_products(
    customers: DataFrame,
    products: DataFrame,
    top_products: DataFrame,
    top_n: int,
    tastes: int,
) -> DataFrame:
    """Rank each customer's ``top_n`` unpurchased products from the best-seller and strongest-factor shortlists."""
    candidate_list = F.sort_array(
        F.collect_list(F.struct("rank", "product_id", "appeals"))
    )
    best_sellers = products.filter(F.col("rank") <= LISTED_RANKS).agg(
        candidate_list.alias("offers")
    )
    by_factor = F.broadcast(
        top_products.groupBy("taste").agg(candidate_list.alias("more"))
    )
    factor_weights = F.transform(
        "likes",
        lambda weight, index: F.struct(weight.alias("weight"), index.alias("taste")),
    )
    candidates = (
        customers.withColumn("strongest", F.sort_array(factor_weights, False))
        .crossJoin(F.broadcast(best_sellers))
        .withColumn(
            "offers",
            F.slice("offers", 1, F.least("depth", F.lit(LISTED_RANKS)).cast("int")),
        )
    )
    shortlist_columns = ["offers"]
    for position in range(STRONGEST_TASTES):
        factor = F.get("strongest", position)
        shortlist_columns.append(f"offers_{position}")
        candidates = candidates.join(
            by_factor,
            (factor["taste"] == F.col("taste")) & (factor["weight"] > 0),
            "left",
        )
        candidates = candidates.drop("taste").withColumnRenamed(
            "more", shortlist_columns[-1]
        )

    def score_candidate(candidate: Column) -> Column:
        score = _score(candidate["appeals"], tastes).alias("score")
        return F.struct(
            score,
            (-candidate["rank"]).alias("popularity"),
            candidate["product_id"].alias("product_id"),
        )

    def select_top_n(column: str) -> Column:
        unpurchased = F.filter(
            column, lambda candidate: ~F.array_contains("owned", candidate["rank"])
        )
        return F.coalesce(
            F.slice(
                F.sort_array(F.transform(unpurchased, score_candidate), False), 1, top_n
            ),
            F.array(),
        )

    best = F.slice(
        F.sort_array(
            F.array_distinct(F.concat(*map(select_top_n, shortlist_columns))), False
        ),
        1,
        top_n,
    )
    ranked = candidates.select(
        "customer_id", "depth", F.posexplode(best).alias("ahead", "offer")
    ).select("*", "offer.*")
    return ranked.withColumns(
        {"place": F.col("ahead") + 1, "rank": -F.col("popularity")}
    )


def _score_remaining_best_sellers(
    customers: DataFrame, purchases: DataFrame, products: DataFrame, tastes: int
) -> DataFrame:
    """Score each customer's unpurchased products with popularity ranks from ``LISTED_RANKS + 1`` to ``depth``."""
    depth, start = F.col("depth"), F.col("first")
    # A walk-in account has bought nearly everything, so split its rank range into chunks to avoid skew.
    chunk_starts = F.explode(
        F.sequence(F.lit(LISTED_RANKS + 1), depth, F.lit(RANKS_PER_TASK))
    )
    chunks = customers.withColumn("first", chunk_starts).repartition(
        "customer_id", "first"
    )
    ranks = chunks.withColumn(
        "rank", F.explode(F.sequence(start, F.least(start + RANKS_PER_TASK - 1, depth)))
    )
    candidates = lookup_join(ranks, products, ["rank"], spread_by="customer_id")
    scored = materialize(
        candidates.select(
            *OWNERSHIP, "rank", _score(F.col("appeals"), tastes).alias("score")
        )
    )
    return scored.join(purchases, OWNERSHIP, "anti")


def _score(item_factors: Column, tastes: int) -> Column:
    return sum(
        F.col("likes")[index].cast("double") * item_factors[index]
        for index in range(tastes)
    )

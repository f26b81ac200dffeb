"""Catalog searches, summaries and comparisons with the warehouse.

Ratings are aggregated within each row's array, so reviews are never exploded or shuffled and the review
text is not read.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.catalog.collection import (
    documents,
    first_documents,
    array_sum,
    ensure_review_offset,
    rating_count,
    review_count,
)
from tallyhouse.functions.numbers import zero_if_null, safe_divide, total
from tallyhouse.operators.columns import drop_null_rows
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import add_running_aggregates, sum_so_far
from tallyhouse.runtime.scratch import materialize
from tallyhouse.warehouse.reports import aggregate_sales_by_product

# Default search filters, and the minimum mean rating for a top-rated product.
SEARCH_CATEGORY = "Electronics"
SEARCH_PRICE_LIMIT = 50000
TOP_RATING = 4.0
LOWEST_RATING, HIGHEST_RATING = 1, 5


def find_products(
    catalog: DataFrame,
    category: str = SEARCH_CATEGORY,
    price_limit: float = SEARCH_PRICE_LIMIT,
) -> DataFrame:
    """Return the documents that match ``category`` exactly and are priced strictly below ``price_limit``."""
    return (
        documents(catalog)
        .filter(_matches_search(category, price_limit))
        .select("name", "price", "stock")
    )


def compute_rating_totals(catalog: DataFrame) -> DataFrame:
    """Return ``rating_sum`` and ``rating_count`` per product id, with the name from its first reviewed document."""
    ratings = F.col("reviews.rating")
    reviewed_doc_no = F.when(
        (review_count() > 0) & (F.col("review_offset") == 0), F.col("doc_no")
    )
    page_totals = ensure_review_offset(catalog).select(
        "product_id",
        "name",
        reviewed_doc_no.alias("reviewed_doc_no"),
        array_sum(ratings).alias("rating_sum"),
        rating_count(ratings).alias("rating_count"),
    )
    return page_totals.groupBy("product_id").agg(
        F.min_by("name", "reviewed_doc_no").alias("name"),
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("rating_count").alias("rating_count"),
    )


def top_rated(catalog: DataFrame, min_rating: float = TOP_RATING) -> DataFrame:
    """Return the products whose mean rating, across all documents with that product id, is at least ``min_rating``."""
    avg_rating = safe_divide("rating_sum", "rating_count").alias("avg_rating")
    return (
        compute_rating_totals(catalog)
        .select("product_id", "name", avg_rating)
        .filter(F.col("avg_rating") >= min_rating)
    )


def find_substitutes(
    catalog: DataFrame, max_substitutes: int = 3, min_rating: float = TOP_RATING
) -> DataFrame:
    """For each sold-out product, return the top-rated, in-stock products in its category with the next lower prices.

    Sold-out products and candidates are sorted together by descending price. A product's substitutes are the next
    few candidates in that order, found by an equi-join on candidate rank, which avoids a full self-join per category.
    """
    products = drop_null_rows(first_documents(catalog), ["category", "price"])
    with_ratings = products.join(
        top_rated(catalog, min_rating).select("product_id", "avg_rating"),
        "product_id",
        "left",
    )
    is_sold_out = (zero_if_null("stock") <= 0).alias("sold_out")
    flagged = with_ratings.select(
        "product_id", "category", "price", "avg_rating", is_sold_out
    )
    running_candidate_count = sum_so_far((~F.col("sold_out")).cast("int"))
    sort_order = [F.desc("price"), "sold_out", "product_id"]
    ranked = materialize(
        add_running_aggregates(
            flagged.filter("sold_out OR avg_rating IS NOT NULL"),
            ["category"],
            sort_order,
            number=running_candidate_count,
        )
    )
    substitute_slots = ranked.filter("sold_out").withColumn(
        "place", F.explode(F.lit(list(range(1, max_substitutes + 1))))
    )
    substitute = F.struct(
        F.col("product_id").alias("substitute_id"),
        F.col("price").alias("substitute_price"),
        "avg_rating",
    )
    candidates = ranked.filter("NOT sold_out").select(
        "category", "number", substitute.alias("offer")
    )
    probes = substitute_slots.withColumn("number", F.col("number") + F.col("place"))
    matches = lookup_join(
        probes, candidates, ["category", "number"], spread_by="product_id"
    )
    return matches.select("product_id", "place", "price", "offer.*")


def category_prices(catalog: DataFrame) -> DataFrame:
    """Return the mean price and document count (including unpriced documents) per category, highest mean first."""
    return (
        documents(catalog)
        .groupBy("category")
        .agg(_mean_price().alias("avg_price"), F.count("*").alias("product_count"))
        .orderBy(F.desc_nulls_last("avg_price"), "category")
    )


def summarize_categories(catalog: DataFrame, top_products: DataFrame) -> DataFrame:
    """Count documents, default search matches, top-rated documents and reviews per category."""
    # Continuation pages have a null category and price, so max() returns the first page's values.
    document_totals = catalog.groupBy("doc_no", "product_id").agg(
        F.max("category").alias("category"),
        F.max("price").alias("price"),
        F.sum(review_count()).alias("review_count"),
        F.sum(array_sum(F.col("reviews.rating"))).alias("rating_sum"),
    )
    # Wrap the product id in a struct to make the join null-safe.
    join_key = F.struct("product_id").alias("product")
    top_rated_flags = top_products.select(join_key, F.lit(True).alias("is_top"))
    flagged = lookup_join(
        document_totals.select("*", join_key),
        top_rated_flags,
        ["product"],
        "left",
        spread_by="doc_no",
        census=catalog.select(join_key),
    )
    return flagged.groupBy("category").agg(
        F.count("*").alias("product_count"),
        _mean_price().alias("avg_price"),
        F.count_if(_matches_search(SEARCH_CATEGORY, SEARCH_PRICE_LIMIT)).alias("found"),
        F.count("is_top").alias("top_rated"),
        F.sum("review_count").alias("review_count"),
        F.sum("rating_sum").alias("rating_sum"),
    )


def summarize_documents(catalog: DataFrame) -> DataFrame:
    """Flatten each unpaginated document into one row with control totals for detecting data loss in an import."""
    spec_entries = F.transform(
        F.sort_array(F.map_entries("specs")), lambda e: F.concat_ws("=", e.key, e.value)
    )
    return catalog.select(
        "doc_no",
        "product_id",
        "name",
        "category",
        "price",
        "stock",
        F.array_join(spec_entries, ";").alias("specs_text"),
        F.array_size("reviews").cast("bigint").alias("review_count"),
        array_sum(F.col("reviews.rating")).alias("rating_sum"),
        array_sum(F.transform("reviews.comment_text", F.length)).alias(
            "comment_length"
        ),
        F.array_max("reviews.review_ts").alias("latest_review_ts"),
    )


def spec_facets(catalog: DataFrame) -> DataFrame:
    """Build search facets: document counts and price range per category, spec key and spec value."""
    # Wrap the category in a struct to make the join null-safe.
    keyed_documents = documents(catalog).withColumn("shelf", F.struct("category"))
    spec_entries = keyed_documents.select(
        "shelf", "price", "stock", F.explode("specs").alias("spec_key", "spec_value")
    )
    facets = spec_entries.groupBy("shelf", "spec_key", "spec_value").agg(
        F.count("*").alias("documents"),
        F.count_if(F.col("stock") > 0).alias("in_stock"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    with_category_counts = lookup_join(
        facets,
        keyed_documents.groupBy("shelf").count(),
        ["shelf"],
        spread_by="spec_value",
        census=spec_entries,
    )
    return with_category_counts.select(
        "shelf.category",
        *facets.columns[1:],
        safe_divide("documents", "count").alias("category_share")
    )


def find_warehouse_mismatches(catalog: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Return one row per product missing from the catalog or warehouse, and per name, category or price mismatch."""
    compared_columns = ("name", "category", "price")
    catalog_record = F.col("catalog")
    warehouse_record = F.col("warehouse")
    joined = (
        first_documents(catalog)
        .select("product_id", F.struct(*compared_columns).alias("catalog"))
        .join(
            dim_product.select(
                "product_id", F.struct(*compared_columns).alias("warehouse")
            ),
            "product_id",
            "full",
        )
    )
    mismatched_columns = F.array_compact(
        F.array(
            *(
                F.when(~catalog_record[name].eqNullSafe(warehouse_record[name]), name)
                for name in compared_columns
            )
        )
    )
    issues = (
        F.when(warehouse_record.isNull(), F.array(F.lit("catalog_only")))
        .when(catalog_record.isNull(), F.array(F.lit("warehouse_only")))
        .otherwise(mismatched_columns)
    )
    return joined.select(
        "product_id",
        F.explode(issues).alias("issue"),
        catalog_record["price"].alias("catalog_price"),
        warehouse_record["price"].alias("warehouse_price"),
    )


def aggregate_sales_by_rating(catalog: DataFrame, facts: DataFrame) -> DataFrame:
    """Aggregate product counts and sales by category and floored mean rating, ignoring ratings outside 1 to 5."""
    valid_ratings = F.filter(
        "reviews.rating", lambda rating: rating.between(LOWEST_RATING, HIGHEST_RATING)
    )
    pages = ensure_review_offset(catalog).filter(F.col("product_id").isNotNull())
    products = pages.groupBy("product_id").agg(
        F.min_by(
            "category", F.when(F.col("review_offset") == 0, F.col("doc_no"))
        ).alias("category"),
        F.floor(
            safe_divide(
                F.sum(array_sum(valid_ratings)), F.sum(rating_count(valid_ratings))
            )
        )
        .cast("int")
        .alias("stars"),
    )
    return (
        products.join(aggregate_sales_by_product(facts), "product_id", "left")
        .groupBy("category", "stars")
        .agg(
            F.count("*").alias("products"),
            F.count_if(F.col("revenue").isNull()).alias("unsold_products"),
            total("quantity").alias("quantity"),
            total("revenue").alias("revenue"),
        )
    )


def _matches_search(category: str, price_limit: float) -> Column:
    return (F.col("category") == category) & (F.col("price") < price_limit)


def _mean_price() -> Column:
    return safe_divide(F.sum("price"), F.count("price"))

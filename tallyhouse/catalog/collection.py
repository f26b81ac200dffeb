"""Read and append to the catalog's nested review arrays.

A document is one row with a nested array of reviews. The array is unbounded, so the store paginates every document
in the ``catalog_pages`` table: appends fill a page up to ``PAGE_SIZE`` and then start a new one. ``review_offset``
is the number of reviews on earlier pages, and the page at offset 0 holds the remaining document fields.
Reports accept either pages or documents, and ``merge_document_pages`` converts pages back into documents.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.operators.columns import drop_null_rows
from tallyhouse.operators.dedupe import keep_first
from tallyhouse.operators.joins import lookup_join, prefilter_by_keys, sparse_left_join
from tallyhouse.operators.ordering import add_running_aggregates, sum_so_far
from tallyhouse.runtime.scratch import materialize
from tallyhouse.schemas import (
    CATALOG_PAGES,
    PRODUCT_CATALOG,
    REVIEW_COLUMNS,
    REVIEW_EVENTS,
)

PAGE_SIZE = 20_000


class Review(NamedTuple):
    """A review to append to a product."""

    reviewer: str
    rating: int
    comment_text: str
    review_ts: datetime


def ensure_review_offset(catalog: DataFrame) -> DataFrame:
    """Add a ``review_offset`` of 0 if the catalog does not already have the column."""
    if "review_offset" in catalog.columns:
        return catalog
    return catalog.withColumn("review_offset", F.lit(0).cast("bigint"))


def documents(catalog: DataFrame) -> DataFrame:
    """Return one row per document, excluding continuation pages."""
    return ensure_review_offset(catalog).filter(F.col("review_offset") == 0)


def merge_document_pages(pages: DataFrame) -> DataFrame:
    """Return one row per ``doc_no`` with all of its reviews. Only multi-page documents are shuffled."""
    sorted_review_arrays = F.sort_array(
        F.collect_list(F.struct("review_offset", "reviews"))
    )["reviews"]
    continuation_reviews = (
        pages.filter(F.col("review_offset") > 0)
        .groupBy("doc_no")
        .agg(F.flatten(sorted_review_arrays).alias("more"))
    )
    joined = sparse_left_join(documents(pages), continuation_reviews, ["doc_no"])
    return PRODUCT_CATALOG.conform(
        joined.withColumn("reviews", F.coalesce(F.concat("reviews", "more"), "reviews"))
    )


def first_documents(catalog: DataFrame) -> DataFrame:
    """Return the first document, by ``doc_no``, for each non-null product id."""
    return keep_first(
        drop_null_rows(documents(catalog), ["product_id"]), ["product_id"], "doc_no"
    )


def flat_reviews(catalog: DataFrame) -> DataFrame:
    """Explode reviews into one row each, with ``review_no`` as the 1-based position in the document."""
    exploded = ensure_review_offset(catalog).select(
        "doc_no", "product_id", "review_offset", F.posexplode("reviews")
    )
    review_no = (F.col("review_offset") + F.col("pos") + 1).cast("int")
    return exploded.select(
        "doc_no", review_no.alias("review_no"), "product_id", "col.*"
    )


def review_count() -> Column:
    """Count the elements of a row's review array, including nulls."""
    return zero_if_null(F.array_size("reviews.rating")).cast("bigint")


def rating_count(ratings: Column) -> Column:
    """Count the non-null elements of a ratings array."""
    return zero_if_null(F.array_size(F.array_compact(ratings))).cast("bigint")


def array_sum(values: Column) -> Column:
    """Sum the non-null elements of an integer array, returning 0 for a null array."""
    return zero_if_null(
        F.aggregate(
            values,
            F.lit(0).cast("bigint"),
            lambda acc, value: acc + zero_if_null(value),
        )
    )


def add_reviews(
    catalog: DataFrame, events: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the full catalog with the review events appended. See ``get_pages_with_new_reviews``."""
    return _append_reviews(
        catalog,
        _group_new_reviews_by_page(
            _filter_to_reviewed_products(catalog, events), events, page_size
        ),
        "left",
    )


def get_pages_with_new_reviews(
    catalog: DataFrame, events: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return only the pages that are created or updated by appending the review events.

    Events are deduplicated and ordered by ``event_id``, then appended to their product's first document. Events for
    unknown products are ignored.
    """
    return _append_reviews(
        catalog,
        _group_new_reviews_by_page(
            _filter_to_reviewed_products(catalog, events), events, page_size
        ),
        "inner",
    )


def get_page_with_new_review(
    catalog: DataFrame, product_id: str, review: Review
) -> DataFrame:
    """Return the page created or updated by appending one review, or no rows for an unknown product."""
    values = {
        **review._asdict(),
        "review_ts": review.review_ts.isoformat(),
        "product_id": product_id,
    }
    event = (
        catalog.sparkSession.range(1)
        .toDF("event_id")
        .withColumns({k: F.lit(v) for k, v in values.items()})
    )
    pages = ensure_review_offset(catalog).filter(F.col("product_id") == product_id)
    return _append_reviews(
        pages,
        _group_new_reviews_by_page(pages, REVIEW_EVENTS.conform(event), PAGE_SIZE),
        "inner",
    )


def _filter_to_reviewed_products(catalog: DataFrame, events: DataFrame) -> DataFrame:
    return prefilter_by_keys(
        ensure_review_offset(catalog), events.select("product_id"), ["product_id"]
    )


def _append_reviews(catalog: DataFrame, new_reviews: DataFrame, how: str) -> DataFrame:
    # Materialize first to avoid shuffling the catalog when the new reviews are small enough to broadcast.
    new_reviews = materialize(new_reviews)
    page_updates = new_reviews.filter(~F.col("new_page")).select(
        *CATALOG_PAGES.key, F.col("reviews").alias("added")
    )
    reviews = F.coalesce(F.concat("reviews", "added"), "reviews", "added")
    updated_pages = (
        ensure_review_offset(catalog)
        .join(page_updates, list(CATALOG_PAGES.key), how)
        .withColumn("reviews", reviews)
    )
    return CATALOG_PAGES.conform(
        updated_pages.unionByName(
            new_reviews.filter("new_page"), allowMissingColumns=True
        )
    )


def _group_new_reviews_by_page(
    pages: DataFrame, events: DataFrame, page_size: int
) -> DataFrame:
    page_metadata = F.struct(
        "doc_no",
        "review_offset",
        (F.col("review_offset") + review_count()).alias("length"),
    )
    target_pages = (
        pages.groupBy("product_id")
        .agg(
            F.min_by(page_metadata, F.struct("doc_no", -F.col("review_offset"))).alias(
                "page"
            )
        )
        .select("product_id", "page.*")
    )
    unique_events = events.dropDuplicates(["event_id"])
    matched_events = lookup_join(
        unique_events, target_pages, ["product_id"], spread_by="event_id", census=events
    )
    numbered_events = add_running_aggregates(
        matched_events, ["doc_no"], ["event_id"], arrival=sum_so_far(F.lit(1))
    )

    position = F.col("length") + F.col("arrival") - 1
    overflow = position - F.greatest("length", F.col("review_offset") + page_size)
    page_offset = F.when(overflow < 0, F.col("review_offset")).otherwise(
        position - overflow % page_size
    )
    # Each group is one page, so collect_list holds at most page_size reviews.
    sorted_events = F.sort_array(
        F.collect_list(F.struct("event_id", F.struct(*REVIEW_COLUMNS).alias("review")))
    )
    page_keys = (
        "doc_no",
        "product_id",
        page_offset.alias("review_offset"),
        (overflow >= 0).alias("new_page"),
    )
    return numbered_events.groupBy(*page_keys).agg(
        sorted_events["review"].alias("reviews")
    )

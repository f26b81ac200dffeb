"""Tests for nested catalog updates. All reviews are synthetic."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.catalog import collection, reports
from tallyhouse.catalog.collection import Review
from tallyhouse.plans import catalog as job
from tallyhouse.runtime.scratch import materialize
from tallyhouse.schemas import CATALOG_PAGES, PRODUCT_CATALOG, REVIEW_EVENTS
from tallyhouse.sources.documents import read_catalog
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import read_table, read_tables
from tests.helpers import create_df, collect_sorted_tuples
from tests.sample_feeds import create_raw_feeds

REVIEW = Review("C7", 1, "Fell apart", datetime(2024, 3, 10, 2, 30))
DOCUMENTS = [
    {"product_id": "P1", "name": "first", "category": "Electronics", "price": 49999.99},
    {
        "product_id": "P1",
        "name": "second",
        "category": "Electronics",
        "price": 50000,
        "reviews": [{"rating": 4}],
    },
    {"product_id": "P2", "name": "unrated", "reviews": [None]},
]


@pytest.fixture
def documents(tmp_path):
    (tmp_path / "catalog.json").write_text(json.dumps(DOCUMENTS))
    return str(tmp_path / "catalog.json")


def test_job_computes_ratings_before_appending_review(spark, tmp_path, documents):
    overview = job.run_catalog_job(
        spark, documents, tmp_path / "store", tmp_path / "reports", "P1", REVIEW
    )
    assert collect_sorted_tuples(overview) == [
        (None, 1, None, 0, 0, 1, 0),
        ("Electronics", 2, 49999.995, 1, 2, 2, 5),
    ]
    published = Store(spark, tmp_path / "reports").snapshot()
    assert published.table_names == [
        "catalog_category_prices",
        "catalog_find",
        "catalog_top_rated",
    ]
    assert collect_sorted_tuples(published.read("catalog_top_rated")) == [
        ("P1", "second", 4.0)
    ]
    stored_pages = (
        Store(spark, tmp_path / "store").read(CATALOG_PAGES).orderBy("doc_no").collect()
    )
    assert [row.reviews for row in stored_pages] == [
        [REVIEW],
        [(None, 4, None, None)],
        [None],
    ]


def test_review_for_unknown_product_is_noop(spark, tmp_path, documents):
    store = Store(spark, tmp_path / "store")
    before = job.import_catalog(store, documents).orderBy("doc_no").collect()
    assert (
        job.append_catalog_review(store, "P9", REVIEW).orderBy("doc_no").collect()
        == before
    )


def test_review_event_ingestion_is_idempotent(spark, tmp_path, documents):
    store = Store(spark, tmp_path / "store")
    job.import_catalog(store, documents)
    events = create_df(
        spark,
        REVIEW_EVENTS,
        [(event_id, "P2", "C1", event_id, None, None) for event_id in (2, 1, 1, 3)],
    )
    for batch_df in (events.filter("event_id < 3"), events, events):
        catalog = job.ingest_review_events(store, batch_df)
    reviews = collection.flat_reviews(catalog).filter("product_id = 'P2'")
    assert collect_sorted_tuples(reviews, "review_no", "rating") == [
        (1, None),
        (2, 1),
        (3, 2),
        (4, 3),
    ]


def test_late_event_with_lower_id_is_appended(spark, tmp_path, documents):
    store = Store(spark, tmp_path / "store")
    job.import_catalog(store, documents)
    events = create_df(
        spark,
        REVIEW_EVENTS,
        [(event_id, "P2", "C1", event_id, None, None) for event_id in (2, 3, 4)],
    )
    job.ingest_review_events(store, events.filter("event_id = 3"))
    ratings = (
        job.ingest_review_events(store, events)
        .filter("product_id = 'P2'")
        .select("reviews.rating")
    )
    assert ratings.first()[0] == [None, 3, 2, 4]


def test_malformed_export_raises_and_preserves_existing_catalog(
    spark, tmp_path, documents
):
    store = Store(spark, tmp_path / "store")
    doc = '{"name": "a"}'
    job.import_catalog(store, documents)
    # Malformed on purpose: two arrays, a premature "]", a missing "[", trailing text, and JSON Lines without the flag.
    for text in (
        f"[{doc}][{doc}]",
        f"[{doc}],{doc}]",
        f"{doc},{doc}]",
        f"[{doc}] x",
        f"[{doc}]}}",
        f"{doc}\n{doc}",
    ):
        (tmp_path / "broken.json").write_text(text)
        with pytest.raises(Exception, match="(?i)malformed"):
            job.import_catalog(store, str(tmp_path / "broken.json"))
    assert collect_sorted_tuples(
        read_table(spark, store.root, PRODUCT_CATALOG), "name"
    ) == [("first",), ("second",), ("unrated",)]


def test_document_remains_one_row_when_reviews_exceed_page_size(
    spark, tmp_path, documents
):
    store = Store(spark, tmp_path / "store")
    num_reviews = collection.PAGE_SIZE + 5
    job.import_catalog(store, documents)
    exprs = "id", "'P1'", "NULL", "id", "NULL", "NULL"
    events = REVIEW_EVENTS.conform(
        spark.range(num_reviews).selectExpr(*exprs).toDF(*REVIEW_EVENTS.columns)
    )
    for catalog in (
        job.ingest_review_events(store, events),
        read_table(spark, store.root, PRODUCT_CATALOG),
    ):
        summaries = collect_sorted_tuples(
            reports.summarize_documents(catalog), "doc_no", "name", "review_count"
        )
        assert summaries == [
            (1, "first", num_reviews),
            (2, "second", 1),
            (3, "unrated", 1),
        ]
        assert catalog.filter("doc_no = 1").select("reviews.rating").first()[0] == list(
            range(num_reviews)
        )


def test_product_feed_merge_is_idempotent(spark, tmp_path, documents):
    store = Store(spark, tmp_path / "store")
    products = create_raw_feeds(spark).products
    job.import_catalog(store, documents)
    first_changes, second_changes = (
        collect_sorted_tuples(
            job.refresh_catalog_from_feed(store, products, str(tmp_path / name))
        )
        for name in ("a", "b")
    )
    assert (first_changes, second_changes) == (
        [(1, "update"), (4, "insert"), (5, "insert")],
        [],
    )
    exported = read_catalog(spark, str(tmp_path / "b")).orderBy("doc_no").collect()
    assert (
        exported
        == read_table(spark, store.root, PRODUCT_CATALOG).orderBy("doc_no").collect()
    )
    assert [(row.name, row.price) for row in exported[:2]] == [
        ("first", 9000),
        ("second", 50000),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_review_pagination_does_not_change_reports(spark, odd_dir):
    catalog, events = read_tables(spark, odd_dir, PRODUCT_CATALOG, REVIEW_EVENTS)
    baseline_df = materialize(collection.add_reviews(catalog, events))
    paged_df = collection.add_reviews(
        catalog, events.filter("event_id < 150"), page_size=4
    )
    paged_df = materialize(
        collection.add_reviews(paged_df, events.filter("event_id >= 150"), page_size=4)
    )

    assert (
        paged_df.filter("review_offset > 0").agg(F.max(F.size("reviews"))).first()[0]
        == 4
    )
    for report in (
        collection.flat_reviews,
        reports.top_rated,
        reports.category_prices,
        reports.spec_facets,
    ):
        assert collect_sorted_tuples(report(paged_df)) == collect_sorted_tuples(
            report(baseline_df)
        )
    top_rated_df = reports.top_rated(baseline_df)
    assert collect_sorted_tuples(
        reports.summarize_categories(paged_df, top_rated_df)
    ) == collect_sorted_tuples(reports.summarize_categories(baseline_df, top_rated_df))

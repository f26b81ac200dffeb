"""Jobs that import the catalog from JSON documents, update it and build its reports."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import collection, refresh, reports
from tallyhouse.catalog.collection import Review, merge_document_pages
from tallyhouse.cleaning.products import clean_products
from tallyhouse.cleaning.rules import DEFAULT_RULES, CleaningRules
from tallyhouse.operators.joins import lookup_join, prefilter_by_keys
from tallyhouse.plans.thresholds import CatalogThresholds
from tallyhouse.runtime.scratch import materialize, scratch_scope
from tallyhouse.schemas import CATALOG_PAGES, Table
from tallyhouse.sources.documents import read_catalog, write_catalog
from tallyhouse.sources.store import Store

APPENDED_EVENTS = Table("appended_events", {"event_id": "bigint"})
CATALOG_CHANGES = Table("catalog_changes", {"doc_no": "bigint", "action": "string"})


def replace_catalog(store: Store, documents: DataFrame) -> None:
    """Overwrite the stored catalog and clear the record of ingested review events."""
    with store.load() as load:
        load.replace(CATALOG_PAGES, collection.ensure_review_offset(documents))
        if APPENDED_EVENTS.name in load.table_names:
            load.replace(APPENDED_EVENTS, APPENDED_EVENTS.empty(store.spark))


def import_catalog(store: Store, json_path: str, json_lines: bool = False) -> DataFrame:
    """Overwrite the stored catalog with the documents in the JSON files, and return it."""
    with scratch_scope(store.spark):
        replace_catalog(store, read_catalog(store.spark, json_path, json_lines))
    return merge_document_pages(store.read(CATALOG_PAGES))


def append_catalog_review(store: Store, product_id: str, review: Review) -> DataFrame:
    """Add one review to the stored catalog, rewriting at most one page, and return the catalog."""
    with store.load() as load:
        load.upsert(
            CATALOG_PAGES,
            collection.get_page_with_new_review(
                load.read(CATALOG_PAGES), product_id, review
            ),
        )
    return merge_document_pages(load.read(CATALOG_PAGES))


def ingest_review_events(store: Store, events: DataFrame) -> DataFrame:
    """Append review events that have not been ingested yet, however late they arrive, and return the catalog.

    An event for an unknown product is not marked as ingested, so it is appended if redelivered once the product exists.
    """
    with store.load() as load:
        pages = load.read(CATALOG_PAGES)
        ingested_ids = prefilter_by_keys(
            load.read(APPENDED_EVENTS), events, ["event_id"]
        )
        new_events = events.dropDuplicates(["event_id"]).join(
            ingested_ids, "event_id", "anti"
        )
        product_ids = prefilter_by_keys(
            pages.select("product_id"), events, ["product_id"]
        ).distinct()
        matched_events = materialize(
            lookup_join(
                new_events,
                product_ids,
                ["product_id"],
                "semi",
                spread_by="event_id",
                census=events,
            )
        )
        load.upsert(
            CATALOG_PAGES, collection.get_pages_with_new_reviews(pages, matched_events)
        )
        load.append(APPENDED_EVENTS, matched_events)
    return merge_document_pages(load.read(CATALOG_PAGES))


def refresh_catalog_from_feed(
    store: Store,
    raw_products: DataFrame,
    export_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Merge the cleaned product feed into the stored catalog, export the full catalog as JSON, and return the changes.

    The catalog is published only after the export is complete.
    """
    with store.load() as load:
        pages = load.read(CATALOG_PAGES)
        changes = refresh.detect_feed_changes(
            pages, clean_products(raw_products, rules)
        )
        load.replace(CATALOG_PAGES, refresh.apply_changes(pages, changes))
        load.replace(CATALOG_CHANGES, changes)
        write_catalog(merge_document_pages(load.read(CATALOG_PAGES)), export_dir)
    return load.read(CATALOG_CHANGES)


def build_catalog_reports(
    catalog: DataFrame, thresholds: CatalogThresholds = CatalogThresholds()
) -> dict[str, DataFrame]:
    """Return the search, rating and price reports, keyed by report name."""
    return {
        "catalog_find": reports.find_products(
            catalog, thresholds.search_category, thresholds.price_below
        ),
        "catalog_top_rated": reports.top_rated(catalog, thresholds.min_rating),
        "catalog_category_prices": reports.category_prices(catalog),
    }


def run_catalog_job(
    spark: SparkSession,
    json_path: str,
    store_dir: str,
    report_dir: str,
    product_id: str,
    review: Review,
) -> DataFrame:
    """Import the catalog, publish its search and rating reports, add a review, and publish its price report.

    Return a summary per category, in which only the review metrics include the new review.
    """
    store = Store(spark, store_dir)
    report_store = Store(spark, report_dir)
    import_catalog(store, json_path)
    initial_reports = build_catalog_reports(store.read(CATALOG_PAGES))
    report_store.publish(
        {name: initial_reports[name] for name in ("catalog_find", "catalog_top_rated")}
    )
    append_catalog_review(store, product_id, review)
    updated_pages = store.read(CATALOG_PAGES)
    report_snapshot = report_store.publish(
        {"catalog_category_prices": reports.category_prices(updated_pages)}
    )
    return reports.summarize_categories(
        updated_pages, report_snapshot.read("catalog_top_rated")
    )

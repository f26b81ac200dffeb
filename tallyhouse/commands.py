"""CLI commands. Each function's parameters define its options, and its docstring is used as the help text."""

import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from importlib import import_module
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog.collection import Review, merge_document_pages
from tallyhouse.cleaning.feeds import clean_master_data
from tallyhouse.cleaning.rules import CleaningRules
from tallyhouse.plans import catalog, etl, full_run, warehouse
from tallyhouse.plans.thresholds import CatalogThresholds, ShopThresholds
from tallyhouse.schemas import (
    CATALOG_PAGES,
    CUSTOMERS_RAW,
    PRODUCT_CATALOG,
    PRODUCTS_RAW,
    REVIEW_EVENTS,
)
from tallyhouse.shop.loading import import_tables
from tallyhouse.sources.feeds import read_csv_feeds
from tallyhouse.sources.store import Snapshot, Store
from tallyhouse.sources.tables import SHOP_TABLES, read_table, read_tables
from tallyhouse.streaming.batches import Pace
from tallyhouse.streaming.reviews import stream_ratings, stream_verified_reviews
from tallyhouse.streaming.sessions import stream_sessions
from tallyhouse.streaming.shop import stream_customers, stream_orders
from tallyhouse.streaming.warehouse import (
    stream_daily_revenue,
    stream_facts,
    stream_staging_quality,
)
from tallyhouse.warehouse.star import read_products

QUERY_PACKAGES = "plans cleaning shop warehouse catalog quality analytics baskets matching models".split()

StreamName = Literal[
    "orders",
    "customers",
    "facts",
    "daily-revenue",
    "staging-quality",
    "sessions",
    "ratings",
    "verified-reviews",
]


def load_shop(
    spark: SparkSession,
    *,
    feeds: str,
    store: str,
    reports: str,
    rules: CleaningRules,
    keep_rejects: bool = False,
    one_record_per_line: bool = False,
) -> DataFrame:
    """Clean three CSV feeds, merge them into the shop tables, and publish the quality report."""
    return etl.run_etl(
        spark,
        feeds,
        store,
        reports,
        rules,
        keep_rejects,
        multi_line=not one_record_per_line,
    )


def import_shop(spark: SparkSession, *, data: str, store: str) -> DataFrame:
    """Initialize a store from existing Parquet shop tables, preserving their IDs."""
    with Store(spark, store).load() as load:
        import_tables(load, data, SHOP_TABLES)
    return load.row_counts()


def report_shop(
    spark: SparkSession, *, store: str, reports: str, limits: ShopThresholds
) -> DataFrame:
    """Publish the three business reports from the shop tables."""
    return etl.publish_business_reports(
        _load_snapshot(spark, store), Store(spark, reports), limits
    ).row_counts()


def rebuild_warehouse(
    spark: SparkSession, *, staging: str, store: str, strict: bool = False
) -> DataFrame:
    """Overwrite the star schema with a full load from the staging tables."""
    return warehouse.rebuild_warehouse(spark, staging, store, strict).row_counts()


def refresh_warehouse(
    spark: SparkSession,
    *,
    staging: str,
    store: str,
    before: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Upsert the new nightly batches into the star schema, and show the log for this load."""
    refreshed = warehouse.refresh_warehouse(spark, staging, store, before, strict)
    return refreshed.read(warehouse.LOAD_LOG).filter(f"load_no = {refreshed.version}")


def load_warehouse(
    spark: SparkSession,
    *,
    feeds: str,
    store: str,
    rules: CleaningRules,
    one_record_per_line: bool = False,
) -> DataFrame:
    """Clean three CSV feeds, stage them, and upsert them into the star schema."""
    raw_feeds = read_csv_feeds(spark, feeds, multi_line=not one_record_per_line)
    return warehouse.feeds_to_warehouse(
        raw_feeds, Store(spark, store), rules=rules
    ).row_counts()


def report_warehouse(spark: SparkSession, *, store: str, reports: str) -> DataFrame:
    """Publish the five warehouse reports from the star schema."""
    return warehouse.publish_warehouse_reports(
        _load_snapshot(spark, store), Store(spark, reports)
    ).row_counts()


def import_catalog(
    spark: SparkSession, *, documents: str, store: str, json_lines: bool = False
) -> DataFrame:
    """Overwrite the stored catalog with product documents from JSON files."""
    catalog.import_catalog(Store(spark, store), documents, json_lines)
    return _load_snapshot(spark, store).row_counts()


def add_review(
    spark: SparkSession,
    *,
    store: str,
    product: str,
    reviewer: str,
    rating: int,
    comment: str,
) -> None:
    """Append a review with the current timestamp to a product in the stored catalog."""
    now = datetime.now(UTC).replace(tzinfo=None)
    catalog.append_catalog_review(
        Store(spark, store), product, Review(reviewer, rating, comment, now)
    )


def add_reviews(spark: SparkSession, *, data: str, store: str) -> None:
    """Append new rows from the review_events table to the stored catalog."""
    catalog.ingest_review_events(
        Store(spark, store), read_table(spark, data, REVIEW_EVENTS)
    )


def refresh_catalog(
    spark: SparkSession, *, data: str, store: str, export: str, rules: CleaningRules
) -> DataFrame:
    """Merge the products_raw table into the stored catalog, export the catalog as JSON, and count the changes."""
    changes = catalog.refresh_catalog_from_feed(
        Store(spark, store), read_table(spark, data, PRODUCTS_RAW), export, rules
    )
    return changes.groupBy("action").count()


def report_catalog(
    spark: SparkSession, *, store: str, reports: str, limits: CatalogThresholds
) -> DataFrame:
    """Publish the search, rating and price reports from the stored catalog."""
    pages = _load_snapshot(spark, store).read(CATALOG_PAGES)
    return (
        Store(spark, reports)
        .publish(catalog.build_catalog_reports(pages, limits))
        .row_counts()
    )


def run_all(
    spark: SparkSession,
    *,
    data: str,
    target: str,
    more_sales: Sequence[str],
    rules: CleaningRules,
    shop_limits: ShopThresholds,
    catalog_limits: CatalogThresholds,
) -> DataFrame:
    """Load the shop, warehouse and order stream with the same rules, publish the reports, and show their totals."""
    return full_run.run_all(
        spark, data, target, more_sales, rules, shop_limits, catalog_limits
    )


def stream(
    spark: SparkSession,
    name: StreamName,
    *,
    inbox: str,
    store: str,
    data: str | None = None,
    sales_inbox: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
    rules: CleaningRules,
) -> None:
    """Stream Parquet files from an input folder into a store, once or at a trigger interval such as "1 minute".

    The orders, daily-revenue and ratings streams read their static tables from --data. The
    verified-reviews stream reads reviews from --inbox and sales from --sales-inbox. Cleaning rules apply to
    the streams that ingest raw rows: orders and customers.
    """
    if name in ("orders", "daily-revenue", "ratings") and not data:
        raise ValueError(f"The stream {name} needs --data.")
    if name == "verified-reviews" and not sales_inbox:
        raise ValueError(f"The stream {name} needs --sales-inbox.")
    target = Store(spark, store)
    trigger = Pace(interval, files_per_batch)
    launchers = {
        "orders": lambda: stream_orders(
            inbox,
            target,
            *clean_master_data(
                *read_tables(spark, data, CUSTOMERS_RAW, PRODUCTS_RAW), rules
            ),
            rules,
            trigger,
        ),
        "customers": lambda: stream_customers(inbox, target, rules, trigger),
        "facts": lambda: stream_facts(inbox, target, trigger),
        "daily-revenue": lambda: stream_daily_revenue(
            inbox, target, read_products(spark, data), trigger
        ),
        "staging-quality": lambda: stream_staging_quality(inbox, target, trigger),
        "sessions": lambda: stream_sessions(inbox, target, pace=trigger),
        "ratings": lambda: stream_ratings(
            inbox, target, read_table(spark, data, PRODUCT_CATALOG), trigger
        ),
        "verified-reviews": lambda: stream_verified_reviews(
            inbox, sales_inbox, target, pace=trigger
        ),
    }
    launchers[name]().awaitTermination()


def compact(spark: SparkSession, *, store: str) -> DataFrame:
    """Compact each table in a store into a single folder of plain Parquet to speed up reads."""
    with Store(spark, store).load() as load:
        for name in load.table_names:
            load.compact(name)
    return load.row_counts()


def sql(spark: SparkSession, statement: str, *, store: str) -> DataFrame:
    """Run a Spark SQL statement against the tables in a store."""
    snapshot = _load_snapshot(spark, store)
    snapshot.create_views()
    if CATALOG_PAGES.name in snapshot.table_names:
        merge_document_pages(snapshot.read(CATALOG_PAGES)).createOrReplaceTempView(
            PRODUCT_CATALOG.name
        )
    return spark.sql(statement)


def query(spark: SparkSession, name: str, *, data: str) -> DataFrame:
    """Run a named query over a data folder. The command list-queries shows the names."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(f"There is no query named {name}.")
    return queries[name](spark, data)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Collect the public functions of each package's ``queries`` module."""
    modules = (
        import_module(f"tallyhouse.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _load_snapshot(spark: SparkSession, store: str) -> Snapshot:
    snapshot = Store(spark, store).snapshot()
    if not snapshot.table_names:
        raise FileNotFoundError(f"Nothing has been loaded into {store}.")
    return snapshot


COMMANDS = (
    load_shop,
    import_shop,
    report_shop,
    rebuild_warehouse,
    refresh_warehouse,
    load_warehouse,
    report_warehouse,
    import_catalog,
    add_review,
    add_reviews,
    refresh_catalog,
    report_catalog,
    run_all,
    stream,
    compact,
    sql,
    query,
)

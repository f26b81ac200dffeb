"""Catalog searches, summaries and updates over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import collection, reports
from tallyhouse.operators.columns import cast_decimals_to_double
from tallyhouse.schemas import CATALOG_PAGES, PRODUCT_CATALOG, REVIEW_EVENTS
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import read_table
from tallyhouse.warehouse.star import read_facts, read_products


def catalog_find(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Electronics products priced below 50,000."""
    return cast_decimals_to_double(
        reports.find_products(_read_catalog(spark, data_dir))
    )


def catalog_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per embedded review."""
    return collection.flat_reviews(_read_catalog(spark, data_dir))


def catalog_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with a mean rating of at least 4."""
    return reports.top_rated(_read_catalog(spark, data_dir))


def catalog_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three cheaper, top-rated, in-stock substitutes from the same category for each sold-out product."""
    return cast_decimals_to_double(
        reports.find_substitutes(_read_catalog(spark, data_dir))
    )


def catalog_category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price and document count per category."""
    return reports.category_prices(_read_catalog(spark, data_dir))


def catalog_spec_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build search facets from the free-form specs of each category."""
    return cast_decimals_to_double(reports.spec_facets(_read_catalog(spark, data_dir)))


def catalog_add_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the review events to a scratch copy of the catalog and return all of its reviews."""
    store = Store.scratch(spark)
    with store.load() as load:
        events = read_table(spark, data_dir, REVIEW_EVENTS)
        load.replace(
            CATALOG_PAGES,
            collection.add_reviews(_read_catalog(spark, data_dir), events),
        )
    return collection.flat_reviews(store.read(CATALOG_PAGES))


def catalog_warehouse_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the catalog and the product dimension."""
    mismatches = reports.find_warehouse_mismatches(
        _read_catalog(spark, data_dir), read_products(spark, data_dir)
    )
    return cast_decimals_to_double(mismatches)


def rating_versus_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by category and star rating to show how much revenue comes from poorly rated products."""
    return cast_decimals_to_double(
        reports.aggregate_sales_by_rating(
            _read_catalog(spark, data_dir), read_facts(spark, data_dir)
        )
    )


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRODUCT_CATALOG)

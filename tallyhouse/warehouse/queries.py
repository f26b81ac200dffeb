"""Run warehouse reports and individual load steps on a data directory. Loads write to a scratch store."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cleaning.feeds import clean_feeds
from tallyhouse.operators import columns
from tallyhouse.operators.columns import cast_decimals_to_double
from tallyhouse.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    STAGED_CUSTOMERS,
    STAGED_PRODUCTS,
    STAGED_SALES,
    Table,
)
from tallyhouse.sources.store import Load, Store
from tallyhouse.sources.tables import read_raw_feeds, read_staging, read_table
from tallyhouse.warehouse import gate, loading, reports, staging
from tallyhouse.warehouse.star import (
    read_facts,
    read_facts_and_products,
    read_star_tables,
)

# Batches before this date are loaded as a backfill; the remaining batches are then upserted incrementally.
BACKFILL_END = date(2024, 10, 1)


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue and the counts of sales, distinct customers and distinct products."""
    return cast_decimals_to_double(reports.sales_kpis(read_facts(spark, data_dir)))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten biggest spenders."""
    return cast_decimals_to_double(
        reports.top_customers(
            *read_star_tables(spark, data_dir, FACT_SALES, DIM_CUSTOMER)
        )
    )


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct products sold, quantity and revenue per category."""
    report = reports.category_revenue(*read_facts_and_products(spark, data_dir))
    return cast_decimals_to_double(report)


def year_to_date_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with a year-to-date running total."""
    return cast_decimals_to_double(
        reports.year_to_date_revenue(read_facts(spark, data_dir))
    )


def price_band_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct products sold and revenue per list price band."""
    report = reports.price_band_revenue(*read_facts_and_products(spark, data_dir))
    return cast_decimals_to_double(report)


def warehouse_load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each nightly batch would pass strict load validation."""
    return gate.validate_staging_batches(read_staging(spark, data_dir))


def load_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension after a backfill and a catch-up load."""
    return _run_backfill_and_catch_up(
        read_table(spark, data_dir, STAGED_CUSTOMERS),
        loading.load_dim_customer,
        DIM_CUSTOMER,
    )


def load_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension after a backfill and a catch-up load."""
    return _run_backfill_and_catch_up(
        read_table(spark, data_dir, STAGED_PRODUCTS),
        loading.load_dim_product,
        DIM_PRODUCT,
    )


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension after a backfill and a catch-up load."""
    return _run_backfill_and_catch_up(
        read_table(spark, data_dir, STAGED_SALES), loading.load_dim_date, DIM_DATE
    )


def load_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after a backfill and a catch-up load."""
    return _run_backfill_and_catch_up(
        read_table(spark, data_dir, STAGED_SALES), loading.load_fact_sales, FACT_SALES
    )


def stage_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw feeds and return the sales conformed to the staging schema, without ``batch_date``."""
    staged_feeds = staging.stage_feeds(
        clean_feeds(read_raw_feeds(spark, data_dir)), date.today()
    )
    return cast_decimals_to_double(staged_feeds.sales.drop("batch_date"))


def require_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged sales with a non-null sale ID, customer ID, product ID and timestamp."""
    sales = read_table(spark, data_dir, STAGED_SALES)
    return cast_decimals_to_double(
        columns.drop_null_rows(sales, ["sale_id", *staging.SALE_COORDINATES])
    )


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged products with defaults filled in for null price, currency and active values."""
    products = read_table(spark, data_dir, STAGED_PRODUCTS)
    return cast_decimals_to_double(
        columns.fill_defaults(products, staging.PRODUCT_DEFAULTS)
    )


def _run_backfill_and_catch_up(
    staged_df: DataFrame, loader: Callable[[Load, DataFrame], DataFrame], table: Table
) -> DataFrame:
    store = Store.scratch(staged_df.sparkSession)
    is_backfill = F.col("batch_date") < BACKFILL_END
    for batch_filter in (is_backfill, ~is_backfill):
        with store.load() as load:
            loader(load, staged_df.filter(batch_filter))
    return cast_decimals_to_double(store.read(table))

"""Convert cleaned feeds to staging rows and derive the current state of each star schema table from them.

Staging may contain duplicate keys. The row with the highest ``load_seq`` is current, and no history is kept.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.contacts import full_name
from tallyhouse.functions.dates import month_name
from tallyhouse.operators.columns import all_not_null, fill_defaults, drop_null_rows
from tallyhouse.operators.dedupe import keep_last
from tallyhouse.sources.tables import STAGED_TABLES, Feeds

# Defaults that replace null staging values in the warehouse.
PRODUCT_DEFAULTS = {"price": 0, "currency": "INR", "active": True}
SALE_DEFAULTS = {"quantity": 1, "amount": 0}
# Columns that must be non-null for a sale to be loaded into the fact table.
SALE_COORDINATES = ("customer_id", "product_id", "sale_ts")


def stage_feeds(cleaned: Feeds, batch_date: date) -> Feeds:
    """Conform cleaned feeds to the staging schemas as one batch, preserving source IDs and row order."""
    mapped_dfs = (
        cleaned.customers,
        cleaned.products.withColumns(
            {
                "name": F.col("product_name"),
                "currency": F.lit(None),
                "active": F.lit(None),
            }
        ),
        cleaned.sales.withColumnsRenamed(
            {
                "transaction_id": "sale_id",
                "transaction_date": "sale_ts",
                "subtotal": "amount",
            }
        ),
    )
    load_metadata = {"load_seq": F.col("row_no"), "batch_date": F.lit(batch_date)}
    return Feeds(
        *(
            table.conform(df.withColumns(load_metadata))
            for table, df in zip(STAGED_TABLES, mapped_dfs)
        )
    )


def is_incomplete() -> Column:
    """Return a predicate for staged sales with a null customer ID, product ID or timestamp."""
    return ~all_not_null(SALE_COORDINATES)


def quarantined_sales(staged_sales: DataFrame) -> DataFrame:
    """Return the sales that have a ``sale_id`` but a null in another required column."""
    return drop_null_rows(staged_sales, ["sale_id"]).filter(is_incomplete())


def sale_versions(staged_sales: DataFrame) -> DataFrame:
    """Return all valid versions of each sale, with defaults for null measures and the sale date as ``date_id``."""
    valid_sales = drop_null_rows(staged_sales, ["sale_id", *SALE_COORDINATES])
    return fill_defaults(valid_sales, SALE_DEFAULTS).withColumn(
        "date_id", F.col("sale_ts").cast("date")
    )


def product_versions(staged_products: DataFrame) -> DataFrame:
    """Return all product versions with a non-null ID, with defaults for null price, currency and active values."""
    return fill_defaults(
        drop_null_rows(staged_products, ["product_id"]), PRODUCT_DEFAULTS
    )


def current_facts(staged_sales: DataFrame) -> DataFrame:
    """Return the latest valid version of each sale."""
    return keep_last(sale_versions(staged_sales), ["sale_id"], "load_seq")


def current_products(staged_products: DataFrame) -> DataFrame:
    """Return the latest version of each product."""
    return keep_last(product_versions(staged_products), ["product_id"], "load_seq")


def current_customers(staged_customers: DataFrame) -> DataFrame:
    """Return the latest version of each customer, with a ``full_name`` column."""
    customers = with_full_name(drop_null_rows(staged_customers, ["customer_id"]))
    return keep_last(customers, ["customer_id"], "load_seq")


def with_full_name(staged_customers: DataFrame) -> DataFrame:
    """Add a ``full_name`` column built from the first and last names."""
    return staged_customers.withColumn(
        "full_name", full_name("first_name", "last_name")
    )


def sale_days(staged_sales: DataFrame) -> DataFrame:
    """Return the distinct sale dates of all staged rows, valid or not, with their calendar attributes."""
    dates = drop_null_rows(staged_sales, ["sale_ts"]).select(
        F.col("sale_ts").cast("date").alias("date_id")
    )
    return with_calendar(dates.distinct())


def with_calendar(rows: DataFrame) -> DataFrame:
    """Add the day, month, year, quarter and month name of ``date_id``."""
    parts = {
        "day": F.dayofmonth,
        "month": F.month,
        "year": F.year,
        "quarter": F.quarter,
        "month_name": month_name,
    }
    return rows.withColumns(
        {name: extract("date_id") for name, extract in parts.items()}
    )

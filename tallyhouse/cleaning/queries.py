"""End-to-end and single-step feed cleaning queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cleaning import customers, products, review, sales
from tallyhouse.cleaning.feeds import clean_sales_against_master_keys
from tallyhouse.operators import columns, dedupe, medians
from tallyhouse.operators.columns import cast_decimals_to_double, nullify_missing_values
from tallyhouse.operators.free_form_dates import recover_dates
from tallyhouse.schemas import (
    CUSTOMER_FIELDS,
    CUSTOMERS_RAW,
    PRODUCTS_RAW,
    SALE_FIELDS,
    SALES_RAW,
)
from tallyhouse.sources.tables import read_raw_feeds, read_table


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one standardized customer per email, with placeholders for missing emails."""
    cleaned = customers.clean_customers(read_table(spark, data_dir, CUSTOMERS_RAW))
    return _move_columns_first(cleaned, "email")


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed product per name and category, with missing prices and stock filled."""
    cleaned = products.clean_products(read_table(spark, data_dir, PRODUCTS_RAW))
    return cast_decimals_to_double(
        _move_columns_first(cleaned, "product_name", "category")
    )


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one valid, priced sale per transaction."""
    return cast_decimals_to_double(
        _move_columns_first(
            clean_sales_against_master_keys(read_raw_feeds(spark, data_dir)).sales,
            "transaction_id",
        )
    )


def derive_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct, parseable line item in the sales feed with its subtotal."""
    return cast_decimals_to_double(
        sales.derive_order_items(read_table(spark, data_dir, SALES_RAW))
    )


def derive_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the line items of each transaction into an order header."""
    order_items = sales.derive_order_items(read_table(spark, data_dir, SALES_RAW))
    return cast_decimals_to_double(sales.derive_orders(order_items))


def standardize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer phone in the standard format, or flag it as missing or invalid."""
    return review.audit_phones(read_table(spark, data_dir, CUSTOMERS_RAW))


def standardize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sale date and flag those with an ambiguous day/month order."""
    return review.audit_dates(
        read_table(spark, data_dir, SALES_RAW), "transaction_date"
    )


def parse_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sale date, including those with month names, times of day or two-digit years."""
    dates = read_table(spark, data_dir, SALES_RAW).select(
        "row_no", F.col("transaction_date").alias("raw_date")
    )
    return recover_dates(dates, "raw_date")


def standardize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw product category variant with its standardized value."""
    return review.count_category_variants(read_table(spark, data_dir, PRODUCTS_RAW))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product row with its original or median-imputed price and the price source."""
    standardized = products.standardize_products(
        read_table(spark, data_dir, PRODUCTS_RAW)
    )
    prices = standardized.select("row_no", "category", "price")
    return cast_decimals_to_double(
        medians.impute_median(prices, "price", "category", "row_no")
    )


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer feed with whitespace trimmed and missing-value tokens replaced by null."""
    feed = nullify_missing_values(
        read_table(spark, data_dir, CUSTOMERS_RAW), CUSTOMER_FIELDS
    )
    return columns.trim_text(feed, CUSTOMER_FIELDS)


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the quantity and price of each sales row as numbers; unparseable values become null."""
    measures = ["quantity", "unit_price"]
    feed = read_table(spark, data_dir, SALES_RAW).select("row_no", *measures)
    return cast_decimals_to_double(columns.coerce_numbers(feed, measures))


def fill_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer row's email, or a placeholder derived from its customer id or row index."""
    raw = read_table(spark, data_dir, CUSTOMERS_RAW)
    with_id_placeholders = customers.fill_emails(customers.standardize_customers(raw))
    return customers.fill_remaining_emails(with_id_placeholders, raw).select(
        "row_no", "customer_id", "email"
    )


def dedupe_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the sales feed, keeping the first occurrence."""
    return dedupe.dedupe_exact(
        nullify_missing_values(read_table(spark, data_dir, SALES_RAW), SALE_FIELDS),
        "row_no",
    )


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first sales row of each transaction."""
    normalized = sales.normalize_sale_ids(read_table(spark, data_dir, SALES_RAW))
    return dedupe.keep_first(
        columns.drop_null_rows_without_pushdown(normalized, ["transaction_id"]),
        ["transaction_id"],
        "row_no",
    )


def filter_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales rows whose customer and product both exist in the cleaned master data."""
    raw = read_raw_feeds(spark, data_dir)
    cleaned = clean_sales_against_master_keys(raw)
    parent_tables = {"customer_id": cleaned.customers, "product_id": cleaned.products}
    return sales.filter_foreign_keys(sales.normalize_sale_ids(raw.sales), parent_tables)


def _move_columns_first(df: DataFrame, *leading_columns: str) -> DataFrame:
    return df.select(
        *leading_columns, *(name for name in df.columns if name not in leading_columns)
    )

"""Shop reports and individual load steps over a data directory. Loads run against a scratch copy."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cleaning.customers import clean_customers
from tallyhouse.cleaning.feeds import clean_feeds, clean_sales_against_master_keys
from tallyhouse.cleaning.products import clean_products
from tallyhouse.operators.columns import cast_decimals_to_double
from tallyhouse.runtime.parallel import run_concurrently
from tallyhouse.schemas import (
    CUSTOMERS_RAW,
    PRODUCTS_RAW,
    SHOP_CUSTOMERS,
    SHOP_ORDER_ITEMS,
    SHOP_ORDERS,
    SHOP_PRODUCTS,
)
from tallyhouse.shop import loading, reports
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import (
    SHOP_TABLES,
    read_raw_feeds,
    read_table,
    read_tables,
)


def customer_purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with at least two orders who spent more than 5,000."""
    tables = read_tables(spark, data_dir, SHOP_CUSTOMERS, SHOP_ORDERS, SHOP_ORDER_ITEMS)
    return cast_decimals_to_double(reports.customer_purchase_history(*tables))


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct products sold, units and revenue for categories with revenue above 10,000."""
    tables = read_tables(spark, data_dir, SHOP_PRODUCTS, SHOP_ORDER_ITEMS)
    return cast_decimals_to_double(reports.category_sales(*tables))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, revenue and cumulative revenue by month for 2024."""
    tables = read_tables(spark, data_dir, SHOP_ORDERS, SHOP_ORDER_ITEMS)
    return cast_decimals_to_double(reports.monthly_sales_trend(*tables))


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer feed and return the resulting customers table."""
    store = Store.scratch(spark)
    with store.load() as load:
        loading.import_tables(load, data_dir, [SHOP_CUSTOMERS])
        loading.upsert_customers(
            load, clean_customers(read_table(spark, data_dir, CUSTOMERS_RAW))
        )
    return store.read(SHOP_CUSTOMERS)


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product feed and return the resulting products table."""
    store = Store.scratch(spark)
    with store.load() as load:
        loading.import_tables(load, data_dir, [SHOP_PRODUCTS])
        loading.upsert_products(
            load, clean_products(read_table(spark, data_dir, PRODUCTS_RAW))
        )
    return cast_decimals_to_double(store.read(SHOP_PRODUCTS))


def append_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new transactions from the sales feed and return the resulting orders table."""
    store = Store.scratch(spark)
    with store.load() as load:
        cleaned, _ = run_concurrently(
            spark,
            lambda: clean_feeds(read_raw_feeds(spark, data_dir)),
            lambda: loading.import_tables(load, data_dir, [SHOP_ORDERS]),
        )
        new_sales, customers = run_concurrently(
            spark,
            lambda: loading.assign_new_order_ids(cleaned.sales, load.read(SHOP_ORDERS)),
            lambda: loading.merge_customers(
                read_table(spark, data_dir, SHOP_CUSTOMERS), cleaned.customers
            ),
        )
        loading.append_orders(load, new_sales, customers)
    return cast_decimals_to_double(store.read(SHOP_ORDERS))


def append_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append items for new transactions from the sales feed and return the resulting order items table."""
    store = Store.scratch(spark)
    with store.load() as load:
        cleaned, _ = run_concurrently(
            spark,
            lambda: clean_feeds(read_raw_feeds(spark, data_dir)),
            lambda: loading.import_tables(load, data_dir, [SHOP_ORDER_ITEMS]),
        )
        new_sales, products = run_concurrently(
            spark,
            lambda: loading.assign_new_order_ids(
                cleaned.sales, read_table(spark, data_dir, SHOP_ORDERS)
            ),
            lambda: loading.merge_products(
                read_table(spark, data_dir, SHOP_PRODUCTS), cleaned.products
            ),
        )
        loading.append_order_items(load, new_sales, products)
    return cast_decimals_to_double(store.read(SHOP_ORDER_ITEMS))


def assign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order id that each new transaction in the sales feed would be assigned."""
    sales = clean_sales_against_master_keys(
        read_raw_feeds(spark, data_dir)
    ).sales.select("transaction_id")
    return loading.assign_new_order_ids(sales, read_table(spark, data_dir, SHOP_ORDERS))


def resolve_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each cleaned sale's customer and product codes to the shop's surrogate keys."""
    cleaned = clean_feeds(read_raw_feeds(spark, data_dir))
    customers, products = run_concurrently(
        spark,
        lambda: loading.merge_customers(
            read_table(spark, data_dir, SHOP_CUSTOMERS), cleaned.customers
        ),
        lambda: loading.merge_products(
            read_table(spark, data_dir, SHOP_PRODUCTS), cleaned.products
        ),
    )
    resolved = loading.resolve_product_ids(
        loading.resolve_customer_ids(cleaned.sales, customers), products
    )
    return resolved.select("transaction_id", "customer_id", "product_id")


def ensure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the existing shop tables into a scratch store and return each table's row count."""
    store = Store.scratch(spark)
    with store.load() as load:
        loading.import_tables(load, data_dir, SHOP_TABLES)
    return store.snapshot().row_counts()

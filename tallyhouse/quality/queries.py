"""Data quality reports and audits over a data directory."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cleaning.customers import clean_customers
from tallyhouse.cleaning.feeds import (
    clean_sales_against_master_keys,
    get_valid_master_keys,
)
from tallyhouse.cleaning.sales import judge_sales
from tallyhouse.operators.columns import cast_decimals_to_double
from tallyhouse.operators.constraints import audit_constraints
from tallyhouse.quality import profile, reconciliation, report
from tallyhouse.schemas import (
    CUSTOMERS_RAW,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_SALES,
    SALES_RAW,
    SHOP_CUSTOMERS,
    SHOP_ORDER_ITEMS,
    SHOP_ORDERS,
)
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import (
    RAW_TABLES,
    SHOP_TABLES,
    STAGED_TABLES,
    Feeds,
    read_raw_feeds,
    read_table,
    read_tables,
)
from tallyhouse.warehouse.star import read_star_tables


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rows processed, dropped, imputed and retained when cleaning each feed."""
    raw = read_raw_feeds(spark, data_dir)
    master_keys = get_valid_master_keys(raw)
    with Store.scratch(spark).load() as load:
        report.write_report(
            load,
            report.quality_report(
                raw, Feeds(*master_keys, judge_sales(raw.sales, *master_keys))
            ),
        )
    return load.read(report.QUALITY_REPORT).drop("created_at")


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each not-null, unique and foreign key constraint on the shop and staging tables."""
    tables = {
        table.name: read_table(spark, data_dir, table)
        for table in SHOP_TABLES + STAGED_TABLES
    }
    return audit_constraints(tables, reconciliation.DECLARED_RULES)


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of the three feeds for cardinality and missing, padded or unparseable values."""
    return _for_each_feed(spark, data_dir, profile.profile_feed)


def feed_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the functional dependencies between the fields of each feed."""
    return _for_each_feed(spark, data_dir, profile.field_dependencies)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate heavy hitters among customer and product IDs in the sales feed."""
    return profile.find_heavy_hitters(
        read_table(spark, data_dir, SALES_RAW), ["customer_id", "product_id"]
    )


def customer_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what loading the customer feed would insert, update or set to null."""
    existing, raw = read_tables(spark, data_dir, SHOP_CUSTOMERS, CUSTOMERS_RAW)
    return reconciliation.preview_customer_changes(existing, clean_customers(raw))


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored orders whose totals do not match their line items."""
    tables = read_tables(spark, data_dir, SHOP_ORDERS, SHOP_ORDER_ITEMS)
    return cast_decimals_to_double(reconciliation.reconcile_order_totals(*tables))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly difference between shop and warehouse revenue, broken down by cause."""
    clean_sales = clean_sales_against_master_keys(read_raw_feeds(spark, data_dir)).sales
    return cast_decimals_to_double(reconciliation.reconcile_revenue(clean_sales))


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and product IDs that are referenced by sales but missing from the dimensions."""
    star_tables = read_star_tables(
        spark, data_dir, FACT_SALES, DIM_CUSTOMER, DIM_PRODUCT
    )
    return cast_decimals_to_double(reconciliation.find_orphan_facts(*star_tables))


def _for_each_feed(
    spark: SparkSession, data_dir: str, profiler: Callable[[DataFrame, list], DataFrame]
) -> DataFrame:
    results = []
    for table, raw in zip(RAW_TABLES, read_raw_feeds(spark, data_dir)):
        feed = raw.drop("row_no")
        results.append(
            profiler(feed, feed.columns).select(F.lit(table.name).alias("feed"), "*")
        )
    return reduce(DataFrame.union, results)

"""Customer, product and revenue queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import customers, products, revenue, sketches
from tallyhouse.operators.columns import cast_decimals_to_double
from tallyhouse.schemas import (
    SHOP_CUSTOMERS,
    SHOP_ORDER_ITEMS,
    SHOP_ORDERS,
    SHOP_PRODUCTS,
    STAGED_PRODUCTS,
    STAGED_SALES,
)
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.warehouse.star import read_facts, read_facts_and_products


def customer_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores for each customer."""
    return cast_decimals_to_double(
        customers.compute_rfm_segments(read_facts(spark, data_dir))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for customer cohorts defined by first order month."""
    return cast_decimals_to_double(
        customers.compute_cohort_retention(read_table(spark, data_dir, SHOP_ORDERS))
    )


def order_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order value by month, city and status."""
    tables = read_tables(spark, data_dir, SHOP_ORDERS, SHOP_CUSTOMERS)
    return cast_decimals_to_double(customers.compute_order_status_breakdown(*tables))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue rollup by year, quarter, month and category."""
    return cast_decimals_to_double(
        revenue.compute_revenue_rollup(*read_facts_and_products(spark, data_dir))
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per category, with a 7-day moving average and prior-year revenue."""
    return cast_decimals_to_double(
        revenue.compute_daily_revenue_trend(*read_facts_and_products(spark, data_dir))
    )


def monthly_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's post-close restatement caused by late-arriving sales and corrections."""
    return cast_decimals_to_double(
        revenue.compute_monthly_restatement(read_table(spark, data_dir, STAGED_SALES))
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year revenue change per category, split into volume, price and gained/lost product effects."""
    return cast_decimals_to_double(
        revenue.compute_revenue_bridge(*read_facts_and_products(spark, data_dir))
    )


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product version with its validity range (SCD Type 2)."""
    return cast_decimals_to_double(
        products.build_product_history(read_table(spark, data_dir, STAGED_PRODUCTS))
    )


def sales_at_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with its discount and the list price as of the sale date."""
    staged_products = read_table(spark, data_dir, STAGED_PRODUCTS)
    return cast_decimals_to_double(
        products.join_list_prices(read_facts(spark, data_dir), staged_products)
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue per month and category."""
    return cast_decimals_to_double(
        products.rank_top_products_per_category(
            *read_facts_and_products(spark, data_dir)
        )
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products ranked by revenue with their ABC classification."""
    return cast_decimals_to_double(
        products.classify_products_abc(read_table(spark, data_dir, SHOP_ORDER_ITEMS))
    )


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days of cover and stock value for each product."""
    tables = read_tables(spark, data_dir, SHOP_PRODUCTS, SHOP_ORDERS, SHOP_ORDER_ITEMS)
    return cast_decimals_to_double(products.stock_cover(*tables))


def approx_sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly, yearly and overall sales KPIs, computed from stored monthly summaries."""
    summaries = {
        sketches.MONTHLY_SUMMARIES: sketches.monthly_summaries(
            read_facts(spark, data_dir)
        )
    }
    stored_summaries = (
        Store.scratch(spark).publish(summaries).read(sketches.MONTHLY_SUMMARIES)
    )
    return cast_decimals_to_double(sketches.compute_period_kpis(stored_summaries))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles and upper percentiles of the sale amount per category."""
    return cast_decimals_to_double(
        sketches.estimate_amount_quantiles(*read_facts_and_products(spark, data_dir))
    )

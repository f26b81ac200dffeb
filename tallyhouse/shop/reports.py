"""Business reports: customer purchase history, category sales and monthly sales trend.

Revenue is quantity times unit price, regardless of order status. Order items are aggregated before joining to
avoid skew: a hot key such as a large order, a best seller or a walk-in account is joined as a single row.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_name, month_start
from tallyhouse.functions.text import trimmed
from tallyhouse.operators.joins import prefilter_by_keys
from tallyhouse.shop.loading import DEFAULT_STATUS

REPORT_YEAR = 2024
MIN_ORDERS = 2
SPENT_OVER = 5000
REVENUE_OVER = 10000


def line_revenue() -> Column:
    """Return the unrounded revenue of an order item."""
    return F.col("quantity") * F.col("unit_price")


def order_status() -> Column:
    """Return the trimmed, lowercase order status, defaulting to pending."""
    return F.lower(F.coalesce(trimmed("status"), F.lit(DEFAULT_STATUS)))


def customer_purchase_history(
    customers: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    min_orders: int = MIN_ORDERS,
    spend_threshold: Decimal | int = SPENT_OVER,
) -> DataFrame:
    """Return repeat customers who spent more than ``spend_threshold``, sorted by total spend descending."""
    customer_totals = (
        orders.join(_order_revenue(order_items), "order_id")
        .groupBy("customer_id")
        .agg(F.count("*").alias("total_orders"), F.sum("revenue").alias("total_spent"))
        .filter(
            (F.col("total_orders") >= min_orders)
            & (F.col("total_spent") > spend_threshold)
        )
    )
    full_name = F.concat("first_name", F.lit(" "), "last_name")
    return (
        customer_totals.join(customers, "customer_id")
        .select(
            full_name.alias("customer_name"), "email", "total_orders", "total_spent"
        )
        .orderBy(F.desc("total_spent"), "email")
    )


def category_sales(
    products: DataFrame,
    order_items: DataFrame,
    revenue_threshold: Decimal | int = REVENUE_OVER,
) -> DataFrame:
    """Return distinct products sold, units and revenue for categories above the threshold, highest revenue first."""
    product_totals = order_items.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum(line_revenue()).alias("revenue")
    )
    return (
        product_totals.join(products, "product_id")
        .groupBy("category")
        .agg(
            F.count("*").alias("num_products"),
            F.sum("units").alias("total_quantity_sold"),
            F.sum("revenue").alias("total_revenue"),
        )
        .filter(F.col("total_revenue") > revenue_threshold)
        .orderBy(F.desc("total_revenue"), "category")
    )


def monthly_sales_trend(
    orders: DataFrame, order_items: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the order count, revenue and year-to-date revenue for each month of ``year`` with sales."""
    year_orders = orders.filter(
        F.col("order_date").between(date(year, 1, 1), date(year, 12, 31))
    )
    items = prefilter_by_keys(order_items, year_orders.select("order_id"), ["order_id"])
    monthly_totals = (
        year_orders.join(_order_revenue(items), "order_id")
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            F.count("*").alias("total_orders"),
            F.sum("revenue").alias("monthly_revenue"),
        )
    )
    ytd_window = Window.partitionBy(F.year("month")).orderBy("month")
    return (
        monthly_totals.withColumn(
            "cumulative_revenue", F.sum("monthly_revenue").over(ytd_window)
        )
        .orderBy("month")
        .select(
            month_name("month").alias("month_name"),
            "total_orders",
            "monthly_revenue",
            "cumulative_revenue",
        )
    )


def _order_revenue(order_items: DataFrame) -> DataFrame:
    return order_items.groupBy("order_id").agg(F.sum(line_revenue()).alias("revenue"))

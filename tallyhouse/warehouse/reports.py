"""The five warehouse reports.

Facts are pre-aggregated by dimension key to avoid join skew: a hot key joins as a single row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.warehouse.staging import with_calendar

# (label, exclusive upper bound on list price) for each band.
PRICE_BANDS = (("< 1k", 1000), ("1k–5k", 5000), ("5k–10k", 10000), (">= 10k", None))


def sales_kpis(facts: DataFrame) -> DataFrame:
    """Return one row with total revenue and exact counts of sales, distinct customers and distinct products."""
    return facts.agg(
        F.sum("amount").alias("total_revenue"),
        F.count("*").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("product_id").alias("unique_products"),
    )


def top_customers(
    facts: DataFrame, dim_customer: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top customers by total spend. Those missing from the dimension are ranked with a null name."""
    sort_order = (F.desc("total_spent"), "customer_id")
    customer_spend = facts.groupBy("customer_id").agg(
        F.sum("amount").alias("total_spent")
    )
    joined_df = customer_spend.join(dim_customer, "customer_id", "left")
    return (
        joined_df.select("customer_id", "full_name", "total_spent")
        .orderBy(*sort_order)
        .limit(limit)
    )


def category_revenue(facts: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Return the number of distinct products sold, quantity and revenue per category, highest revenue first.

    Sales of products missing from the dimension go in the null category and don't count toward ``num_products``.
    """
    product_categories = dim_product.select(
        "product_id", "category", F.lit(True).alias("known")
    )
    return (
        aggregate_sales_by_product(facts)
        .join(product_categories, "product_id", "left")
        .groupBy("category")
        .agg(
            F.count("known").alias("num_products"),
            F.sum("quantity").alias("total_qty"),
            F.sum("revenue").alias("total_revenue"),
        )
        .orderBy(F.desc("total_revenue"), "category")
    )


def year_to_date_revenue(facts: DataFrame) -> DataFrame:
    """Return monthly revenue with a running total that resets each calendar year."""
    monthly_revenue = (
        facts.groupBy("date_id")
        .agg(F.sum("amount").alias("revenue"))
        .transform(with_calendar)
        .groupBy("year", "month", "month_name")
        .agg(F.sum("revenue").alias("monthly_revenue"))
    )
    ytd_revenue = F.sum("monthly_revenue").over(
        Window.partitionBy("year").orderBy("month")
    )
    return (
        monthly_revenue.withColumn("cumulative_revenue", ytd_revenue)
        .orderBy("year", "month")
        .drop("month")
    )


def price_band_revenue(
    facts: DataFrame,
    dim_product: DataFrame,
    bands: Sequence[tuple[str, int | None]] = PRICE_BANDS,
) -> DataFrame:
    """Return product count and revenue per current list price band, excluding products missing from the dimension."""
    price_band = F.coalesce(
        *(
            F.lit(label) if upper is None else F.when(F.col("price") < upper, label)
            for label, upper in bands
        )
    )
    return (
        aggregate_sales_by_product(facts)
        .join(dim_product, "product_id")
        .groupBy(price_band.alias("price_band"))
        .agg(F.count("*").alias("num_products"), F.sum("revenue").alias("revenue"))
        .orderBy(F.desc("revenue"), "price_band")
    )


def aggregate_sales_by_product(facts: DataFrame) -> DataFrame:
    """Return the total ``quantity`` and ``revenue`` for each product sold."""
    return facts.groupBy("product_id").agg(
        F.sum("quantity").alias("quantity"), F.sum("amount").alias("revenue")
    )

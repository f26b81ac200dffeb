"""Entry points that run the models on a data directory. Cutoff dates are in the past to allow backtesting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.models import (
    cancellations,
    customers,
    demand,
    gaps,
    recommendations,
    reviews,
    topics,
)
from tallyhouse.operators.columns import cast_decimals_to_double
from tallyhouse.schemas import (
    PRODUCT_CATALOG,
    PRODUCTS_RAW,
    REVIEW_EVENTS,
    SHOP_CUSTOMERS,
    SHOP_ORDER_ITEMS,
    SHOP_ORDERS,
)
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.warehouse.star import read_facts, read_facts_and_products

MID_YEAR = date(2024, 7, 1)
FESTIVE_SEASON = date(2024, 10, 1)


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return cast_decimals_to_double(
        customers.cluster_customers(read_facts(spark, data_dir))
    )


def predict_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability, as of mid-2024, of making no purchase for the rest of that year."""
    return customers.predict_churn(read_facts(spark, data_dir), MID_YEAR)


def predict_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cancellation probability of every order placed since mid-2024."""
    tables = read_tables(spark, data_dir, SHOP_ORDERS, SHOP_ORDER_ITEMS, SHOP_CUSTOMERS)
    return cancellations.predict_cancellation(*tables, MID_YEAR)


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per customer, based on sales before the 2024 festive season."""
    history = read_facts(spark, data_dir).filter(F.col("date_id") < FESTIVE_SEASON)
    return recommendations.recommend_products(history)


def forecast_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily units per category for the eight-week 2024 festive season."""
    forecast = demand.forecast_demand(
        *read_facts_and_products(spark, data_dir), FESTIVE_SEASON
    )
    return cast_decimals_to_double(forecast)


def predict_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a price for every catalog document from its name, category and specs."""
    return cast_decimals_to_double(
        gaps.predict_prices(read_table(spark, data_dir, PRODUCT_CATALOG))
    )


def predict_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category from the product name for every feed row that has a name."""
    return gaps.predict_categories(read_table(spark, data_dir, PRODUCTS_RAW))


def predict_review_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the star rating of each incoming review from its text."""
    return reviews.predict_ratings(
        *read_tables(spark, data_dir, PRODUCT_CATALOG, REVIEW_EVENTS)
    )


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the topics that reviews praise or criticize in each category."""
    return topics.review_topics(
        *read_tables(spark, data_dir, PRODUCT_CATALOG, REVIEW_EVENTS)
    )

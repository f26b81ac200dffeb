"""Baskets in long format, with one row per order and product. Baskets are never collected into arrays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.runtime.scratch import materialize

BASKET_ITEM_KEYS = ["order_id", "product_id"]
# Baskets up to this size are small enough to enumerate their product pairs directly.
SMALL_BASKET_THRESHOLD = 24


def get_basket_items(order_items: DataFrame) -> DataFrame:
    """Return each order's distinct products, with their count as ``basket_size``."""
    basket_items = materialize(order_items.select(*BASKET_ITEM_KEYS).distinct())
    basket_sizes = basket_items.groupBy("order_id").agg(
        F.count("*").alias("basket_size")
    )
    return materialize(
        lookup_join(basket_items, basket_sizes, ["order_id"], spread_by="product_id")
    )


def compute_product_support(basket_items: DataFrame) -> DataFrame:
    """Return the number of baskets that contain each product as ``support``."""
    return basket_items.groupBy("product_id").agg(F.count("*").alias("support"))

"""Market basket analysis queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.baskets import bundles, centrality, pairs
from tallyhouse.baskets.contents import get_basket_items
from tallyhouse.schemas import SHOP_ORDER_ITEMS
from tallyhouse.sources.tables import read_table


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with confidence and lift."""
    return pairs.compute_association_rules(_read_basket_items(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two to four products."""
    return bundles.find_frequent_itemsets(_read_basket_items(spark, data_dir))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank score in the co-purchase graph."""
    return centrality.compute_copurchase_rank(_read_basket_items(spark, data_dir))


def _read_basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_basket_items(read_table(spark, data_dir, SHOP_ORDER_ITEMS))

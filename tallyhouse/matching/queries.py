"""Duplicate detection queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.matching.customers import match_customers
from tallyhouse.matching.identities import cluster_identities
from tallyhouse.matching.products import find_near_duplicate_names
from tallyhouse.schemas import CUSTOMERS_RAW, PRODUCTS_RAW, SHOP_CUSTOMERS
from tallyhouse.sources.tables import read_table, read_tables


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer rows linked directly or transitively by shared codes, emails or phones."""
    return cluster_identities(read_table(spark, data_dir, CUSTOMERS_RAW))


def near_duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate names that likely refer to the same product."""
    return find_near_duplicate_names(read_table(spark, data_dir, PRODUCTS_RAW))


def fuzzy_customer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match feed customers to stored customers, with one merged record per matched customer."""
    return match_customers(*read_tables(spark, data_dir, CUSTOMERS_RAW, SHOP_CUSTOMERS))

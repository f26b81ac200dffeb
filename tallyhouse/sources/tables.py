"""Readers for data directories that contain either a store or plain ``<table name>.parquet`` tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.catalog.collection import merge_document_pages
from tallyhouse.schemas import Table
from tallyhouse.sources.store import Store


class Feeds(NamedTuple):
    """Customers, products and sales at one pipeline stage: raw, cleaned or staged."""

    customers: DataFrame
    products: DataFrame
    sales: DataFrame


RAW_TABLES = (schemas.CUSTOMERS_RAW, schemas.PRODUCTS_RAW, schemas.SALES_RAW)
STAGED_TABLES = (
    schemas.STAGED_CUSTOMERS,
    schemas.STAGED_PRODUCTS,
    schemas.STAGED_SALES,
)
SHOP_TABLES = (
    schemas.SHOP_CUSTOMERS,
    schemas.SHOP_PRODUCTS,
    schemas.SHOP_ORDERS,
    schemas.SHOP_ORDER_ITEMS,
)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables, from a single snapshot if the directory is a store. A missing column is an error.

    Numeric columns in plain files keep their precision, since narrow decimals aggregate faster than wide ones.
    """
    snapshot = Store(spark, data_dir).snapshot()

    def read(table: Table) -> DataFrame:
        if table.name in snapshot.table_names:
            return snapshot.read(table)
        if (
            table is schemas.PRODUCT_CATALOG
            and schemas.CATALOG_PAGES.name in snapshot.table_names
        ):
            return merge_document_pages(snapshot.read(schemas.CATALOG_PAGES))
        return spark.read.parquet(f"{data_dir}/{table.name}.parquet").select(
            *table.columns
        )

    return [read(table) for table in tables]


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read one table from a data directory."""
    return read_tables(spark, data_dir, table)[0]


def read_raw_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Read the three raw feeds from their Parquet landing directory."""
    return Feeds(*read_tables(spark, data_dir, *RAW_TABLES))


def read_staging(spark: SparkSession, data_dir: str) -> Feeds:
    """Read the three staging tables."""
    return Feeds(*read_tables(spark, data_dir, *STAGED_TABLES))

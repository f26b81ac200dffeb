"""Read the four star schema tables from a data directory containing a loaded warehouse or only staging tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    STAGED_CUSTOMERS,
    STAGED_PRODUCTS,
    STAGED_SALES,
    Table,
)
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import read_table
from tallyhouse.warehouse.staging import (
    current_customers,
    current_facts,
    current_products,
    sale_days,
)

_DERIVATIONS = {
    FACT_SALES.name: (STAGED_SALES, current_facts),
    DIM_PRODUCT.name: (STAGED_PRODUCTS, current_products),
    DIM_CUSTOMER.name: (STAGED_CUSTOMERS, current_customers),
    DIM_DATE.name: (STAGED_SALES, sale_days),
}


def read_star_tables(
    spark: SparkSession, data_dir: str, *tables: Table
) -> list[DataFrame]:
    """Read star schema tables from a single snapshot, deriving missing ones from staging without running a load."""
    snapshot = Store(spark, data_dir).snapshot()

    def read_or_derive(table: Table) -> DataFrame:
        source, derive = _DERIVATIONS[table.name]
        return (
            snapshot.read(table)
            if table.name in snapshot.table_names
            else derive(read_table(spark, data_dir, source))
        )

    return [read_or_derive(table) for table in tables]


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales fact table."""
    return read_star_tables(spark, data_dir, FACT_SALES)[0]


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product dimension."""
    return read_star_tables(spark, data_dir, DIM_PRODUCT)[0]


def read_facts_and_products(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the sales fact table and the product dimension from the same snapshot."""
    return read_star_tables(spark, data_dir, FACT_SALES, DIM_PRODUCT)

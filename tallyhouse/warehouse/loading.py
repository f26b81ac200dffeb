"""Upsert staged rows into the star schema tables.

Matched rows have all attributes overwritten (SCD Type 1) and keep their surrogate key. Only new and changed
rows are written, so loads are idempotent. Each loader returns its rows with the merge ``action`` applied.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.dedupe import repeated_keys
from tallyhouse.operators.joins import split_by_key_lists
from tallyhouse.operators.upsert import merge
from tallyhouse.runtime.parallel import run_concurrently
from tallyhouse.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    QUARANTINED_SALES,
    Table,
)
from tallyhouse.sources.store import Load
from tallyhouse.sources.tables import Feeds
from tallyhouse.warehouse import staging


def load_dim_customer(load: Load, staged_customers: DataFrame) -> DataFrame:
    """Upsert the latest version of each staged customer."""
    return _load_dimension(
        load, DIM_CUSTOMER, staging.current_customers(staged_customers)
    )


def load_dim_product(load: Load, staged_products: DataFrame) -> DataFrame:
    """Upsert the latest version of each staged product."""
    return _load_dimension(load, DIM_PRODUCT, staging.current_products(staged_products))


def load_dim_date(load: Load, staged_sales: DataFrame) -> DataFrame:
    """Upsert the distinct dates of the staged sales. Dates without sales are not added."""
    return _load_dimension(load, DIM_DATE, staging.sale_days(staged_sales))


def load_fact_sales(load: Load, staged_sales: DataFrame) -> DataFrame:
    """Upsert the latest valid version of each staged sale and quarantine incomplete rows."""
    return load.write_merge(
        FACT_SALES, _quarantine_and_prepare_facts(load, staged_sales)
    )


def load_star_schema(load: Load, staged_feeds: Feeds) -> dict[str, DataFrame]:
    """Write the three dimensions and then, if they pass validation, the much larger fact table."""
    customers, products, dates, facts = run_concurrently(
        load.spark,
        lambda: load_dim_customer(load, staged_feeds.customers),
        lambda: load_dim_product(load, staged_feeds.products),
        lambda: load_dim_date(load, staged_feeds.sales),
        lambda: _quarantine_and_prepare_facts(load, staged_feeds.sales),
    )
    load.write_merge(FACT_SALES, facts)
    return {
        DIM_CUSTOMER.name: customers,
        DIM_PRODUCT.name: products,
        DIM_DATE.name: dates,
        FACT_SALES.name: facts,
    }


def _load_dimension(load: Load, table: Table, source_df: DataFrame) -> DataFrame:
    return load.write_merge(table, _merge(load, table, source_df, table.key))


def _quarantine_and_prepare_facts(load: Load, staged_sales: DataFrame) -> DataFrame:
    """Write incomplete sales to the quarantine table and return the merged facts, ready to write.

    New facts get surrogate keys in date order, which also clusters the files by date and enables data skipping.
    """
    facts, _ = run_concurrently(
        load.spark,
        lambda: _merge(
            load,
            FACT_SALES,
            _build_initial_facts(load, staged_sales),
            ["date_id", "sale_id"],
        ),
        lambda: load.upsert(QUARANTINED_SALES, staging.quarantined_sales(staged_sales)),
    )
    return facts


def _build_initial_facts(load: Load, staged_sales: DataFrame) -> DataFrame:
    """Deduplicate staged sales. On the initial load, only duplicated sales need a shuffle by ``sale_id``."""
    if FACT_SALES.name in load.table_names:
        return staging.current_facts(staged_sales)
    duplicate_df, unique_df, _ = split_by_key_lists(
        staged_sales, {"sale_id": repeated_keys(staged_sales, ["sale_id"])}
    )
    return staging.current_facts(duplicate_df).unionByName(
        staging.sale_versions(unique_df)
    )


def _merge(
    load: Load, table: Table, source_df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    batch_df = source_df.select(
        *(name for name in table.columns if name != table.surrogate)
    )
    return merge(table, load.read(table), batch_df, order_by)

"""Check whether a database with text length limits and atomic statements would accept each staged batch."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.schemas import STAGED_CUSTOMERS, STAGED_PRODUCTS, STAGED_SALES
from tallyhouse.sources.tables import Feeds
from tallyhouse.warehouse.staging import is_incomplete, with_full_name

# Maximum lengths of the star schema's text columns, in code points.
LENGTH_LIMITS = {
    "customer_id": 50,
    "full_name": 200,
    "email": 200,
    "phone": 50,
    "city": 100,
    "product_id": 50,
    "name": 200,
    "category": 100,
    "currency": 10,
    "sale_id": 50,
}


def validate_staging_batches(staged: Feeds) -> DataFrame:
    """Validate each nightly batch of each staging table.

    Rows with a null business key are ``skipped``. A batch is ``accepted`` unless any remaining row is
    ``incomplete`` or has a value that is ``too_long``.
    """
    results = (
        _validate_table_batches(
            STAGED_CUSTOMERS.name,
            with_full_name(staged.customers),
            "customer_id",
            F.lit(False),
        ),
        _validate_table_batches(
            STAGED_PRODUCTS.name, staged.products, "product_id", F.lit(False)
        ),
        _validate_table_batches(
            STAGED_SALES.name, staged.sales, "sale_id", is_incomplete()
        ),
    )
    return reduce(DataFrame.union, results)


def _validate_table_batches(
    table_name: str, df: DataFrame, key: str, incomplete_condition: Column
) -> DataFrame:
    has_key = F.col(key).isNotNull()
    length_violations = (
        F.length(name) > limit
        for name, limit in LENGTH_LIMITS.items()
        if name in df.columns
    )
    counts_df = df.groupBy("batch_date").agg(
        F.count("*").alias("staged"),
        F.count_if(~has_key).alias("skipped"),
        F.count_if(has_key & incomplete_condition).alias("incomplete"),
        F.count_if(has_key & reduce(Column.__or__, length_violations)).alias(
            "too_long"
        ),
    )
    is_accepted = (F.col("incomplete") == 0) & (F.col("too_long") == 0)
    return counts_df.select(
        F.lit(table_name).alias("table_name"), "*", is_accepted.alias("accepted")
    )

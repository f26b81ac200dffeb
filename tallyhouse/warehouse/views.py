"""Views that left join facts to their dimensions. Unmatched facts are kept with null attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import lookup_join
from tallyhouse.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_COLUMNS,
    FACT_SALES,
)
from tallyhouse.sources.store import Snapshot


def denormalize_facts(snapshot: Snapshot, attributes: Sequence[str]) -> DataFrame:
    """Return all stored facts with the requested attributes, joining only the dimensions that provide them."""
    joined_df = facts = snapshot.read(FACT_SALES)
    for dimension in (DIM_DATE, DIM_PRODUCT, DIM_CUSTOMER):
        dim_columns = [name for name in attributes if name in dimension.columns]
        if dim_columns:
            dim_df = snapshot.read(dimension).select(*dimension.key, *dim_columns)
            joined_df = lookup_join(
                joined_df,
                dim_df,
                dimension.key,
                "left",
                spread_by="sale_id",
                census=facts,
            )
    return joined_df.select(*FACT_COLUMNS, *attributes)


def with_category(facts: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Add the current category of each fact's product."""
    categories = dim_product.select("product_id", "category")
    return lookup_join(facts, categories, ["product_id"], "left", spread_by="sale_id")

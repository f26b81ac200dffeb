"""Upserts with stable, gap-free surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName
from tallyhouse.operators.joins import prefilter_by_keys
from tallyhouse.operators.ordering import number_rows
from tallyhouse.runtime.scratch import BULK_CODEC, materialize
from tallyhouse.schemas import Table

INSERT = "insert"
UPDATE = "update"
UNCHANGED = "unchanged"


def assign_keys(
    new_df: DataFrame,
    existing_df: DataFrame,
    surrogate_key: str,
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Assign surrogate keys to new rows in the given order, starting after the highest existing key, or at 1."""
    max_key = existing_df.agg(F.max(surrogate_key)).first()[0] or 0
    return number_rows(
        new_df, order_by, surrogate_key, start=max_key + 1, codec=BULK_CODEC
    )


def collapse_batch(
    batch: DataFrame, keys: Sequence[str], update_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Deduplicate a batch to one row per key, equivalent to upserting its rows one at a time.

    ``update_cols`` come from each key's last row, including nulls. All other columns come from its first row.
    """
    agg_exprs = [
        (F.max_by if name in update_cols else F.min_by)(name, order_by).alias(name)
        for name in batch.columns
        if name not in keys
    ]
    return batch.groupBy(*keys).agg(*agg_exprs)


def merge(
    table: Table,
    existing_df: DataFrame,
    batch: DataFrame,
    order_by: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each batch row as it will be upserted, with its surrogate key, ``action`` and ``previous`` values.

    ``batch`` must have one row per natural key. Matched rows retain their surrogate key and the ``keep`` columns,
    and take all other values from the batch, including nulls. New rows are assigned keys in ``order_by`` order.
    """
    attributes = [name for name in table.columns if name not in table.key]
    candidates_df = prefilter_by_keys(table.conform(existing_df), batch, table.key)
    joined_df = batch.join(
        candidates_df.select(*table.key, F.struct(*attributes).alias("previous")),
        list(table.key),
        "left",
    )
    if existing_df.isEmpty():
        return number_rows(
            joined_df, order_by, table.surrogate, codec=BULK_CODEC
        ).withColumn("action", F.lit(INSERT))
    joined_df = materialize(joined_df, codec=BULK_CODEC)
    previous = F.col("previous")
    inserts_df = assign_keys(
        joined_df.filter(previous.isNull()), existing_df, table.surrogate, order_by
    )
    preserved_cols = {name: previous[name] for name in (table.surrogate, *keep)}
    matched_df = joined_df.filter(previous.isNotNull()).withColumns(preserved_cols)
    is_unchanged = (
        F.struct(*(F.col(name).cast(table.columns[name]) for name in attributes))
        == previous
    )
    action = (
        F.when(previous.isNull(), INSERT)
        .when(is_unchanged, UNCHANGED)
        .otherwise(UPDATE)
    )
    return inserts_df.unionByName(matched_df).withColumn("action", action)

"""Deterministic deduplication by key and sort order, unlike ``dropDuplicates``, which keeps an arbitrary row.

Rows are partially aggregated before the shuffle, so even a heavily skewed key shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: str, packed: bool = False
) -> DataFrame:
    """Keep the row with the lowest value of the unique column ``order_by`` for each key, including null keys.

    ``packed`` aggregates each row as one struct, which is faster if all columns are used but prevents column pruning.
    """
    if not packed:
        return _dedupe_by_key(df, keys, order_by, F.min_by)
    first_row = F.min_by(
        F.struct(*(name for name in df.columns if name not in keys)), order_by
    )
    return (
        df.groupBy(*keys)
        .agg(first_row.alias("_row"))
        .select(*keys, "_row.*")
        .select(*df.columns)
    )


def keep_last(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep the row with the highest value of the unique column ``order_by`` for each key, including null keys."""
    return _dedupe_by_key(df, keys, order_by, F.max_by)


def dedupe_exact(df: DataFrame, order_by: str) -> DataFrame:
    """Deduplicate on all columns except ``order_by``, keeping the first row. Nulls compare as equal."""
    return keep_first(df, [name for name in df.columns if name != order_by], order_by)


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, including null keys, without shuffling the other columns."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
        .drop("_rows")
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], top_n: int
) -> DataFrame:
    """Keep the first ``top_n`` rows of each group, with a 1-based row number in ``place``.

    Spark pushes the limit below the shuffle (``WindowGroupLimit``), so each task shuffles at most ``top_n``
    rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= top_n)


def _dedupe_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    agg_func: Callable[[str, str], Column],
) -> DataFrame:
    # One aggregate per column rather than one over a struct, so that unused columns are pruned at the scan.
    aggs = [
        agg_func(name, order_by).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*aggs).select(*df.columns)

"""Stateful deduplication: identify the new keys and latest record versions in each micro-batch.

Streaming state holds two numbers per key rather than whole rows. Unlike ``dropDuplicates``, this picks a row
deterministically within a batch, and pre-aggregates hot keys in each task before the shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.columns import drop_null_rows
from tallyhouse.operators.joins import split_by_key_lists

_KEY_HISTORY_COLUMNS = ("_times_seen", "_highest")


def with_key_history(stream_df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Add one history row per key in each batch, holding the key's running count and maximum ``order_by``."""
    history_df = stream_df.groupBy(key).agg(
        F.count("*").alias("_times_seen"), F.max(order_by).alias("_highest")
    )
    return stream_df.unionByName(history_df, allowMissingColumns=True)


def drop_history_rows(batch_df: DataFrame) -> DataFrame:
    """Drop the rows and columns added by ``with_key_history``."""
    return batch_df.filter(F.col("_times_seen").isNull()).drop(*_KEY_HISTORY_COLUMNS)


def get_first_seen_rows(batch_df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return the first row for each key not seen in an earlier batch. Keys seen only once skip the shuffle."""
    duplicates_df, unique_df, _ = split_by_key_lists(
        batch_df, {key: batch_df.filter(F.col("_times_seen") > 1).select(key)}
    )
    first_seen_df = (
        _dedupe_by_key(duplicates_df, key, order_by, F.min_by)
        .filter("is_new")
        .drop("is_new", "is_newest")
    )
    return first_seen_df.unionByName(
        drop_null_rows(drop_history_rows(unique_df), [order_by])
    )


def get_latest_versions(batch_df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return the latest row per key, unless an earlier batch had a newer one. ``is_new`` flags unseen keys."""
    return (
        _dedupe_by_key(batch_df, key, order_by, F.max_by)
        .filter("is_newest")
        .drop("is_newest")
    )


def _dedupe_by_key(
    batch_df: DataFrame,
    key: str,
    order_by: str,
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    sort_key = F.when(F.col("_times_seen").isNull(), F.col(order_by))
    row_struct = F.struct(
        *(name for name in batch_df.columns if name not in (key, *_KEY_HISTORY_COLUMNS))
    )
    deduped_df = batch_df.groupBy(key).agg(
        agg_func(row_struct, sort_key).alias("row"),
        (F.count(sort_key) == F.max("_times_seen")).alias("is_new"),
        (F.max(sort_key) == F.max("_highest")).alias("is_newest"),
    )
    return deduped_df.select(key, "row.*", "is_new", "is_newest")

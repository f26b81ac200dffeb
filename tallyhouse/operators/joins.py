"""Skew-aware joins that distribute hot keys across many tasks and return every match."""

import json
import math
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import hash_to_bitmask
from tallyhouse.runtime.parallel import run_concurrently
from tallyhouse.runtime.scratch import materialize

# Target rows per salt bucket of a hot key, and a bucket limit high enough to saturate a large cluster.
ROWS_PER_SALT, MAX_SALTS = 50_000, 8192
# The hot key list is capped because it is broadcast. A key beyond the cap holds less than 1/100,000 of the rows.
SALTED_KEYS = 100_000
# Target rows from each side per grid join tile.
TILE_SIDE = 1000
# Maximum rows (16 bytes each) in a Bloom filter. It stays selective up to tens of millions of keys.
FILTER_WORDS = 1 << 21


def fits_broadcast(df: DataFrame) -> bool:
    """Check the optimizer's size estimate of ``table`` against ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(df) <= threshold


class SaltedRows:
    """A DataFrame whose hot keys are detected once and reused across salted many-to-one joins.

    Each hot key is salted with a hash of ``spread_by``, a column that varies within a key. Unlike a random salt,
    a hash sends a row to the same task when a lost partition is recomputed. Key frequencies come from ``census``
    if given: either a cheaper DataFrame in which the keys are at least as frequent as in ``df``, or a
    pre-aggregated one with one row per key and its count in the ``weight`` column.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        spread_by: str,
        census: DataFrame | None = None,
        weight: str | None = None,
    ):
        self._rows = df
        self._keys = list(keys)
        self._spread_by = spread_by
        key_hash = _hash_keys(self._keys, df)
        census = df if census is None else census
        key_counts = (
            census.select(key_hash, F.col(weight).alias("count"))
            if weight
            else census.groupBy(key_hash).count()
        )
        hot_keys = (
            key_counts.filter(F.col("count") > ROWS_PER_SALT)
            .orderBy(F.desc("count"))
            .take(SALTED_KEYS)
        )
        self._hot = [
            {"_hot": key_hash, "_salts": min(math.ceil(n / ROWS_PER_SALT), MAX_SALTS)}
            for key_hash, n in hot_keys
        ]

    def join(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join to ``lookup_df``, replicating its hot key rows once per salt bucket."""
        if not self._hot:
            return self._rows.join(lookup_df, self._keys, how)
        hot_keys_array = F.from_json(
            F.lit(json.dumps(self._hot)), "array<struct<_hot: bigint, _salts: bigint>>"
        )
        hot_keys_df = F.broadcast(
            lookup_df.sparkSession.range(1).select(F.inline(hot_keys_array))
        )
        is_hot = _hash_keys(self._keys, self._rows) == F.col("_hot")
        num_salts = F.coalesce("_salts", F.lit(1))
        salted_df = self._rows.join(hot_keys_df, is_hot, "left").withColumn(
            "_salt", F.pmod(F.xxhash64(self._spread_by), num_salts)
        )
        replicated_df = lookup_df.join(hot_keys_df, is_hot, "left").withColumn(
            "_salt", explode_range(num_salts)
        )
        return salted_df.join(replicated_df, [*self._keys, "_salt"], how).drop(
            "_salt", "_hot", "_salts"
        )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    census: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key; ``how`` is inner, left, semi or anti.

    The lookup table is broadcast if it is small enough. Otherwise hot keys are salted; see ``SaltedRows``.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return SaltedRows(df, keys, spread_by, census, weight).join(lookup_df, how)


def grid_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Perform a skew-aware many-to-many inner join.

    A hot key's rows are partitioned into a grid by hashing the two ids, and each tile is joined independently.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    key_counts = tagged_keys.groupBy(*keys).agg(
        F.count_if("_left").alias("_n"), F.count_if(~F.col("_left")).alias("_m")
    )
    grid_sizes = materialize(
        key_counts.filter(F.greatest("_n", "_m") > TILE_SIDE).select(
            *keys,
            F.ceil(F.col("_n") / TILE_SIDE).alias("_rows"),
            F.ceil(F.col("_m") / TILE_SIDE).alias("_cols"),
        )
    )

    def assign_tiles(
        df: DataFrame, row_id: str, hash_axis: str, replication_axis: str
    ) -> DataFrame:
        grid_df = lookup_join(df, grid_sizes, keys, "left", spread_by=row_id).fillna(
            1, ["_rows", "_cols"]
        )
        return (
            grid_df.filter(F.least("_rows", "_cols") > 0)
            .withColumn(hash_axis, F.pmod(F.xxhash64(row_id), F.col(hash_axis)))
            .withColumn(replication_axis, explode_range(F.col(replication_axis)))
        )

    left_tiles = assign_tiles(left, left_id, "_rows", "_cols")
    right_tiles = assign_tiles(right, right_id, "_cols", "_rows")
    return left_tiles.join(right_tiles, [*keys, "_rows", "_cols"]).drop(
        "_rows", "_cols"
    )


def prefilter_by_keys(
    df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop nearly all rows of a large DataFrame whose key is not in ``batch``, keeping every row that matches.

    This avoids shuffling all of ``df`` when it is joined to the batch. The batch's keys are hashed into a
    blocked Bloom filter, which is safe to broadcast because its size is bounded. ``df`` is returned unchanged
    if it is small enough to broadcast or less than twice the size of the batch.
    """
    if fits_broadcast(df) or _estimate_size_bytes(df) < 2 * _estimate_size_bytes(batch):
        return df
    return split_by_keys(df, batch, keys)[0]


def split_by_keys(
    df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``batch`` and rows whose key is not."""
    bloom_filter, might_match = _build_bloom_filter(df, batch, keys)
    return df.join(bloom_filter, might_match, "semi"), df.join(
        bloom_filter, might_match, "anti"
    )


def split_by_key_lists(
    df: DataFrame, key_lists: Mapping[str, DataFrame]
) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """Split ``df``, without shuffling it, into rows that may match one of ``key_lists`` and rows that match none.

    ``key_lists`` maps each join column to a DataFrame of keys. The materialized lists are also returned, since the
    candidate rows still have to be joined to them. For a small ``df``, every row is a candidate and the lists are
    returned as is.
    """
    if fits_broadcast(df):
        return df, df.limit(0), dict(key_lists)
    key_lists = dict(
        zip(
            key_lists,
            run_concurrently(
                df.sparkSession,
                *(partial(materialize, keys_df) for keys_df in key_lists.values()),
            ),
        )
    )
    flagged_df = df.withColumn("_listed", F.lit(False))
    is_candidate = F.col("_listed")
    for key, keys_df in key_lists.items():
        probed_df = flagged_df.join(*_build_bloom_filter(df, keys_df, [key]), "left")
        flagged_df = probed_df.select(
            *df.columns, (is_candidate | F.col("_bits").isNotNull()).alias("_listed")
        )
    return (
        materialize(flagged_df.filter(is_candidate).drop("_listed")),
        flagged_df.filter(~is_candidate).drop("_listed"),
        key_lists,
    )


def sparse_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str | None = None,
) -> DataFrame:
    """Left-join a wide DataFrame to a lookup table that few rows match, shuffling only the candidate rows.

    Pass ``spread_by`` if the join keys may be skewed; see ``SaltedRows``.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), "left")
    candidates_df, unmatched_df = split_by_keys(df, lookup_df, keys)
    if spread_by:
        joined_df = SaltedRows(candidates_df, keys, spread_by).join(lookup_df, "left")
    else:
        joined_df = candidates_df.join(lookup_df, list(keys), "left")
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on null-safe equality, keeping the left side's key columns; ``how`` must not be right or full."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def explode_range(count: Column) -> Column:
    """Explode each row into ``count`` copies, numbered from 0."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), count - 1))


def _build_bloom_filter(
    df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    key_hash = _hash_keys(keys, df)
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(FILTER_WORDS))
    mask = reduce(
        Column.bitwiseOR,
        (hash_to_bitmask(F.shiftright(key_hash, shift)) for shift in (0, 6, 12)),
    )
    bloom_filter = F.broadcast(
        batch.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    return bloom_filter, (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _hash_keys(keys: Sequence[str], reference_df: DataFrame) -> Column:
    # Equal numbers of different widths hash differently, so cast both sides of a join to one side's key types.
    schema = reference_df.schema.toNullable()
    return F.xxhash64(*(F.col(key).try_cast(schema[key].dataType) for key in keys))

"""Size-bounded sharding with extendible hashing (Fagin et al., 1979), using only DataFrame operations.

A bucket holds the rows that share a hash prefix of ``depth`` bits. All rows start in one bucket, and a bucket
splits on the next bit only while it exceeds the size limit, so adding data changes only the shards that overflow.
A bucket's id is its prefix with a leading 1 bit: 1 is the root, and ``n`` splits into ``2n`` and
``2n + 1``.

The bucket directory is computed from a narrow table of hashes and sizes, twelve levels per pass. Two passes
support 16 million shards, and the full rows are shuffled only on write.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.documents import (
    prefix_columns,
    materialize_intermediate,
    restore_columns,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import add_running_aggregates, sum_so_far

HASH_BITS, BITS_PER_PASS = 60, 12
# Broadcast directories of up to this many buckets (32 bytes each). Larger ones use a shuffle join.
BROADCAST_BUCKETS = 1 << 20


class ShardedDataset(NamedTuple):
    """The input ``rows`` with their ``shard``, ``bucket`` and ``depth``, and the ``directory`` of buckets."""

    rows: DataFrame
    directory: DataFrame


def assign_shards(
    df: DataFrame,
    max_bytes: int,
    keys: Sequence[str] = ("doc_id",),
    payload: str = "text",
) -> ShardedDataset:
    """Assign rows to shards whose ``payload`` totals at most ``max_bytes``. A null payload counts as zero bytes.

    Shards are named by their prefix bits, e.g. ``b0110``. The high half of the hash comes from ``keys`` (null is a
    valid key) and the low half also includes the payload, so rows with the same key are co-located unless they alone
    overflow a shard. Duplicate rows cannot be split by hash, so they go to overflow pages such as ``b0110-3``. A
    shard exceeds the limit only when it consists of a single oversized row.

    The directory has ``bucket``, ``depth``, ``n_rows``, ``n_bytes`` and, for buckets with overflow pages,
    ``rows_per_page``. Empty buckets are omitted, so empty input yields an empty directory.
    """
    if max_bytes < 1:
        raise ValueError("A shard must be allowed at least one byte.")
    half_bits = HASH_BITS // 2
    high, low = (
        F.shiftrightunsigned(F.xxhash64(*cols), 64 - half_bits)
        for cols in (keys, [*keys, payload])
    )
    row_hash = (
        F.shiftleft(high, half_bits)
        .bitwiseOR(low)
        .bitwiseOR(1 << HASH_BITS)
        .alias("hash")
    )
    sizes = materialize_intermediate(
        df.select(row_hash, F.coalesce(F.octet_length(payload), F.lit(0)).alias("size"))
    )
    directory = _build_bucket_directory(sizes, max_bytes)

    directory_stats = directory.agg(
        F.count("*"), F.collect_set("depth"), F.count("rows_per_page")
    )
    n_buckets, depths, n_overflowing = directory_stats.first()
    entries = directory.select("bucket", "depth", "rows_per_page")
    candidate_bucket = F.explode(
        F.array(*(_bucket_at(depth) for depth in sorted(depths) or [0]))
    )
    if n_buckets <= BROADCAST_BUCKETS:
        bucketed = (
            prefix_columns(df, row_hash)
            .withColumn("bucket", candidate_bucket)
            .join(F.broadcast(entries), "bucket")
        )
    else:
        probes = sizes.select("hash").distinct().withColumn("bucket", candidate_bucket)
        bucket_lookup = materialize_intermediate(
            lookup_join(probes, entries, ["bucket"], spread_by="hash")
        )
        bucketed = prefix_columns(df, row_hash).join(bucket_lookup, "hash")

    paged = bucketed.withColumn("page", F.lit(None).cast("bigint"))
    if n_overflowing:
        paged = paged.filter("rows_per_page IS NULL").unionByName(
            _assign_pages(bucketed.filter("rows_per_page IS NOT NULL"))
        )
    shard_name = F.concat_ws(
        "-", F.concat(F.lit("b"), F.substring(F.bin("bucket"), 2, HASH_BITS)), "page"
    )
    return ShardedDataset(
        restore_columns(
            paged, shard=shard_name, bucket=F.col("bucket"), depth=F.col("depth")
        ),
        directory,
    )


def write_shards(dataset: ShardedDataset, path: str) -> None:
    """Write one Parquet file per shard under ``<path>/shards``, followed by the schema and the bucket directory."""
    dataset.rows.repartition("shard").write.parquet(
        f"{path}/shards", partitionBy="shard"
    )
    dataset.rows.limit(0).write.parquet(f"{path}/columns")
    dataset.directory.write.parquet(f"{path}/directory")


def read_shards(spark: SparkSession, path: str) -> ShardedDataset:
    """Read a dataset written by ``write_shards``. Filters on ``shard`` use partition pruning."""
    schema = spark.read.parquet(f"{path}/columns").schema
    return ShardedDataset(
        spark.read.schema(schema).parquet(f"{path}/shards"),
        spark.read.parquet(f"{path}/directory"),
    )


def _bucket_at(depth: int) -> Column:
    return F.shiftright("hash", HASH_BITS - depth)


def _build_bucket_directory(sizes: DataFrame, max_bytes: int) -> DataFrame:
    pass_results, pending = [], sizes
    for start_depth in range(0, HASH_BITS, BITS_PER_PASS):
        pass_results.append(
            materialize_intermediate(
                _split_oversized_buckets(pending, start_depth, max_bytes)
            )
        )
        end_depth = start_depth + BITS_PER_PASS
        buckets_to_split = (
            pass_results[-1]
            .filter(F.col("splits") & (F.col("depth") == end_depth))
            .select("bucket")
        )
        if buckets_to_split.isEmpty():
            break
        bucketed = sizes.withColumn("bucket", _bucket_at(end_depth))
        pending = lookup_join(
            bucketed, buckets_to_split, ["bucket"], "semi", spread_by="hash"
        )
    has_overflow = (F.col("n_bytes") > max_bytes) & (F.col("n_rows") > 1)
    rows_per_page = F.when(
        has_overflow, F.greatest(F.floor(max_bytes / F.col("largest")), F.lit(1))
    )
    leaves = reduce(DataFrame.union, pass_results).filter(~F.col("splits"))
    return leaves.select(
        "bucket", "depth", "n_rows", "n_bytes", rows_per_page.alias("rows_per_page")
    )


def _split_oversized_buckets(
    sizes: DataFrame, start_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets created at each level of one pass, flagging those that need further splitting."""
    end_depth = start_depth + BITS_PER_PASS
    agg_funcs = {
        "n_rows": F.sum,
        "n_bytes": F.sum,
        "largest": F.max,
        "lowest": F.min,
        "highest": F.max,
    }
    agg_exprs = [func(name).alias(name) for name, func in agg_funcs.items()]
    row_stats = sizes.select(
        _bucket_at(end_depth), F.lit(1), "size", "size", "hash", "hash"
    ).toDF("cell", *agg_funcs)
    prefix_stats = row_stats.groupBy("cell").agg(*agg_exprs)
    exploded = prefix_stats.withColumn(
        "depth",
        F.explode(
            F.sequence(F.lit(start_depth + 1 if start_depth else 0), F.lit(end_depth))
        ),
    )
    ancestor = F.call_function("shiftright", F.col("cell"), end_depth - F.col("depth"))
    buckets = exploded.groupBy(ancestor.alias("bucket"), "depth").agg(*agg_exprs)

    def should_split(stats: dict[str, Column]) -> Column:
        return (stats["n_bytes"] > max_bytes) & (stats["lowest"] != stats["highest"])

    # If a bucket must split, so must all its ancestors, so checking the parent is sufficient.
    parent_window = Window.partitionBy(F.shiftright("bucket", 1))
    parent_splits = should_split(
        {name: func(name).over(parent_window) for name, func in agg_funcs.items()}
    )
    flags = {
        "created": parent_splits | (F.col("depth") == 0),
        "splits": should_split({n: F.col(n) for n in agg_funcs}),
    }
    return buckets.withColumns(flags).filter("created")


def _assign_pages(duplicates: DataFrame) -> DataFrame:
    # Duplicate rows have no natural order. Materialize the generated ids to keep the numbering stable.
    with_ids = materialize_intermediate(
        duplicates.withColumn("copy", F.monotonically_increasing_id())
    )
    numbered = add_running_aggregates(
        with_ids, ["bucket"], ["copy"], so_far=sum_so_far(F.lit(1))
    )
    return numbered.withColumn("page", F.expr("(so_far - 1) div rows_per_page")).drop(
        "copy", "so_far"
    )

"""Read file streams and apply each micro-batch to a store exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.runtime.scratch import BULK_CODEC, materialize, scratch_scope
from tallyhouse.runtime.session import temporary_defaults
from tallyhouse.schemas import Table
from tallyhouse.sources.store import Load, Store

_STATE_STORE = "spark.sql.streaming.stateStore"


@dataclass(frozen=True)
class Pace:
    """The trigger interval and maximum micro-batch size of a streaming query.

    Without an ``interval`` such as ``"1 minute"``, the query processes all available files and stops.
    """

    interval: str | None = None
    files_per_batch: int | None = None

    def trigger(self) -> dict[str, str | bool]:
        """Return the keyword arguments for ``DataStreamWriter.trigger``."""
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )

    def state_settings(self) -> dict[str, str]:
        """Return the RocksDB state store settings. Keys never expire, so state is kept on disk.

        A long-running query uses changelog checkpointing to upload only each batch's changes. An available-now
        query uploads RocksDB's files instead, so that its next run has no changelog to replay.
        """
        return {
            f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
            f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": (
                "true" if self.interval else "false"
            ),
            f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
        }


AVAILABLE_NOW = Pace()


def read_parquet_stream(
    spark: SparkSession, input_dir: str, table: Table, trigger_config: Pace
) -> DataFrame:
    """Stream the Parquet files in a directory, oldest first, with the table's declared schema."""
    # By default Spark silently skips files more than a week older than the newest it has seen. Files extracted
    # from archives can be dated 1970, so maxFileAge is set to a thousand years.
    reader = spark.readStream.schema(table.ddl).option("maxFileAge", "365000d")
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    return reader.parquet(str(input_dir))


def start_streaming_load(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Load, DataFrame], None],
    trigger_config: Pace,
) -> StreamingQuery:
    """Start a query that commits each micro-batch to the store as one transaction.

    The batch ID is committed with the data, so a batch that Spark replays after a failure is skipped.
    The query's checkpoint is kept inside the store, because neither is valid without the other.
    """
    bookmark_key = f"last batch of stream {name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            # Materialize replayed batches too, since Spark commits a batch's state only when its rows are computed.
            materialized_df = materialize(batch_df, store.spark, BULK_CODEC)
            if store.snapshot().marks.get(bookmark_key, -1) < batch_id:
                with store.load() as load:
                    process_batch(load, materialized_df)
                    load.marks[bookmark_key] = batch_id

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger_config.trigger())
    )
    with temporary_defaults(stream_df.sparkSession, trigger_config.state_settings()):
        return writer.option(
            "checkpointLocation", f"{store.root}/_streams/{name}"
        ).start()


def add_to_totals(
    totals_df: DataFrame, increments_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add increments to a table of running totals by summing every non-key column."""
    sums = (F.sum(name).alias(name) for name in totals_df.columns if name not in keys)
    return totals_df.unionByName(increments_df).groupBy(*keys).agg(*sums)


def earliest(df: DataFrame, timestamp_col: str) -> Column:
    """Return the minimum timestamp as a literal, so that predicate pushdown can skip older Parquet files."""
    return F.lit(df.agg(F.min(timestamp_col).cast("string")).first()[0]).cast(
        "timestamp_ntz"
    )

"""Sessionize individual sales into shopping sessions.

Spark's ``session_window`` emits a session only after the watermark has passed it, and then drops late sales. Here
sessions are written immediately, and a late sale extends or merges existing sessions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.joins import prefilter_by_keys
from tallyhouse.runtime.scratch import materialize
from tallyhouse.schemas import STAGED_SALES, Table
from tallyhouse.sources.store import Load, Store
from tallyhouse.streaming.batches import (
    AVAILABLE_NOW,
    Pace,
    earliest,
    read_parquet_stream,
    start_streaming_load,
)
from tallyhouse.streaming.keys import get_first_seen_rows, with_key_history
from tallyhouse.warehouse.staging import sale_versions

SESSION_GAP = timedelta(minutes=30)
SHOPPING_SESSIONS = Table(
    "shopping_sessions",
    {
        "customer_id": "string",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "sale_count": "bigint",
        "revenue": "decimal(38,2)",
    },
    key=("customer_id", "session_start"),
)


def stream_sessions(
    input_dir: str,
    store: Store,
    gap: timedelta = SESSION_GAP,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain customer sessions, split on inactivity longer than ``gap``. Only a sale's first version is used."""

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        changes_df = compute_session_changes(
            load.read(SHOPPING_SESSIONS),
            get_first_seen_rows(batch_df, "sale_id", "load_seq"),
            gap,
        )
        load.upsert(
            SHOPPING_SESSIONS,
            changes_df,
            is_new=F.col("is_new"),
            is_deleted=F.col("absorbed"),
        )

    valid_df = sale_versions(
        read_parquet_stream(store.spark, input_dir, STAGED_SALES, pace)
    )
    sales = valid_df.select("sale_id", "load_seq", "customer_id", "sale_ts", "amount")
    return start_streaming_load(
        with_key_history(sales, "sale_id", "load_seq"),
        store,
        "sessions",
        process_batch,
        pace,
    )


def compute_session_changes(
    existing_sessions: DataFrame, sales: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return the sessions that new sales create or update, plus existing ones merged into them, flagged ``absorbed``.

    ``is_new`` is true unless an existing session has the same start. An absorbed session's key is never reused.
    """
    # Sales in the same tumbling window of length ``gap`` always share a session. Pre-aggregating them limits
    # even a hot key, such as a walk-in account, to one row per window.
    time_bucket = F.window("sale_ts", f"{int(gap.total_seconds())} seconds")
    bucket_totals = sales.groupBy("customer_id", time_bucket).agg(
        F.min("sale_ts").alias("session_start"),
        F.max("sale_ts").alias("session_end"),
        F.count("*").alias("sale_count"),
        F.sum("amount").alias("revenue"),
    )
    new_intervals = materialize(
        bucket_totals.drop("window").withColumn("new", F.lit(True))
    )
    recent_sessions = existing_sessions.filter(
        F.col("session_end") >= earliest(new_intervals, "session_start") - gap
    )
    intervals = (
        prefilter_by_keys(recent_sessions, new_intervals, ["customer_id"])
        .withColumn("new", F.lit(False))
        .unionByName(new_intervals)
    )

    customer_window = Window.partitionBy("customer_id").orderBy("session_start", "new")
    prev_max_end = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_ts = F.when(
        prev_max_end.isNull() | (F.col("session_start") > prev_max_end + gap),
        F.col("session_start"),
    )
    sessionized_df = materialize(
        intervals.withColumn("opening", boundary_ts).withColumn(
            "start", F.max("opening").over(customer_window)
        )
    )

    merged_sessions = sessionized_df.groupBy(
        "customer_id", F.col("start").alias("session_start")
    ).agg(
        F.max("session_end").alias("session_end"),
        F.sum("sale_count").alias("sale_count"),
        F.sum("revenue").alias("revenue"),
        F.max("new").alias("new"),
        F.bool_and(F.col("new") | (F.col("session_start") != F.col("start"))).alias(
            "is_new"
        ),
    )
    superseded_sessions = sessionized_df.filter(
        ~F.col("new") & (F.col("session_start") != F.col("start"))
    ).drop("opening", "start")
    changes_df = merged_sessions.filter("new").unionByName(
        superseded_sessions, allowMissingColumns=True
    )
    return changes_df.withColumn("absorbed", ~F.col("new")).drop("new")

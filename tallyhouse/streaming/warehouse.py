"""Streaming jobs that maintain facts, daily revenue and data quality metrics from staged sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.columns import drop_null_rows
from tallyhouse.operators.joins import prefilter_by_keys
from tallyhouse.runtime.parallel import run_concurrently
from tallyhouse.runtime.scratch import materialize
from tallyhouse.schemas import (
    FACT_COLUMNS,
    FACT_SALES,
    QUARANTINED_SALES,
    STAGED_SALES,
    Table,
)
from tallyhouse.sources.store import Load, Store
from tallyhouse.streaming.batches import (
    AVAILABLE_NOW,
    Pace,
    add_to_totals,
    read_parquet_stream,
    start_streaming_load,
)
from tallyhouse.streaming.keys import (
    drop_history_rows,
    get_first_seen_rows,
    get_latest_versions,
    with_key_history,
)
from tallyhouse.warehouse.staging import is_incomplete, quarantined_sales, sale_versions
from tallyhouse.warehouse.views import with_category

STREAMED_FACTS = Table(
    "streamed_facts",
    {"sale_id": "string", "load_seq": "bigint", **FACT_COLUMNS},
    key=FACT_SALES.key,
    required=FACT_SALES.required,
)
DAILY_REVENUE = Table(
    "daily_revenue",
    {
        "date_id": "date",
        "category": "string",
        "sale_count": "bigint",
        "quantity": "decimal(38,2)",
        "revenue": "decimal(38,2)",
    },
)
# Each sale's current contribution to daily revenue, stored so that a correction can retract it.
REVENUE_CONTRIBUTIONS = Table(
    "revenue_contributions",
    {
        **{
            name: STREAMED_FACTS.columns[name]
            for name in ("sale_id", "load_seq", "date_id", "quantity", "amount")
        },
        "category": "string",
    },
    key=FACT_SALES.key,
)
_QUALITY_COUNT_COLUMNS = (
    "processed",
    "without_id",
    "incomplete",
    "null_quantity",
    "null_amount",
    "late",
    "repeated",
)
STAGING_QUALITY = Table(
    "staging_quality",
    {"batch_date": "date", **dict.fromkeys(_QUALITY_COUNT_COLUMNS, "bigint")},
)


def stream_facts(
    input_dir: str, store: Store, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert the latest version of each sale, regardless of arrival order, and quarantine incomplete rows.

    Streaming state tracks each sale's latest version, so a batch never reads the fact table.
    """
    staged_df = read_parquet_stream(store.spark, input_dir, STAGED_SALES, pace)

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        is_quarantined = F.col("quarantined").isNotNull()
        facts = get_latest_versions(
            batch_df.filter(~is_quarantined), "sale_id", "load_seq"
        )
        run_concurrently(
            store.spark,
            lambda: load.upsert(STREAMED_FACTS, facts, is_new=F.col("is_new")),
            lambda: load.upsert(
                QUARANTINED_SALES, batch_df.filter(is_quarantined).distinct()
            ),
        )

    valid_df = with_key_history(sale_versions(staged_df), "sale_id", "load_seq")
    quarantined_df = quarantined_sales(staged_df).withColumn("quarantined", F.lit(True))
    return start_streaming_load(
        valid_df.unionByName(quarantined_df, allowMissingColumns=True),
        store,
        "facts",
        process_batch,
        pace,
    )


def stream_daily_revenue(
    input_dir: str, store: Store, dim_product: DataFrame, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain sale count, quantity and revenue per day and category, retracting corrected sales' old values.

    Streaming state identifies new sales, so stored contributions are read only for corrections, and only
    from files whose sale ID range could contain one.
    """
    categories = materialize(dim_product.select("product_id", "category"))

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        products = prefilter_by_keys(categories, batch_df, ["product_id"])
        incoming_df = materialize(
            with_category(
                get_latest_versions(batch_df, "sale_id", "load_seq"), products
            )
        )
        existing_df = _read_stored_contributions(
            load, incoming_df.filter(~F.col("is_new")).select("sale_id")
        )
        joined_df = (
            REVENUE_CONTRIBUTIONS.conform(incoming_df)
            .select("sale_id", F.struct("*").alias("new"))
            .join(
                existing_df.select("sale_id", F.struct("*").alias("old")),
                "sale_id",
                "left",
            )
        )
        changes_df = materialize(
            joined_df.filter(
                F.col("old").isNull() | (F.col("new.load_seq") > F.col("old.load_seq"))
            )
        )
        increments_df = _build_signed_contributions(changes_df, "new", 1).union(
            _build_signed_contributions(changes_df, "old", -1)
        )
        totals_df = add_to_totals(
            load.read(DAILY_REVENUE), increments_df, ["date_id", "category"]
        )
        run_concurrently(
            store.spark,
            lambda: load.upsert(
                REVENUE_CONTRIBUTIONS,
                changes_df.select("new.*", "old"),
                is_new=F.col("old").isNull(),
            ),
            lambda: load.replace(
                DAILY_REVENUE, totals_df.filter(F.col("sale_count") > 0)
            ),
        )

    versions_df = sale_versions(
        read_parquet_stream(store.spark, input_dir, STAGED_SALES, pace)
    )
    return start_streaming_load(
        with_key_history(versions_df, "sale_id", "load_seq"),
        store,
        "daily_revenue",
        process_batch,
        pace,
    )


def stream_staging_quality(
    input_dir: str, store: Store, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Count total rows, incomplete rows, late rows and duplicate sale IDs for each nightly batch."""
    staged_df = read_parquet_stream(store.spark, input_dir, STAGED_SALES, pace)
    flags = {
        "processed": F.lit(True),
        "without_id": F.col("sale_id").isNull(),
        "incomplete": is_incomplete(),
        "null_quantity": F.col("quantity").isNull(),
        "null_amount": F.col("amount").isNull(),
        "late": F.datediff("batch_date", F.col("sale_ts").cast("date")) > 1,
        "repeated": F.col("sale_id").isNotNull(),
    }
    flagged_df = staged_df.select(
        "sale_id",
        "load_seq",
        "batch_date",
        *(flag.alias(name) for name, flag in flags.items()),
    )

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        counts_df = (
            drop_history_rows(batch_df)
            .groupBy("batch_date")
            .agg(*(F.count_if(name).alias(name) for name in flags))
        )
        # Every row with a sale ID was counted as repeated, so subtract one for each ID's first occurrence.
        first_seen_df = get_first_seen_rows(
            drop_null_rows(batch_df, ["sale_id"]), "sale_id", "load_seq"
        )
        adjustments_df = first_seen_df.select("batch_date", F.lit(-1).alias("repeated"))
        increments_df = counts_df.unionByName(adjustments_df, allowMissingColumns=True)
        load.replace(
            STAGING_QUALITY,
            add_to_totals(load.read(STAGING_QUALITY), increments_df, ["batch_date"]),
        )

    return start_streaming_load(
        with_key_history(flagged_df, "sale_id", "load_seq"),
        store,
        "staging_quality",
        process_batch,
        pace,
    )


def _read_stored_contributions(load: Load, corrected_ids: DataFrame) -> DataFrame:
    min_id, max_id = corrected_ids.agg(F.min("sale_id"), F.max("sale_id")).first()
    if min_id is None:
        return REVENUE_CONTRIBUTIONS.empty(load.spark)
    in_range_df = load.read(REVENUE_CONTRIBUTIONS).filter(
        F.col("sale_id").between(min_id, max_id)
    )
    return prefilter_by_keys(in_range_df, corrected_ids, ["sale_id"])


def _build_signed_contributions(
    changes_df: DataFrame, version_col: str, sign: int
) -> DataFrame:
    return (
        drop_null_rows(changes_df, [version_col])
        .select(f"{version_col}.*")
        .select(
            "date_id",
            "category",
            F.lit(sign).alias("sale_count"),
            (sign * F.col("quantity")).alias("quantity"),
            (sign * F.col("amount")).alias("revenue"),
        )
    )

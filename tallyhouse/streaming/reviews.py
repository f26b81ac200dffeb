"""Streaming jobs that maintain product ratings and verified-purchase reviews."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.catalog.reports import TOP_RATING, compute_rating_totals
from tallyhouse.functions.numbers import safe_divide, total
from tallyhouse.operators.columns import drop_null_rows
from tallyhouse.operators.joins import lookup_join, prefilter_by_keys
from tallyhouse.operators.ordering import as_of_join
from tallyhouse.runtime.parallel import run_concurrently
from tallyhouse.runtime.scratch import materialize
from tallyhouse.schemas import REVIEW_EVENTS, STAGED_SALES, Table, text_columns
from tallyhouse.sources.store import Load, Store
from tallyhouse.streaming.batches import (
    AVAILABLE_NOW,
    Pace,
    earliest,
    read_parquet_stream,
    start_streaming_load,
)
from tallyhouse.streaming.keys import get_first_seen_rows, with_key_history

REVIEW_PERIOD = timedelta(days=60)

_RATING_TOTALS = ("new_reviews", "rating_count", "rating_sum")
PRODUCT_RATINGS = Table(
    "product_ratings",
    {
        "product_id": "string",
        **dict.fromkeys(_RATING_TOTALS, "bigint"),
        "avg_rating": "double",
        "top_rated": "boolean",
    },
    key=("product_id",),
)

_BUYER_PRODUCT_KEYS = ["product_id", "reviewer"]
SEEN_PURCHASES = Table(
    "seen_purchases",
    {**text_columns(*_BUYER_PRODUCT_KEYS), "purchase_ts": "timestamp_ntz"},
)
SEEN_REVIEWS = Table(
    "seen_reviews",
    {
        "event_id": "bigint",
        **text_columns(*_BUYER_PRODUCT_KEYS),
        "rating": "int",
        "review_ts": "timestamp_ntz",
    },
)
VERIFIED_REVIEWS = Table(
    "verified_reviews",
    {**SEEN_REVIEWS.columns, **SEEN_PURCHASES.columns},
    key=("event_id",),
)


def stream_ratings(
    input_dir: str, store: Store, catalog: DataFrame, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain the average rating of every catalog product, deduplicating events by ID.

    The catalog is read only on the first run, so events added to it later are not double-counted.
    """
    if PRODUCT_RATINGS.name not in store.snapshot().table_names:
        with store.load() as load:
            initial_totals = drop_null_rows(
                compute_rating_totals(catalog), ["product_id"]
            )
            load.replace(
                PRODUCT_RATINGS,
                _with_rating_metrics(
                    initial_totals.withColumn("new_reviews", F.lit(0))
                ),
            )

    events = read_parquet_stream(store.spark, input_dir, REVIEW_EVENTS, pace).select(
        "event_id", "product_id", "rating"
    )
    return start_streaming_load(
        with_key_history(events, "event_id", "event_id"),
        store,
        "ratings",
        _upsert_ratings,
        pace,
    )


def stream_verified_reviews(
    reviews_dir: str,
    sales_dir: str,
    store: Store,
    period: timedelta = REVIEW_PERIOD,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Store reviews written within ``period`` after the reviewer bought the product, with the matching purchase.

    Either side may arrive first. A stream-stream join would pair every review by a walk-in account with
    every one of its purchases, so each batch uses an as-of join to find each affected review's latest prior purchase.
    """
    reviews = SEEN_REVIEWS.conform(
        read_parquet_stream(store.spark, reviews_dir, REVIEW_EVENTS, pace)
    )
    sales = read_parquet_stream(store.spark, sales_dir, STAGED_SALES, pace)
    purchases = SEEN_PURCHASES.conform(
        sales.withColumnsRenamed({"customer_id": "reviewer", "sale_ts": "purchase_ts"})
    )
    combined_df = drop_null_rows(
        reviews.unionByName(purchases, allowMissingColumns=True), _BUYER_PRODUCT_KEYS
    )
    return start_streaming_load(
        combined_df,
        store,
        "verified_reviews",
        partial(_verify_reviews, period=period),
        pace,
    )


def _upsert_ratings(load: Load, batch: DataFrame) -> None:
    agg_exprs = (F.count("*"), F.count("rating"), total("rating"))
    increment_struct = F.struct(
        *(expr.alias(name) for name, expr in zip(_RATING_TOTALS, agg_exprs))
    )
    increments_df = (
        get_first_seen_rows(batch, "event_id", "event_id")
        .groupBy("product_id")
        .agg(increment_struct.alias("added"))
    )
    existing_df = prefilter_by_keys(load.read(PRODUCT_RATINGS), batch, ["product_id"])
    updated_totals = {
        name: F.col(name) + F.col("added")[name] for name in _RATING_TOTALS
    }
    load.upsert(
        PRODUCT_RATINGS,
        _with_rating_metrics(
            existing_df.join(increments_df, "product_id").withColumns(updated_totals)
        ),
    )


def _with_rating_metrics(totals_df: DataFrame) -> DataFrame:
    avg_rating = safe_divide("rating_sum", "rating_count")
    return totals_df.withColumns(
        {
            "avg_rating": avg_rating,
            "top_rated": (avg_rating >= TOP_RATING).eqNullSafe(True),
        }
    )


def _verify_reviews(load: Load, arrivals: DataFrame, period: timedelta) -> None:
    new_reviews = SEEN_REVIEWS.conform(
        drop_null_rows(arrivals, ["review_ts"])
    ).distinct()
    new_purchases = SEEN_PURCHASES.conform(
        drop_null_rows(arrivals, ["purchase_ts"])
    ).distinct()
    seen_reviews = load.read(SEEN_REVIEWS)
    seen_purchases = load.read(SEEN_PURCHASES)

    def upsert_verified_reviews() -> None:
        affected_reviews = _filter_matching_since(
            seen_reviews, new_purchases, "review_ts", earliest(arrivals, "purchase_ts")
        )
        reviews = materialize(affected_reviews.unionByName(new_reviews).distinct())
        min_review_ts = earliest(reviews, "review_ts")
        purchases = _filter_matching_since(
            seen_purchases.unionByName(new_purchases),
            reviews,
            "purchase_ts",
            min_review_ts - period,
        )
        matched_df = as_of_join(
            reviews,
            purchases.distinct(),
            _BUYER_PRODUCT_KEYS,
            "review_ts",
            "purchase_ts",
            "event_id",
        )
        verified_df = matched_df.filter(
            F.col("review_ts") <= F.col("purchase_ts") + period
        )
        existing_df = prefilter_by_keys(
            load.read(VERIFIED_REVIEWS).filter(F.col("review_ts") >= min_review_ts),
            reviews,
            ["event_id"],
        )
        joined_df = verified_df.join(
            existing_df.select("event_id", F.col("purchase_ts").alias("stored")),
            "event_id",
            "left",
        )
        changed_df = joined_df.filter(~F.col("purchase_ts").eqNullSafe(F.col("stored")))
        load.upsert(VERIFIED_REVIEWS, changed_df, is_new=F.col("stored").isNull())

    run_concurrently(
        load.spark,
        upsert_verified_reviews,
        lambda: load.append(SEEN_REVIEWS, new_reviews),
        lambda: load.append(SEEN_PURCHASES, new_purchases),
    )


def _filter_matching_since(
    df: DataFrame, other_df: DataFrame, timestamp_col: str, since: Column
) -> DataFrame:
    """Return the rows at or after ``since`` whose buyer-product key also appears in ``other_df``."""
    keys_df = other_df.select(*_BUYER_PRODUCT_KEYS).distinct()
    recent_df = prefilter_by_keys(
        df.filter(F.col(timestamp_col) >= since), keys_df, _BUYER_PRODUCT_KEYS
    )
    return lookup_join(
        recent_df, keys_df, _BUYER_PRODUCT_KEYS, "semi", spread_by=timestamp_col
    )

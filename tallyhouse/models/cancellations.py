"""Predict order cancellation risk, which matters because the reports count every order as revenue."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.models.training import estimate_probability
from tallyhouse.operators.joins import lookup_join
from tallyhouse.runtime.scratch import materialize
from tallyhouse.shop.reports import order_status

# Smoothing pseudo-counts: orders added at the overall cancellation rate, so that a short history has little weight.
PRIOR_ORDERS = {"customer_id": 10, "city": 200}


def predict_cancellation(
    orders: DataFrame, order_items: DataFrame, customers: DataFrame, cutoff: date
) -> DataFrame:
    """Predict a cancellation ``probability`` for orders on or after ``cutoff``, training on earlier closed orders.

    ``cancelled`` is the actual outcome, or null while an order is open. The status of a scored order is never used
    for training or for the historical customer and city features.
    """
    order_features = materialize(
        _build_order_features(orders, order_items, customers, cutoff)
    )
    n_labeled, n_cancelled = order_features.agg(
        F.count("known_outcome"), F.count_if("known_outcome")
    ).first()
    encoded = order_features
    for key, prior_orders in PRIOR_ORDERS.items():
        log_odds = _compute_historical_log_odds(
            order_features, key, prior_orders, (n_cancelled + 1) / (n_labeled + 2)
        )
        encoded = lookup_join(
            encoded,
            log_odds,
            [key, "order_date"],
            spread_by="order_id",
            census=order_features,
        )
    encoded = materialize(encoded)
    feature_columns = [
        "log_total",
        "log_lines",
        "log_units",
        "weekend",
        *(f"{key}_risk" for key in PRIOR_ORDERS),
    ]
    train_df = encoded.filter(F.col("known_outcome").isNotNull())
    test_df = encoded.filter(F.col("order_date") >= cutoff)
    predictions = estimate_probability(
        train_df, test_df, feature_columns, "known_outcome"
    )
    return predictions.select("order_id", "cancelled", "probability")


def _build_order_features(
    orders: DataFrame, order_items: DataFrame, customers: DataFrame, cutoff: date
) -> DataFrame:
    order_sizes = order_items.groupBy("order_id").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("units")
    )
    joined = lookup_join(
        orders,
        customers.select("customer_id", "city"),
        ["customer_id"],
        "left",
        spread_by="order_id",
    )
    is_cancelled = F.when(
        order_status().isin("cancelled", "completed"), order_status() == "cancelled"
    )
    log_features = {
        "log_total": "total_amount",
        "log_lines": "lines",
        "log_units": "units",
    }
    return joined.join(order_sizes, "order_id", "left").select(
        "order_id",
        "customer_id",
        "order_date",
        F.coalesce(F.lower("city"), F.lit("")).alias("city"),
        is_cancelled.alias("cancelled"),
        F.when(F.col("order_date") < cutoff, is_cancelled).alias("known_outcome"),
        (F.weekday("order_date") >= 5).alias("weekend"),
        *(
            F.log1p(F.greatest(column, F.lit(0))).alias(name)
            for name, column in log_features.items()
        ),
    )


def _compute_historical_log_odds(
    orders: DataFrame, key: str, prior_orders: int, overall_rate: float
) -> DataFrame:
    """Compute smoothed cancellation log odds per key and day, using only labeled orders from earlier days."""
    # Aggregate by day first to bound the window partitions of skewed keys, such as a walk-in account or a large city.
    daily_counts = orders.groupBy(key, "order_date").agg(
        F.count_if("known_outcome").alias("cancelled"),
        F.count_if(~F.col("known_outcome")).alias("completed"),
    )
    history_window = (
        Window.partitionBy(key)
        .orderBy("order_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cancelled = (
        zero_if_null(F.sum("cancelled").over(history_window))
        + prior_orders * overall_rate
    )
    completed = zero_if_null(F.sum("completed").over(history_window)) + prior_orders * (
        1 - overall_rate
    )
    return daily_counts.select(
        key, "order_date", F.log(cancelled / completed).alias(f"{key}_risk")
    )

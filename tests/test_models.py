"""Test models against held-out labels and simple baselines, and on small or edge-case datasets."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.models import (
    cancellations,
    customers,
    demand,
    gaps,
    queries,
    recommendations,
    reviews,
    topics,
)
from tallyhouse.schemas import (
    PRODUCT_CATALOG,
    PRODUCTS_RAW,
    REVIEW_EVENTS,
    SHOP_CUSTOMERS,
    SHOP_ORDER_ITEMS,
    SHOP_ORDERS,
)
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.warehouse.star import read_facts, read_products
from tallyhouse.warehouse.views import with_category
from tests.helpers import create_df, collect_sorted_tuples


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def compute_roc_auc(labels, scores):
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def assert_same_estimates(left_df, right_df, *columns):
    left_rows = collect_sorted_tuples(left_df, *columns)
    right_rows = collect_sorted_tuples(right_df, *columns)
    assert left_rows and [row[:-1] for row in left_rows] == [
        row[:-1] for row in right_rows
    ]
    assert [row[-1] for row in left_rows] == pytest.approx(
        [row[-1] for row in right_rows], rel=1e-6
    )


def test_segments_are_compact_and_stable(spark, medium_dir):
    segmented = to_pandas(queries.cluster_customers(spark, medium_dir))
    features = np.log1p(
        segmented[["recency_days", "frequency", "monetary"]].clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(segmented.segment).mean()
    distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == segmented.segment).mean() >= 0.98
    assert distances.min(axis=1).sum() <= 0.4 * (features.values**2).sum()


@pytest.mark.parametrize("amounts", [[5], [5, 5, 5], [5, 5, -9, 70]])
def test_identical_customers_share_segment_on_small_inputs(spark, amounts):
    sales = [
        (str(customer), date(2024, 1, 1), amount)
        for customer, amount in enumerate(amounts)
    ]
    segmented = customers.cluster_customers(
        create_df(spark, "customer_id string, date_id date, amount int", sales)
    )
    assignments = set(collect_sorted_tuples(segmented, "monetary", "segment"))
    assert (
        len(assignments)
        == len({segment for _, segment in assignments})
        == len(set(amounts))
    )


def test_churn_predictions_meet_auc_and_calibration_thresholds(spark, medium_dir):
    scored = to_pandas(queries.predict_churn(spark, medium_dir))
    assert compute_roc_auc(scored.churned, scored.probability) >= 0.72
    assert scored.probability.mean() == pytest.approx(scored.churned.mean(), abs=0.05)


def test_cancellation_predictions_meet_auc_and_calibration_thresholds(
    spark, medium_dir
):
    scored = to_pandas(
        queries.predict_cancellation(spark, medium_dir).where("cancelled IS NOT NULL")
    )
    assert compute_roc_auc(scored.cancelled, scored.probability) >= 0.68
    assert scored.probability.mean() == pytest.approx(scored.cancelled.mean(), abs=0.03)


def test_future_facts_do_not_leak_into_churn_or_forecast(spark, odd_dir):
    facts = read_facts(spark, odd_dir)
    products = read_products(spark, odd_dir)
    cutoff = date(2024, 7, 1)
    history = facts.where(F.col("date_id") < cutoff)
    churn_scores = (customers.predict_churn(df, cutoff) for df in (facts, history))
    assert_same_estimates(*churn_scores, "customer_id", "probability")
    forecasts = (
        demand.forecast_demand(df, products, cutoff) for df in (facts, history)
    )
    assert_same_estimates(*forecasts, "category", "date_id", "forecast_quantity")


def test_scored_order_status_does_not_leak_into_predictions(spark, odd_dir):
    orders, *other_tables = read_tables(
        spark, odd_dir, SHOP_ORDERS, SHOP_ORDER_ITEMS, SHOP_CUSTOMERS
    )
    is_recent = F.col("order_date") >= queries.MID_YEAR
    relabelled = orders.withColumn(
        "status", F.when(is_recent, "Cancelled").otherwise(F.col("status"))
    )
    scored = [
        cancellations.predict_cancellation(df, *other_tables, queries.MID_YEAR)
        for df in (orders, relabelled)
    ]
    assert_same_estimates(*scored, "order_id", "probability")
    assert scored[0].count() == orders.where(is_recent).count()


def test_forecast_captures_yearly_and_weekly_seasonality(spark):
    def daily_units(day):
        return (20 if day.weekday() >= 5 else 10) * (
            3 if day.month == 10 and day.day > 14 else 1
        )

    days = [timestamp.date() for timestamp in pd.date_range("2023-01-01", "2024-11-30")]
    facts = create_df(
        spark, "date_id date, units int", [(day, 10 * daily_units(day)) for day in days]
    ).select(
        "date_id",
        F.explode(F.sequence(F.lit(1), "units")).alias("sale_id"),
        F.lit(1).alias("quantity"),
    )
    products = create_df(spark, "product_id string, category string", [])
    forecast = to_pandas(
        demand.forecast_demand(
            facts.withColumn("product_id", F.lit("P")), products, date(2024, 10, 1)
        )
    )
    baseline = np.mean(
        [
            10 * daily_units(day)
            for day in days
            if date(2024, 9, 3) <= day < date(2024, 10, 1)
        ]
    )
    error = (forecast.forecast_quantity - forecast.actual_quantity).abs().sum()
    assert (
        len(forecast) == 56
        and error <= 0.3 * (baseline - forecast.actual_quantity).abs().sum()
    )


def test_forecast_is_no_worse_than_mean_baseline_on_sparse_data(spark, medium_dir):
    recent_facts = read_facts(spark, medium_dir).where(
        "date_id BETWEEN '2024-09-03' AND '2024-09-30'"
    )
    category_totals = (
        with_category(recent_facts, read_products(spark, medium_dir))
        .groupBy("category")
        .sum("quantity")
    )
    baseline = {
        category: float(quantity) / 28
        for category, quantity in category_totals.collect()
    }
    rows = queries.forecast_category_demand(spark, medium_dir).collect()
    error = sum(abs(row.forecast_quantity - row.actual_quantity) for row in rows)
    assert error <= sum(
        abs(baseline.get(row.category, 0) - row.actual_quantity) for row in rows
    )


def test_recommendations_are_diverse_and_meet_popularity_baseline_hit_rate(
    spark, medium_dir
):
    facts = to_pandas(read_facts(spark, medium_dir))
    history = facts[facts.date_id < queries.FESTIVE_SEASON]
    past_items, all_items = (
        pdf.groupby("customer_id").product_id.agg(set) for pdf in (history, facts)
    )
    popular = (
        history.groupby("product_id")
        .customer_id.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    recommended = (
        to_pandas(queries.recommend_products(spark, medium_dir))
        .groupby("customer_id")
        .product_id.agg(set)
    )

    assert all(
        len(recommended[customer] - items) == 10
        for customer, items in past_items.items()
    )
    hits = sum(
        bool(recommended[customer] & all_items[customer])
        for customer in past_items.index
    )
    baseline = sum(
        bool(set(popular.drop(items)[:10]) & all_items[customer])
        for customer, items in past_items.items()
    )
    assert hits >= baseline and len(set.union(*recommended)) >= 150


@pytest.mark.usefixtures("as_if_large")
def test_recommends_remaining_products_when_most_are_purchased(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "RANKS_PER_TASK", 7)
    purchases = {"all": range(40), "most": range(38), "one": [0]}
    sales = [
        (name, f"P{product:02d}", date(2024, 1, 1))
        for name, products in purchases.items()
        for product in products
    ]
    history = create_df(
        spark, "customer_id string, product_id string, date_id date", sales
    )
    rows = collect_sorted_tuples(recommendations.recommend_products(history))
    assert [row[:2] for row in rows] == [
        ("most", 1),
        ("most", 2),
        *(("one", rank) for rank in range(1, 11)),
    ]
    assert [row[2] for row in rows[:5]] == ["P38", "P39", "P01", "P02", "P03"]
    assert [row[3] for row in rows[2:]] == sorted(
        (row[3] for row in rows[2:]), reverse=True
    )


def test_co_purchased_products_get_equal_scores(spark):
    purchases = (
        {f"A{n}": range(6) for n in range(50)}
        | {f"B{n}": range(10, 20) for n in range(80)}
        | {"new": [0]}
    )
    sales = [
        (name, f"P{product}")
        for name, products in purchases.items()
        for product in products
    ]
    recommended = recommendations.recommend_products(
        create_df(spark, "customer_id string, product_id string", sales)
    )
    top_products = collect_sorted_tuples(
        recommended.where("customer_id = 'new' AND place <= 5"), "product_id", "score"
    )
    assert top_products == [
        (f"P{product}", pytest.approx(top_products[0][1])) for product in range(1, 6)
    ]


def test_price_predictions_beat_category_median_baseline(spark, medium_dir):
    catalog = read_table(spark, medium_dir, PRODUCT_CATALOG).select(
        "doc_no", "category"
    )
    priced = to_pandas(
        queries.predict_missing_prices(spark, medium_dir)
        .join(catalog, "doc_no")
        .where("price > 0")
    )
    medians = priced.groupby("category", dropna=False).price.transform("median")
    error = np.log(priced.predicted_price / priced.price).abs().mean()
    assert error <= 0.5 * np.log(medians / priced.price).abs().mean()


def test_product_price_does_not_leak_into_its_own_prediction(spark, odd_dir):
    catalog = read_table(spark, odd_dir, PRODUCT_CATALOG)
    is_target = F.col("product_id") == "P00000001"
    repriced = catalog.withColumn(
        "price", F.when(is_target, 123456).otherwise(F.col("price"))
    )
    predictions = (
        gaps.predict_prices(df).join(catalog.where(is_target), "doc_no", "semi")
        for df in (catalog, repriced)
    )
    assert_same_estimates(*predictions, "doc_no", "predicted_price")


def test_predicts_other_prices_from_single_priced_product(spark):
    documents = [
        (doc_no, f"P{doc_no}", None, None, 50 if doc_no == 0 else 0, None, None, None)
        for doc_no in range(30)
    ]
    predictions = collect_sorted_tuples(
        gaps.predict_prices(create_df(spark, PRODUCT_CATALOG, documents)),
        "doc_no",
        "predicted_price",
    )
    assert [prediction for _, prediction in predictions] == [
        None,
        *[pytest.approx(50)] * 29,
    ]


def test_category_predictions_meet_accuracy_threshold(spark, medium_dir):
    predictions = to_pandas(queries.predict_missing_categories(spark, medium_dir))
    labelled = predictions[predictions.category != "Unknown"]
    assert (labelled.category == labelled.predicted_category).mean() >= 0.85
    assert set(predictions.predicted_category) <= set(labelled.category)


def test_category_labels_do_not_leak_into_predictions_for_same_name(spark, odd_dir):
    raw = read_table(spark, odd_dir, PRODUCTS_RAW)
    is_target = F.lower(F.trim("product_name")) == "steel kettle deluxe 1"
    relabelled = raw.withColumn(
        "category", F.when(is_target, "Secret").otherwise(F.col("category"))
    )
    predictions = (
        gaps.predict_categories(df).join(raw.where(is_target), "row_no", "semi")
        for df in (raw, relabelled)
    )
    before, after = (
        set(collect_sorted_tuples(df, "predicted_category")) for df in predictions
    )
    assert before == after and len(before) == 1


def test_rating_predictions_beat_mean_baseline(spark, medium_dir):
    rated = to_pandas(
        queries.predict_review_rating(spark, medium_dir).where("rating BETWEEN 1 AND 5")
    )
    assert rated.event_id.is_unique and rated.predicted_rating.between(1, 5).all()
    error = (rated.rating - rated.predicted_rating).abs().mean()
    assert error <= 0.6 * (rated.rating - rated.rating.mean()).abs().mean()


def create_catalog_with_reviews(spark, reviews_by_category):
    """Create a catalog with one product per category from synthetic (rating, text) reviews."""
    documents = [
        (
            doc_no,
            category,
            None,
            category,
            None,
            None,
            None,
            [(None, *review, None) for review in category_reviews],
        )
        for doc_no, (category, category_reviews) in enumerate(
            reviews_by_category.items()
        )
    ]
    return create_df(spark, PRODUCT_CATALOG, documents)


def test_rating_predictions_handle_negation_and_are_null_without_training_data(spark):
    catalog = create_catalog_with_reviews(
        spark, {"Toys": [(1, "bad"), (4, "not bad"), (5, "good"), (2, "not good")] * 20}
    )
    texts = ["NOT bad!", "not good", "🙂 unheard", "\xa0", None]
    event_rows = [
        (event_id, None, None, None, text, None) for event_id, text in enumerate(texts)
    ]
    events = create_df(spark, REVIEW_EVENTS, event_rows * 2)
    predictions = [
        row[2]
        for row in collect_sorted_tuples(reviews.predict_ratings(catalog, events))
    ]
    assert predictions == [
        pytest.approx(4, abs=0.3),
        pytest.approx(2, abs=0.3),
        pytest.approx(3, abs=0.3),
    ]
    assert (
        collect_sorted_tuples(
            reviews.predict_ratings(catalog.limit(0), events), "predicted_rating"
        )
        == [(None,)] * 3
    )


def test_extracts_known_topics_with_sentiment(spark):
    reviews_by_category = {
        "Toys": [(1, "Honestly, the battery life was poor.")] * 5
        + [(5, "Delivery is quick, and it is fun")] * 4,
        "fashion": [
            (5, "THE BATTERY LIFE SEEMS GREAT 🎉"),
            (10, "Odd battery life"),
            (3, None),
            (2, "The zip is bad"),
        ],
    }
    events = create_df(
        spark, REVIEW_EVENTS, [(1, "elsewhere", None, 2, "Delivery was slow", None)] * 2
    )
    topics_df = topics.review_topics(
        create_catalog_with_reviews(spark, reviews_by_category), events
    )
    columns = "category topic mentions praised criticized typical_praise typical_complaints".split()
    assert collect_sorted_tuples(topics_df, *columns) == [
        ("Fashion", "battery life", 2, 1, 0, "great", None),
        ("Toys", "battery life", 5, 0, 5, None, "poor"),
        ("Toys", "delivery", 4, 4, 0, "quick", None),
        ("Unknown", "delivery", 1, 0, 1, None, "slow"),
    ]


def test_retains_small_category_topics_and_quotes_full_clause(spark):
    complaint = (1, "The binding was far too weak for daily use but the story is fine")
    catalog = create_catalog_with_reviews(
        spark,
        {
            "Books": [complaint] * 10,
            "Electronics": [(5, "The screen is sharp")] * 20_000,
        },
    )
    assert collect_sorted_tuples(
        topics.review_topics(catalog, create_df(spark, REVIEW_EVENTS, [])),
        "topic",
        "typical_complaints",
    ) == [
        ("binding", "far too weak for daily use"),
        ("screen", None),
        ("story", "fine"),
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.cluster_customers,
        queries.predict_churn,
        queries.predict_cancellation,
        queries.recommend_products,
        queries.forecast_category_demand,
        queries.predict_missing_prices,
        queries.predict_missing_categories,
        queries.predict_review_rating,
        queries.review_topics,
    ],
)
def test_empty_tables_return_no_predictions(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []

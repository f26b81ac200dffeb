"""Customer segmentation and churn prediction."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.customers import compute_rfm_metrics
from tallyhouse.functions.numbers import total
from tallyhouse.models.training import SEED, estimate_probability
from tallyhouse.runtime.parallel import run_concurrently
from tallyhouse.runtime.scratch import materialize

CHURN_MONTHS = 6
# Lookback windows are capped at one year, so that a longer history does not shift the estimates.
ACTIVITY_DAYS = (30, 90, 180, 365)


def cluster_customers(facts: DataFrame, n_segments: int = 5) -> DataFrame:
    """Assign each customer a ``segment`` by k-means on standardized logarithms of recency, frequency and spend."""
    customers = compute_rfm_metrics(facts)
    features = {
        f"log_{name}": F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in ("recency_days", "frequency", "monetary")
    }
    stats = customers.agg(
        *(
            F.struct(F.avg(feature), F.stddev_pop(feature))
            for feature in features.values()
        )
    ).first()
    if not any(stddev for _, stddev in stats):
        return customers.withColumn("segment", F.lit(0))
    scaled = {
        name: (feature - mean) / stddev if stddev else F.lit(0.0)
        for (name, feature), (mean, stddev) in zip(features.items(), stats)
    }
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(customers.withColumns(scaled))
    model = KMeans(
        k=n_segments, seed=SEED, maxIter=100, tol=5e-3, predictionCol="segment"
    ).fit(assembled)
    return model.transform(assembled).select(*customers.columns, "segment")


def predict_churn(facts: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability that each customer seen before ``cutoff`` makes no purchase in the next six months.

    The model is trained on a snapshot from six months earlier, whose labels are fully observed by the
    cutoff. ``churned`` is the actual outcome, included for evaluation and never used for the prediction.
    """
    daily_sales = materialize(
        facts.groupBy("customer_id", "date_id").agg(
            F.count("*").alias("sales"), F.sum("amount").alias("amount")
        )
    )
    train_df, test_df = run_concurrently(
        facts.sparkSession,
        lambda: materialize(
            _build_churn_features(
                daily_sales, F.add_months(F.lit(cutoff), -CHURN_MONTHS)
            )
        ),
        lambda: materialize(_build_churn_features(daily_sales, F.lit(cutoff))),
    )
    feature_columns = [name for name in test_df.columns if name.startswith("log_")]
    predictions = estimate_probability(train_df, test_df, feature_columns, "churned")
    return predictions.select("customer_id", "past_sales", "churned", "probability")


def _build_churn_features(daily_sales: DataFrame, cutoff: Column) -> DataFrame:
    age_days = F.datediff(cutoff, "date_id")
    before_cutoff = age_days > 0
    in_lookback = age_days.between(1, max(ACTIVITY_DAYS))
    features = {
        "recency": F.least(
            F.min(F.when(before_cutoff, age_days)), F.lit(max(ACTIVITY_DAYS))
        ),
        "tenure": F.least(F.max(age_days), F.lit(max(ACTIVITY_DAYS))),
        "sales": total(F.when(in_lookback, F.col("sales"))),
        "spend": F.greatest(total(F.when(in_lookback, F.col("amount"))), F.lit(0)),
        **{
            f"visits_{days}": F.count_if(age_days.between(1, days))
            for days in ACTIVITY_DAYS
        },
    }
    customers = daily_sales.groupBy("customer_id").agg(
        total(F.when(before_cutoff, F.col("sales"))).alias("past_sales"),
        (
            F.count_if(
                ~before_cutoff & (F.col("date_id") < F.add_months(cutoff, CHURN_MONTHS))
            )
            == 0
        ).alias("churned"),
        *(F.log1p(feature).alias(f"log_{name}") for name, feature in features.items()),
    )
    return customers.filter(F.col("past_sales") > 0)

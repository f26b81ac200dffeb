"""Rating prediction from review text, for reviews whose rating is missing or unreliable."""

from pyspark.ml.feature import NGram
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.catalog.collection import flat_reviews
from tallyhouse.catalog.reports import HIGHEST_RATING, LOWEST_RATING
from tallyhouse.functions.text import trim_to_null, words
from tallyhouse.models.training import encode_terms, fit_ridge
from tallyhouse.runtime.scratch import materialize


def predict_ratings(catalog: DataFrame, events: DataFrame) -> DataFrame:
    """Train on the catalog's reviews and return a ``predicted_rating`` for each review event with a comment.

    The model is a ridge regression on unigrams and bigrams, so it can distinguish "not bad" from "bad".
    """
    has_comment = trim_to_null("comment_text").isNotNull()
    rated_reviews = flat_reviews(catalog).filter(
        has_comment & F.col("rating").between(LOWEST_RATING, HIGHEST_RATING)
    )
    examples = materialize(
        _encode(rated_reviews).select(
            F.col("rating").cast("double").alias("label"), "features"
        )
    )
    unique_events = (
        events.filter(has_comment)
        .select("event_id", "rating", "comment_text")
        .dropDuplicates(["event_id"])
    )
    scored = fit_ridge(examples)(_encode(unique_events))
    return scored.select(
        "event_id", "rating", F.col("prediction").alias("predicted_rating")
    )


def _encode(reviews: DataFrame) -> DataFrame:
    tokenized = reviews.withColumn("words", words("comment_text"))
    with_bigrams = NGram(n=2, inputCol="words", outputCol="word_pairs").transform(
        tokenized
    )
    return encode_terms(with_bigrams, F.concat("words", "word_pairs"))

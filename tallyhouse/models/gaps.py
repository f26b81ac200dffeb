"""Model-based imputation of missing product data, improving on a median or ``Unknown`` default."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.catalog.collection import documents
from tallyhouse.cleaning.products import standardize_products
from tallyhouse.functions.numbers import zero_if_null, safe_divide
from tallyhouse.functions.text import UNKNOWN_CATEGORY, normalize_text, words
from tallyhouse.models.training import (
    NUM_FOLDS,
    cross_fit,
    encode_terms,
    fit_ridge,
    assign_fold,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.runtime.scratch import materialize

# Smoothing pseudo-count per word, distributed across categories in proportion to their size.
PRIOR_NAMES = 3


def predict_prices(catalog: DataFrame) -> DataFrame:
    """Predict each document's price from name, category and specs, without training on the same product's prices.

    Fits a ridge regression of log price on name tokens, category-token interactions and spec values.
    Predictions are clamped to the range of the training prices.
    """
    category = F.coalesce(normalize_text("category"), F.lit(""))
    name_words = _extract_descriptive_words("name")
    specs = F.transform(
        F.map_entries("specs"),
        lambda spec: F.lower(F.concat_ws("=", spec.key, spec.value)),
    )
    terms = F.concat(
        F.array(F.concat(category, F.lit("/"))),
        name_words,
        F.transform(name_words, lambda word: F.concat_ws("/", category, word)),
        F.coalesce(specs, F.array()),
    )
    product_key = F.coalesce(
        F.concat(F.lit("id "), "product_id"), F.col("doc_no").cast("string")
    )
    docs = documents(catalog).withColumns(
        {"product": product_key, "label": F.log(F.col("price").cast("double"))}
    )
    encoded = encode_terms(docs, terms).select(
        "doc_no", "price", "product", "label", "features"
    )
    scored = cross_fit(encoded, "product", fit_ridge)

    # Fall back to the mean of the other products when there are so few that one fold holds all the prices.
    aggs = (zero_if_null(F.sum("label")).alias("sum"), F.count("label").alias("count"))
    with_stats = lookup_join(
        scored,
        docs.groupBy("product").agg(*aggs),
        ["product"],
        spread_by="doc_no",
        census=docs,
    )
    leave_one_out_mean = safe_divide(
        F.col("all.sum") - F.col("sum"), F.col("all.count") - F.col("count")
    )
    return with_stats.withColumn("all", docs.agg(F.struct(*aggs)).scalar()).select(
        "doc_no",
        "price",
        F.exp(F.coalesce("prediction", leave_one_out_mean)).alias("predicted_price"),
    )


def predict_categories(raw_products: DataFrame) -> DataFrame:
    """Predict a category for every feed row with a product name, using out-of-fold naive Bayes.

    The model is a table of word counts joined to the names, so it scales to any number of words and
    categories. A name with no known words falls back to the most common category.
    """
    named_products = standardize_products(raw_products).filter(
        F.col("product_name") != ""
    )
    products = materialize(
        named_products.select(
            "row_no", "category", F.lower("product_name").alias("name")
        )
    )
    names = products.select(
        "name", assign_fold("name").alias("fold"), F.col("category").alias("label")
    )
    examples = names.filter(F.col("label") != UNKNOWN_CATEGORY).distinct()
    word = F.explode(F.array_distinct(_extract_descriptive_words("name")))

    prior = F.col("count") / names.agg(F.count_distinct("name")).scalar()
    priors = materialize(
        _count_out_of_fold(examples, "label").select(
            "fold", "label", prior.alias("share")
        )
    )
    word_counts = lookup_join(
        _count_out_of_fold(examples.withColumn("word", word), "word", "label"),
        priors,
        ["fold", "label"],
        spread_by="word",
    )
    score = F.log(F.max("share")) + F.sum(
        F.log1p(F.col("count") / (PRIOR_NAMES * F.col("share")))
    )
    name_words = names.drop("label").distinct().withColumn("word", word)
    predictions = (
        lookup_join(
            name_words, materialize(word_counts), ["fold", "word"], spread_by="name"
        )
        .groupBy("name", "label")
        .agg(F.round(score, 9).alias("score"))
        .groupBy("name")
        .agg(F.max_by("label", F.struct("score", "label")).alias("best"))
    )
    # One row per fold, so it is small enough to broadcast.
    majority_class = priors.groupBy("fold").agg(
        F.max_by("label", F.struct("share", "label")).alias("commonest")
    )
    return (
        lookup_join(
            products, materialize(predictions), ["name"], "left", spread_by="row_no"
        )
        .join(F.broadcast(majority_class), assign_fold("name") == F.col("fold"), "left")
        .select(
            "row_no",
            "category",
            F.coalesce("best", "commonest").alias("predicted_category"),
        )
    )


def _extract_descriptive_words(column: str) -> Column:
    """Tokenize a product name, dropping model numbers because they don't generalize to other products."""
    return F.filter(words(column), lambda word: ~word.rlike(r"\p{L}\d{3}"))


def _count_out_of_fold(examples: DataFrame, *keys: str) -> DataFrame:
    other_folds = F.explode(
        F.array_remove(F.lit(list(range(NUM_FOLDS))), F.col("fold"))
    )
    fold_counts = examples.groupBy("fold", *keys).count()
    return (
        fold_counts.withColumn("fold", other_folds)
        .groupBy("fold", *keys)
        .agg(F.sum("count").alias("count"))
    )

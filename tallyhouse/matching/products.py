"""Near-duplicate detection for product names."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalize_text, missing_as_null
from tallyhouse.operators.similarity import find_similar_sets

NGRAM_LENGTH = 3


def find_near_duplicate_names(
    raw_products: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find similar name pairs by the Jaccard similarity of their character trigrams, normalizing case and spacing."""
    names = raw_products.select(
        normalize_text(missing_as_null("product_name")).alias("name")
    ).distinct()
    ngrams = F.regexp_extract_all("name", F.lit(f"(?s)(?=(.{{{NGRAM_LENGTH}}}))."), 1)
    ngram_sets = names.filter(F.length("name") >= NGRAM_LENGTH).withColumn(
        "grams", F.array_distinct(ngrams)
    )
    return find_similar_sets(ngram_sets, "name", "grams", threshold)

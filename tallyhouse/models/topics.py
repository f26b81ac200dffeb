"""Topic extraction from English reviews using aspect-based opinion mining (Hu and Liu, 2004).

Topics are not predefined. A topic is a word that is frequently the subject of an opinion, as in
"the packing was poor". Every review containing the word counts as a mention and contributes its rating.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.catalog.collection import documents, first_documents, flat_reviews
from tallyhouse.catalog.reports import HIGHEST_RATING, LOWEST_RATING
from tallyhouse.functions.numbers import safe_divide
from tallyhouse.functions.text import (
    UNKNOWN_CATEGORY,
    normalize_text,
    trim_to_null,
    standard_category,
    words,
)
from tallyhouse.operators.dedupe import top_per_group
from tallyhouse.operators.joins import lookup_join
from tallyhouse.runtime.scratch import materialize

PRAISE_FROM, COMPLAINT_UP_TO = 4, 2
# Minimum support for a topic: its opinion count across all categories, and its share of the category's opinions.
MIN_JUDGEMENTS, MIN_JUDGEMENT_SHARE = 3, 0.002

_LINKING_VERBS = (
    "is|are|was|were|seems?|seemed|feels?|felt|looks?|looked|turned out|came|arrived"
)
_WORD = r"[\p{L}'’-]++"
_CLAUSE_END = rf" (?:and|but|though|so|because|{_LINKING_VERBS})(?![\p{{L}}'’-])| ?(?:[^\p{{L}}\p{{N}}'’ -]|\z)"
# Matches a subject (one word, or up to three after a determiner), a linking verb and the rest of the clause.
_OPINION_PATTERN = (
    rf"(?<![\p{{L}}'’-])(?:(?:the|this|its|my|their) ((?:{_WORD} ){{0,2}}{_WORD})|({_WORD}(?: it {_WORD})?))"
    rf" (?:{_LINKING_VERBS})(?= (\p{{L}}[\p{{L}}\p{{N}}'’ -]*?)(?:{_CLAUSE_END}))"
)
_SENTENCE_START = r"(?<=\p{Ll}) (?=\p{Lu}\p{Ll})|\R"


def review_topics(
    catalog: DataFrame, events: DataFrame, max_quotes: int = 3
) -> DataFrame:
    """Summarize embedded catalog reviews and review events into one row per category and ``topic``.

    ``mentions`` counts the reviews that mention the topic; ``praised`` and ``criticized`` count those with high
    and low ratings. ``rating_gap`` is the topic's mean rating minus the category's, so a negative value indicates
    a weakness. ``typical_praise`` and ``typical_complaints`` quote the most frequent opinions.
    """
    reviews = materialize(_select_commented_reviews(catalog, events))
    opinions = materialize(_count_opinions(reviews))
    topics = materialize(_select_frequent_topics(opinions))
    topic_opinions = lookup_join(
        opinions, topics, ["category", "head"], spread_by="opinion"
    )

    rating = F.col("rating")
    mentions = (
        reviews.select(
            "category",
            rating,
            F.explode(F.array_distinct(words("comment_text"))).alias("head"),
        )
        .groupBy("category", "head")
        .agg(
            F.count("*").alias("mentions"),
            F.count_if(rating >= PRAISE_FROM).alias("praised"),
            F.count_if(rating <= COMPLAINT_UP_TO).alias("criticized"),
            F.avg(rating).alias("avg_rating"),
        )
    )
    baselines = reviews.groupBy("category").agg(
        F.count("*").alias("reviews"), F.avg(rating).alias("category_rating")
    )
    return (
        mentions.join(topics, ["category", "head"])
        .join(baselines, "category")
        .join(
            _select_representative_quotes(topic_opinions, max_quotes),
            ["category", "topic"],
            "left",
        )
        .select(
            "category",
            "topic",
            "mentions",
            safe_divide("mentions", "reviews").alias("review_share"),
            "praised",
            "criticized",
            "avg_rating",
            (F.col("avg_rating") - F.col("category_rating")).alias("rating_gap"),
            "typical_praise",
            "typical_complaints",
        )
    )


def _select_commented_reviews(catalog: DataFrame, events: DataFrame) -> DataFrame:
    doc_categories = documents(catalog).select(
        "doc_no", standard_category("category").alias("category")
    )
    product_categories = first_documents(catalog).select(
        "product_id", standard_category("category").alias("category")
    )
    catalog_reviews = lookup_join(
        flat_reviews(catalog), doc_categories, ["doc_no"], spread_by="review_no"
    )
    event_reviews = lookup_join(
        events.dropDuplicates(["event_id"]),
        product_categories,
        ["product_id"],
        "left",
        spread_by="event_id",
        census=events,
    )
    valid_rating = F.when(
        F.col("rating").between(LOWEST_RATING, HIGHEST_RATING), F.col("rating")
    )
    category = F.coalesce("category", F.lit(UNKNOWN_CATEGORY))
    return (
        catalog_reviews.unionByName(event_reviews, allowMissingColumns=True)
        .filter(trim_to_null("comment_text").isNotNull())
        .select(
            category.alias("category"), valid_rating.alias("rating"), "comment_text"
        )
    )


def _count_opinions(reviews: DataFrame) -> DataFrame:
    """Count opinions by category, tone, subject and opinion text; ``head`` is the subject's last content word."""

    def extract(group: int) -> Column:
        return F.regexp_extract_all("text", F.lit(_OPINION_PATTERN), group)

    matches = F.arrays_zip(
        extract(1).alias("phrase"),
        extract(2).alias("word"),
        extract(3).alias("opinion"),
    )
    sentiment = F.when(F.col("rating") >= PRAISE_FROM, "praise").when(
        F.col("rating") <= COMPLAINT_UP_TO, "complaints"
    )
    stop_words = F.lit(StopWordsRemover.loadDefaultStopWords("english"))
    return (
        reviews.groupBy("category", sentiment.alias("tone"), "comment_text")
        .count()
        .withColumn(
            "text",
            normalize_text(F.regexp_replace("comment_text", _SENTENCE_START, ". ")),
        )
        .select("category", "tone", "count", F.inline(matches))
        .groupBy(
            "category", "tone", F.concat("phrase", "word").alias("subject"), "opinion"
        )
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "head",
            F.try_element_at(F.array_except(words("subject"), stop_words), F.lit(-1)),
        )
        .filter(F.col("head").isNotNull())
    )


def _select_frequent_topics(opinions: DataFrame) -> DataFrame:
    """Select each category's frequent head words, using each word's most common subject phrase as its ``topic``."""
    subject_counts = opinions.groupBy("head", "subject").agg(
        F.sum("count").alias("count")
    )
    heads = subject_counts.groupBy("head").agg(
        F.min_by("subject", F.struct(-F.col("count"), "subject")).alias("topic"),
        F.sum("count").alias("anywhere"),
    )
    head_counts = opinions.groupBy("category", "head").agg(
        F.sum("count").alias("count")
    )
    thresholds = opinions.groupBy("category").agg(
        (F.sum("count") * MIN_JUDGEMENT_SHARE).alias("needed")
    )
    frequent = lookup_join(
        head_counts, thresholds, ["category"], spread_by="head"
    ).filter("count >= needed")
    return frequent.join(
        heads.filter(F.col("anywhere") >= MIN_JUDGEMENTS), "head"
    ).select("category", "head", "topic")


def _select_representative_quotes(opinions: DataFrame, max_quotes: int) -> DataFrame:
    group_keys = ["category", "topic", "tone"]
    opinion_counts = opinions.groupBy(*group_keys, "opinion").agg(
        F.sum("count").alias("count")
    )
    top_opinions = top_per_group(
        opinion_counts, group_keys, [F.desc("count"), "opinion"], max_quotes
    )

    def concat_quotes(sentiment: str) -> Column:
        ranked = F.sort_array(
            F.collect_list(
                F.when(F.col("tone") == sentiment, F.struct("place", "opinion"))
            )
        )
        return trim_to_null(F.array_join(ranked["opinion"], "; ")).alias(
            f"typical_{sentiment}"
        )

    return top_opinions.groupBy("category", "topic").agg(
        concat_quotes("praise"), concat_quotes("complaints")
    )

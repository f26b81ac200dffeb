"""Document quality filtering against per-language reference profiles, using only DataFrame operations.

Each language has two reference histograms: one of character classes, and one of its most common short words with
an extra bin for all other words. Documents are compared with both using the Jensen-Shannon distance, which ranges
from 0 for identical distributions to 1 for disjoint ones. The first histogram detects markup, all-caps text and
tables; the second detects keyword lists and gibberish.

Short texts are subject to sampling noise, so each check is skipped below a minimum length. Above it, the threshold
is relaxed by a multiple of the expected divergence for a sample with the same word count.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import text_counts
from tallyhouse.llm.documents import (
    prefixed_name,
    expand_struct,
    let,
    prefix_columns,
    materialize_intermediate,
    restore_columns,
    split_words,
)
from tallyhouse.llm.text_counts import CHARACTER_CLASSES
from tallyhouse.operators.dedupe import top_per_group
from tallyhouse.operators.joins import lookup_join

UNDETERMINED = "und"


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. The first two are the base rules, which need no reference profile."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_character_distance: float = 0.15
    max_word_distance: float = 0.2
    chance_allowance: float = 2.0
    min_characters_to_compare: int = 200
    min_words_to_compare: int = 50
    min_reference_words: int = 2000


def fit_reference_profiles(
    docs: DataFrame, n_common_words: int = 24, max_word_length: int = 6
) -> DataFrame:
    """Fit one reference profile per ``lang`` from either a trusted corpus or the corpus being evaluated.

    Each character class uses its median proportion, which is robust to outliers. The common words are the most
    frequent lowercase words of up to ``max_word_length`` letters, with ties broken alphabetically. Documents with a
    null language are grouped under ``und``, which has no common words because it may mix languages.
    """
    texts = docs.select(_language(), _text_or_empty().alias("text"))
    char_counts = texts.select(
        "lang",
        expand_struct(
            F.struct(text_counts.character_counts(F.col("text")).alias("counts"))
        ),
    )
    class_counts = [F.col("counts")[i] for i in range(len(CHARACTER_CLASSES))]
    # Rounding to thousandths limits cardinality, which keeps each task's partial aggregate for the exact median small.
    medians = (
        F.median(F.round(F.try_divide(1000 * count, sum(class_counts))))
        for count in class_counts
    )
    char_profiles = char_counts.groupBy("lang").agg(
        F.array(*medians).alias("character_shares")
    )

    words = texts.select("lang", F.explode(split_words(F.col("text"))).alias("word"))
    short_word = F.when(F.length("word") <= max_word_length, F.col("word"))
    word_counts = materialize_intermediate(
        words.groupBy("lang", short_word.alias("word")).agg(F.count("*").alias("n"))
    )
    eligible = word_counts.filter(
        F.col("word").rlike(r"^[\p{Ll}\p{Lo}\p{M}]+\z")
        & (F.col("lang") != UNDETERMINED)
    )
    ranked = top_per_group(eligible, ["lang"], [F.desc("n"), "word"], n_common_words)
    top_words = ranked.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("place", "word", "n"))).alias("top")
    )
    word_profiles = top_words.select(
        "lang",
        F.col("top.word").alias("common_words"),
        F.col("top.n").alias("common_counts"),
    )
    totals = word_counts.groupBy("lang").agg(F.sum("n").alias("total_words"))
    return materialize_intermediate(
        char_profiles.join(totals, "lang").join(word_profiles, "lang", "left")
    )


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add counts, both distances, ``base_failed``, the rejection ``reason`` and the ``kept`` flag to every row.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``. If omitted,
    ``references`` are fitted on ``docs``, including duplicate rows. Null or empty text has counts of 0 and fails the
    base rules. A distance is null, and its check is skipped, if the document or its language's reference corpus is
    too short. A document exactly at a threshold passes. Texts are never truncated.
    """
    references = fit_reference_profiles(docs) if references is None else references
    valid_references = references.filter(
        F.col("total_words") >= rules.min_reference_words
    )
    prefixed = prefix_columns(docs, _language(), F.xxhash64("doc_id").alias("spread"))
    joined = lookup_join(
        prefixed, valid_references, ["lang"], "left", spread_by="spread"
    )
    text = _text_or_empty(prefixed_name("text"))
    with_stats = joined.select(
        "*",
        expand_struct(
            let(split_words(text), lambda words: _compute_text_stats(text, words))
        ),
    )
    with_distances = with_stats.select(
        "*", expand_struct(_compute_reference_distances(rules))
    )

    def exceeds_threshold(
        distance_col: str, threshold: float, n_bins: Column
    ) -> Column:
        expected_divergence = F.try_divide(
            n_bins - 1, F.col("n_words") * 8 * math.log(2)
        )
        return (
            F.col(distance_col) ** 2
            > threshold**2 + rules.chance_allowance * expected_divergence
        )

    is_too_short = F.col("n_words") < rules.min_words
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeated_percent * F.col(
        "n_words"
    )
    is_char_outlier = exceeds_threshold(
        "character_distance", rules.max_character_distance, F.size("characters")
    )
    is_word_outlier = exceeds_threshold(
        "word_distance", rules.max_word_distance, F.size("common") + 1
    )
    reason = F.when(is_too_short, "too_short").when(is_repetitive, "repetitive")
    reason = reason.when(is_char_outlier, "characters").when(is_word_outlier, "words")
    class_counts = {
        name: F.col("characters")[i] for i, name in enumerate(CHARACTER_CLASSES)
    }
    return restore_columns(
        with_distances,
        n_words=F.col("n_words"),
        word_chars=F.col("length") - class_counts["spaces"] - class_counts["breaks"],
        n_symbols=class_counts["symbols"],
        n_dup_lines=F.col("n_dup_lines"),
        n_repeat_words=F.col("n_repeat_words"),
        base_failed=is_too_short | is_repetitive,
        kept=reason.isNull(),
        reason=reason,
        character_distance=F.col("character_distance"),
        word_distance=F.col("word_distance"),
    )


def filter_by_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged."""
    return restore_columns(
        evaluate_quality(
            prefix_columns(docs, "doc_id", "text", "lang"), references, rules
        ).filter("kept")
    )


def jensen_shannon_distance(counts: Column, other_counts: Column) -> Column:
    """Compute the base-2 Jensen-Shannon distance between two count arrays. Return null if either is all zeros."""

    def normalize(values: Column) -> Column:
        total_expr = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return let(
            total_expr,
            lambda total: F.transform(values, lambda value: F.try_divide(value, total)),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    terms = F.zip_with(
        normalize(counts),
        normalize(other_counts),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    # Floating-point error can make the sum slightly negative.
    return F.sqrt(
        F.abs(F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)) / 2
    )


def _language() -> Column:
    return F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)).alias("lang")


def _text_or_empty(column: str = "text") -> Column:
    return F.coalesce(column, F.lit(""))


def _compute_text_stats(text: Column, words: Column) -> Column:
    return F.struct(
        F.length(text).cast("bigint").alias("length"),
        F.size(words).cast("bigint").alias("n_words"),
        text_counts.count_duplicate_lines(text).alias("n_dup_lines"),
        text_counts.count_repeated_ngram_words(words).alias("n_repeat_words"),
        text_counts.character_counts(text).alias("characters"),
        text_counts.word_counts(words, F.col("common_words"))
        .cast("array<bigint>")
        .alias("common"),
    )


def _compute_reference_distances(rules: QualityRules) -> Column:
    def append_other_bin(counts_col: str, total_col: str) -> Column:
        return F.array_append(
            counts_col,
            F.aggregate(counts_col, F.col(total_col), lambda acc, count: acc - count),
        )

    char_distance = jensen_shannon_distance(
        F.col("characters"), F.col("character_shares")
    )
    word_distance = jensen_shannon_distance(
        append_other_bin("common", "n_words"),
        append_other_bin("common_counts", "total_words"),
    )
    return F.struct(
        F.when(F.col("length") >= rules.min_characters_to_compare, char_distance).alias(
            "character_distance"
        ),
        F.when(F.col("n_words") >= rules.min_words_to_compare, word_distance).alias(
            "word_distance"
        ),
    )

"""Tests for quality counts, Jensen-Shannon distances and low-quality document filtering."""

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries, sql
from tallyhouse.llm.quality import jensen_shannon_distance, evaluate_quality
from tests.comparison import assert_matches_sql, assert_scalable_plan
from tests.helpers import create_df
from tests.llm.corpora import (
    SCHEMA,
    collect_and_check_passthrough,
    corpus,
    make_edge_case_rows,
    generate_text,
    rows_match,
    split,
    words,
)

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
# Synthetic low-quality documents and their expected rejection reasons.
LOW_QUALITY_DOCS = {
    101: (generate_text(101, 200).upper(), "characters"),
    102: (generate_text(102, 200).replace(" ", "$$$ "), "characters"),
    103: (" ".join(words(103, 400)), "words"),
    104: (generate_text(104, 49), "too_short"),
    105: (
        " ".join(split(generate_text(105, 74)) + split(generate_text(105, 74))[:26]),
        "repetitive",
    ),
}
BOUNDARY_DOCS = {
    106: generate_text(106, 50),
    107: " ".join(split(generate_text(107, 75)) + split(generate_text(107, 75))[:25]),
}
FUZZ_ROWS = [
    (
        200 + n,
        "".join(
            Random(n).choices(["a ", "b ", "é\n", "\n", " \r\n", "<#\t", "🙂"], k=n)
        ),
    )
    for n in range(60)
]
ROWS = [
    *((n, generate_text(n, 60 + 10 * n), "en") for n in range(80)),
    *((doc_id, text, "en") for doc_id, (text, _) in LOW_QUALITY_DOCS.items()),
    *(
        (doc_id, text, "en")
        for doc_id, text in [*BOUNDARY_DOCS.items(), *make_edge_case_rows()]
    ),
    *((doc_id, text, "soup") for doc_id, text in FUZZ_ROWS),
    (300, generate_text(300, 3000), None),
    (301, generate_text(301, 100).upper(), "rare"),
]


def compute_expected_counts(doc_id, text):
    tokens = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 50 or 2 * n_repeat_words > len(tokens)
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def judged(spark):
    result_df = evaluate_quality(
        corpus(spark, ROWS, f"{SCHEMA}, lang string").withColumn("KEPT", F.lit("stale"))
    )
    assert_scalable_plan(result_df)
    return collect_and_check_passthrough(result_df)


def test_counts_match_brute_force(judged):
    rows_match(
        [[row[name] for name in COUNT_COLUMNS] for row in judged],
        [compute_expected_counts(*row[:2]) for row in ROWS],
    )


def test_rejects_low_quality_docs_with_expected_reason_and_keeps_prose(judged):
    by_id = {row.doc_id: row for row in judged}
    assert {doc_id: by_id[doc_id].reason for doc_id in LOW_QUALITY_DOCS} == {
        doc_id: reason for doc_id, (_, reason) in LOW_QUALITY_DOCS.items()
    }
    assert all(by_id[doc_id].kept for doc_id in [*range(80), *BOUNDARY_DOCS])
    assert not any(row.kept for row in judged if row.base_failed)


def test_skips_distances_for_short_texts_small_references_and_unknown_languages(judged):
    flags_by_id = {
        row.doc_id: (
            row.character_distance is not None,
            row.word_distance is not None,
            row.kept,
        )
        for row in judged
    }
    assert [flags_by_id[doc_id] for doc_id in (9003, 300, 301)] == [
        (0, 0, 0),
        (1, 0, 1),
        (0, 0, 1),
    ]


def test_jensen_shannon_distance_matches_definition(spark):
    pairs = [([1, 0], [0, 7]), ([1, 3], [2, 6]), ([1, 0], [1, 1]), ([0, 0], [1, 1])]
    distances_df = create_df(spark, "p array<long>, q array<long>", pairs).select(
        jensen_shannon_distance(F.col("p"), F.col("q"))
    )
    assert [row[0] for row in distances_df.collect()] == [
        1,
        0,
        pytest.approx(math.sqrt(1.5 - 0.75 * math.log2(3))),
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(corpus(spark, [], f"{SCHEMA}, lang string")).isEmpty()


def test_query_matches_reference_sql_and_quality_labels(spark, medium_dir):
    result_df = queries.divergence_quality(spark, medium_dir).cache()
    assert_matches_sql(
        result_df.select(COUNT_COLUMNS), sql.BASE_QUALITY_COUNTS, medium_dir
    )
    labelled_df = result_df.filter("n_words >= 50").join(
        queries.read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    result_df.unpersist()
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.15

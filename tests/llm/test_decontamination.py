"""Test that verbatim and reparameterized benchmark items are detected without false positives."""

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import flag_contamination
from tests.llm.corpora import (
    collect_and_check_passthrough,
    corpus,
    make_edge_case_rows,
    generate_text,
    rows_match,
)

BENCHMARK_SCHEMA = "item_id long, text string"
# All questions here are synthetic test data.
QUESTION_TEMPLATE = "{0} walks {2} {4} to school and {1} walks {3} {4} to the park. How much farther does {5} walk than {6} does?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", "Sue", 7, 3, "miles", "Tom", "Sue")
PASSAGE = generate_text("item", 60)
BENCHMARK = [
    *[(1, ORIGINAL_QUESTION)] * 2,
    (2, PASSAGE),
    (3, "What is the boiling point of pure ethanol?"),
    (4, "Why not?"),
    (5, None),
    (6, " ".join(f"{n} kg" for n in range(30))),
    (None, generate_text("nameless", 20)),
]
CASES = {
    "verbatim": (
        f"{generate_text(1, 30)} {ORIGINAL_QUESTION} {generate_text(2, 30)}",
        [1],
        False,
    ),
    "other values": (
        QUESTION_TEMPLATE.format(
            "Ravi Kumar", "Mia", "twenty five", 1.5, "km", "Ravi", "Mia"
        ),
        [1],
        True,
    ),
    "attached units": (
        QUESTION_TEMPLATE.format("Ann", "Bo", "90m", "15m", "", "Ann", "Bo"),
        [1],
        True,
    ),
    "roles swapped": (
        QUESTION_TEMPLATE.format("Ravi", "Mia", 9, 2, "km", "Mia", "Ravi"),
        None,
        False,
    ),
    "wrong types": (
        QUESTION_TEMPLATE.format(4, 5, "Oslo", "Rome", "km", 4, 5),
        None,
        False,
    ),
    "shouted and reflowed": (
        ORIGINAL_QUESTION.upper().replace(" ", "!!\n"),
        [1],
        False,
    ),
    "thirteen words": (" ".join(PASSAGE.split()[20:33]), [2], False),
    "twelve words": (" ".join(PASSAGE.split()[20:32]), None, False),
    "two items, far down": (
        f"{generate_text(3, 30_000)} {PASSAGE} what is the boiling point of pure ethanol",
        [2, 3],
        False,
    ),
    "too short an item": ("Why not?", None, False),
    "slots only": (" ".join(f"{n + 100} km" for n in range(30)), None, False),
    "item without id": (generate_text("nameless", 20), [], False),
}


@pytest.fixture(scope="module")
def flagged(spark):
    rows = [
        *enumerate(case[0] for case in CASES.values()),
        (0, CASES["verbatim"][0]),
        (None, ORIGINAL_QUESTION),
        *make_edge_case_rows(),
    ]
    result = collect_and_check_passthrough(
        flag_contamination(
            corpus(spark, rows), corpus(spark, BENCHMARK, BENCHMARK_SCHEMA)
        )
    )
    rows_match([(row.doc_id, row.text) for row in result], rows)
    return result


@pytest.mark.parametrize("case", CASES)
def test_contamination_flags_match_expected(flagged, case):
    text, item_ids, reparameterized = CASES[case]
    actual = {
        (row.contaminated, tuple(row.item_ids), row.reparameterized)
        for row in flagged
        if row.text == text
    }
    assert actual == {(item_ids is not None, tuple(item_ids or ()), reparameterized)}


def test_edge_case_rows_are_flagged_only_when_their_text_matches(flagged):
    assert [
        row.text
        for row in flagged
        if row.contaminated and row.doc_id not in range(len(CASES))
    ] == [ORIGINAL_QUESTION]


def test_handles_empty_corpus_or_benchmark(spark, as_if_large):
    assert flag_contamination(
        corpus(spark, []), corpus(spark, BENCHMARK, BENCHMARK_SCHEMA)
    ).isEmpty()
    assert (
        not flag_contamination(
            corpus(spark, [(1, ORIGINAL_QUESTION)]), corpus(spark, [], BENCHMARK_SCHEMA)
        )
        .first()
        .contaminated
    )


def test_query_matches_substring_search(spark, medium_dir, as_if_large):
    items = sorted(queries.read_corpus_table(spark, medium_dir, "benchmark").collect())
    docs = queries.read_corpus_table(spark, medium_dir).collect()
    expected = [
        (doc.doc_id, False, *(item.item_id for item in items if item.text in doc.text))
        for doc in docs
    ]
    actual = queries.benchmark_contamination(spark, medium_dir).collect()
    rows_match(
        [(row.doc_id, row.reparameterized, *row.item_ids) for row in actual], expected
    )

"""Span deduplication removes exactly the words covered by previously seen n-grams."""

from random import Random

from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import queries, repeated_spans, sql
from tallyhouse.llm.repeated_spans import remove_repeated_spans
from tallyhouse.llm.suffix_automaton import SuffixAutomaton
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    collect_and_check_passthrough,
    corpus,
    make_edge_case_rows,
    rows_match,
    split,
    words,
)


def remove_spans_reference(rows, width):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        tokens, removed_indices = split(text), set()
        for start in range(len(tokens) - width + 1):
            ngram = tuple(tokens[start : start + width])
            removed_indices.update(range(start, start + width) if ngram in seen else ())
            seen.add(ngram)
        results[doc_id, text] = len(removed_indices), *(
            word for i, word in enumerate(tokens) if i not in removed_indices
        )
    return [(row[0], *results[row]) for row in rows]


def run_span_removal(spark, rows, width):
    cleaned = collect_and_check_passthrough(
        remove_repeated_spans(corpus(spark, rows), width)
    )
    rows_match(
        [(row.doc_id, row.n_removed, *split(row.text)) for row in cleaned],
        remove_spans_reference(rows, width),
    )
    return {row.doc_id: row for row in cleaned}


@given(st.text("ab", max_size=30), st.text("abc", max_size=30))
def test_matching_statistics_return_longest_previous_match_lengths(first, second):
    sequences = [[letter.encode() for letter in text] for text in (first, second)]
    match_lengths = SuffixAutomaton(zip((0, 100), sequences)).matching_statistics(
        100, sequences[1]
    )
    assert list(match_lengths) == [
        max(
            size
            for size in range(end + 1)
            if second[end - size : end] in f"{first}|{second[: end - 1]}"
        )
        for end in range(1, len(second) + 1)
    ]


def test_removes_only_spans_repeated_within_or_across_documents(spark):
    passage = words("passage", 700)
    rows = [
        (1, " ".join(passage)),
        (2, "\n keep\tthis " + "\n".join(passage[100:650]) + "  and  this\n"),
        (3, " ".join(passage[:19] + ["break"] + passage[20:40])),
        (4, "ha " * 1000),
        (5, " ".join(passage)),
        (6, " ".join(passage).upper()),
        *make_edge_case_rows(),
    ]
    by_id = run_span_removal(spark, rows, 20)
    assert by_id[2].text == "\n keep\tthis and  this\n" and by_id[2].removed_spans == [
        (2, 552)
    ]
    assert [by_id[doc_id].text for doc_id in (4, 5, 9000, 9002)] == [
        "ha ",
        "",
        None,
        " \t\r\n",
    ]


def test_small_shards_without_broadcast_match_reference(
    spark, as_if_large, monkeypatch
):
    for name, value in {
        "PASSAGE_WINDOWS": 7,
        "SHARD_PASSAGES": 5,
        "BUNDLE_PASSAGES": 6,
        "BROADCAST_BYTES": 0,
    }.items():
        monkeypatch.setattr(repeated_spans, name, value)
    rng = Random(5)
    rows = [
        (n * 37 % 101, " ".join(rng.choices("abc", k=rng.randrange(80))))
        for n in range(100)
    ]
    run_span_removal(
        spark, rows + [(200 + n, rows[1][1] + " x y z w v u t s") for n in range(30)], 8
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(corpus(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        queries.repeated_span_removal(spark, small_dir),
        sql.REPEATED_SPAN_REMOVAL,
        small_dir,
    )

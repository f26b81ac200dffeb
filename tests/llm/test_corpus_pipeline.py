"""Test that the corpus pipeline applies every stage and preserves clean documents."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tallyhouse.llm.queries import PIECE_MODEL
from tallyhouse.llm.vocabularies import resolve_vocabulary_path
from tests.helpers import create_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    collect_and_check_passthrough,
    corpus,
    make_edge_case_rows,
    generate_text,
    rows_match,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_TEXT = generate_text("item", 30)


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(rows):
        docs = [
            (doc_id, text, "en" if doc_id else None, None, len(text or ""))
            for doc_id, text in rows
        ]
        corpus(spark, docs, DOCUMENT_SCHEMA).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        create_df(
            spark, "item_id long, text string", [(1, BENCHMARK_TEXT)]
        ).write.parquet(str(tmp_path / "benchmark.parquet"))
        result = corpus_pipeline.run(spark, str(tmp_path))
        assert result.columns == [
            "doc_id",
            "lang",
            "source",
            "n_chars",
            *CONFLICTING_COLUMNS,
            "ids",
            "n_tokens",
        ]
        return collect_and_check_passthrough(result)

    return run_pipeline


def test_drops_low_quality_duplicate_and_contaminated_docs_and_replaces_pii(run):
    clean_rows = [(n, generate_text(n, 200)) for n in range(30)]
    rows_to_drop = [
        (40, generate_text(40, 200).upper()),
        (41, clean_rows[1][1]),
        (42, clean_rows[2][1] + " More."),
    ]
    rows_to_drop.append((43, f"{generate_text(43, 99)} {BENCHMARK_TEXT}"))
    # The name and email address are synthetic test data.
    pii_row = (44, f"{generate_text(44, 200)} Ask Dr. Zorvan at zorvan@mail.example")
    result = run([*clean_rows, *rows_to_drop, pii_row, *make_edge_case_rows()])

    tokenizer = SentencePieceProcessor(
        model_file=resolve_vocabulary_path(PIECE_MODEL).removeprefix("file://")
    )
    decoded = [(row.doc_id, tokenizer.decode(row.ids)) for row in result]
    valid_edge_cases = {
        row for row in make_edge_case_rows() if len((row[1] or "").split()) >= 50
    }
    rows_match(
        [row for row in decoded if row[0] != 44], [*clean_rows, *valid_edge_cases]
    )
    assert (
        dict(decoded)[44].startswith(f"{generate_text(44, 200)} Ask Dr. ")
        and "orvan" not in dict(decoded)[44]
    )
    assert [row.n_chars for row in result] == [len(text) for _, text in decoded]


@pytest.mark.parametrize(
    "stage",
    [corpus_pipeline.remove_benchmark_leaks, corpus_pipeline.hide_personal_data],
)
def test_decontamination_and_pii_stages_preserve_edge_case_rows(
    spark, small_dir, stage
):
    docs = corpus(
        spark,
        [(*row, None, None, None) for row in make_edge_case_rows()],
        DOCUMENT_SCHEMA,
    )
    rows_match(stage(spark, docs, small_dir).collect(), docs.collect())


def test_empty_input_returns_no_rows(run):
    assert run([]) == []

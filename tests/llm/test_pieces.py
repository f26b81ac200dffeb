"""Chunked encoding produces the same token ids as SentencePiece regardless of chunk boundaries."""

from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tallyhouse.llm import queries
from tallyhouse.llm.pieces import decode_pieces, encode_pieces
from tallyhouse.llm.vocabularies import resolve_vocabulary_path
from tests.helpers import create_df
from tests.llm.corpora import (
    collect_and_check_passthrough,
    corpus,
    make_edge_case_rows,
    rows_match,
)

MODEL_PATH = resolve_vocabulary_path(queries.PIECE_MODEL)
MODEL_BYTES = Path(MODEL_PATH.removeprefix("file://")).read_bytes()
REFERENCE_TOKENIZER = SentencePieceProcessor(model_proto=MODEL_BYTES)
FRAGMENTS = [
    *"aeth \n.=é日🙂\U00020000▁1",
    "tion",
    "inter",
    "ing",
    " " * 9,
    "=" * 11,
    "aaaa",
]
FUZZ_ROWS = [(n, "".join(Random(n).choices(FRAGMENTS, k=3 * n))) for n in range(60)] + [
    (60, " " * 200),
    (61, "ab" * 99),
]


@pytest.mark.parametrize(
    ("rows", "chunk_chars"),
    [(FUZZ_ROWS, 3), (FUZZ_ROWS, 37), (make_edge_case_rows(), 300)],
)
def test_chunked_bpe_matches_sentencepiece(spark, rows, chunk_chars):
    encoded = collect_and_check_passthrough(
        encode_pieces(corpus(spark, rows), MODEL_PATH, chunk_chars)
    )
    expected = [
        (doc_id, None if text is None else REFERENCE_TOKENIZER.encode(text))
        for doc_id, text in rows
    ]
    rows_match(
        [(row.doc_id, str(row.ids)) for row in encoded],
        [(doc_id, str(ids)) for doc_id, ids in expected],
    )
    assert all(
        row.n_tokens == (None if row.ids is None else len(row.ids)) for row in encoded
    )


def test_chunked_unigram_scores_match_sentencepiece(spark, tmp_path):
    # Build a unigram model by assigning random scores to the existing vocabulary.
    model = ModelProto.FromString(MODEL_BYTES)
    rng = Random(9)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in model.pieces:
        piece.score = -rng.randrange(16, 160) / 16 if piece.type == piece.NORMAL else 0
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    tokenizer = SentencePieceProcessor(model_proto=model.SerializeToString())
    encoded = dict(
        encode_pieces(corpus(spark, FUZZ_ROWS), str(tmp_path / "unigram.model"), 7)[
            "doc_id", "ids"
        ].collect()
    )
    for doc_id, text in FUZZ_ROWS:
        actual_ids = encoded[doc_id]
        expected_ids = tokenizer.encode(text)
        assert tokenizer.decode(actual_ids) == tokenizer.decode(expected_ids)
        assert sum(map(tokenizer.get_score, actual_ids)) == sum(
            map(tokenizer.get_score, expected_ids)
        )


def test_decoding_matches_sentencepiece(spark):
    texts = [text for _, text in FUZZ_ROWS + make_edge_case_rows() if text is not None]
    sequences = [
        *REFERENCE_TOKENIZER.encode(texts),
        [1, *REFERENCE_TOKENIZER.encode("framed"), 0, 2],
        [REFERENCE_TOKENIZER.piece_to_id("<0xFF>")],
        None,
    ]
    decoded_df = create_df(spark, "ids array<int>", zip(sequences)).select(
        decode_pieces(spark, F.col("ids"), MODEL_PATH)
    )
    assert [row[0] for row in decoded_df.collect()] == [
        *(REFERENCE_TOKENIZER.decode(ids) or "" for ids in sequences[:-1]),
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert encode_pieces(corpus(spark, []), MODEL_PATH).isEmpty()


def test_query_round_trips_every_document(spark, small_dir):
    docs = queries.read_corpus_table(spark, small_dir).collect()
    actual = [
        (row.doc_id, row.round_trip, *row.ids)
        for row in queries.piece_round_trip(spark, small_dir).collect()
    ]
    rows_match(
        actual,
        [(doc.doc_id, True, *REFERENCE_TOKENIZER.encode(doc.text)) for doc in docs],
    )

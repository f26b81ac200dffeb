"""Tests for token file round trips, ordering, near-entropy compression and corruption detection."""

import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tallyhouse.llm import queries, rans
from tallyhouse.llm.byte_bpe import Encoder
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.vocabularies import resolve_vocabulary_path
from tests.llm.corpora import corpus, make_edge_case_rows, generate_text, rows_match

TOKENIZER_PATH = resolve_vocabulary_path(queries.BYTE_TOKENIZER)
TOKENIZER_BYTES = Path(TOKENIZER_PATH.removeprefix("file://")).read_bytes()
LIBRARY = Tokenizer.from_buffer(TOKENIZER_BYTES)
ENCODER = Encoder(TOKENIZER_BYTES)
LIBRARY.encode_special_tokens = True
FRAGMENTS = [*" \n\t\r.,'!1aZé日\u00a0\u2003\u0085\x1c\x7f", "'s", "'ll", "  ", "the"]
ROWS = [
    *((40 - n, generate_text(n, 20 * n)) for n in range(50)),
    (60, "a<|endoftext|>b"),
    *make_edge_case_rows(),
]


def encode_text(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "with space"
    write_token_files(corpus(spark, ROWS), str(path), TOKENIZER_PATH, block_tokens=5000)
    return path


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_per_word_encoding_matches_reference_tokenizer(text):
    _, encoded, _ = ENCODER.encode([b"before ", text.encode(), b"after"])
    assert np.frombuffer(encoded, ENCODER.typecode).tolist() == encode_text(text)


@pytest.mark.parametrize(
    "count", [1, 31, 33, rans.CHECKPOINT_SYMBOLS, rans.CHECKPOINT_SYMBOLS + 1, 200_000]
)
@pytest.mark.parametrize("alphabet", [1, 2, 70_000])
def test_rans_round_trips_and_compresses_near_entropy(count, alphabet):
    symbols = np.random.default_rng(count).zipf(1.3, count) % alphabet
    counts = np.bincount(symbols, minlength=alphabet)
    table = rans.FrequencyTable.from_counts(counts)
    encoded = rans.encode(symbols, table)
    assert np.array_equal(rans.decode(encoded, count, table), symbols)
    assert (
        len(encoded)
        <= -np.log2(counts[symbols] / count).sum() / 8 * 1.01 + count / 100 + 300
    )


def test_rans_rejects_unknown_symbols_and_checkpoint_mismatches():
    table = rans.FrequencyTable.from_counts(np.array([5, 0, 3]))
    with pytest.raises(ValueError, match="missing"):
        rans.encode(np.array([0, 1]), table)
    encoded = bytearray(
        rans.encode(np.random.default_rng(1).integers(0, 2, 9000) * 2, table)
    )
    encoded[400] ^= 1
    with pytest.raises(ValueError, match="checkpoints"):
        rans.decode(bytes(encoded), 9000, table)


def test_rows_round_trip_in_id_order_with_contiguous_offsets(spark, folder):
    rows = sorted(
        read_token_files(spark, str(folder)).collect(), key=lambda row: row.start
    )
    rows_match(
        [(row.doc_id, *row.ids) for row in rows],
        [(doc_id, *encode_text(text), 0) for doc_id, text in ROWS],
    )
    assert [row.doc_id for row in rows] == sorted(
        row[0] for row in ROWS if row[0] is not None
    ) + [None, None]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows[:-1]]),
    ]
    range_df = read_token_files(
        spark, str(folder), positions=range(7000, 12_000)
    ).select("start")
    rows_match(
        range_df.collect(),
        [
            (row.start,)
            for row in rows
            if row.start < 12_000 and row.start + row.n_tokens > 7000
        ],
    )


def test_rejects_existing_output_and_corrupted_files(spark, tmp_path):
    write_token_files(corpus(spark, ROWS[:5]), str(tmp_path), TOKENIZER_PATH)
    with pytest.raises(FileExistsError):
        write_token_files(corpus(spark, ROWS[:5]), str(tmp_path), TOKENIZER_PATH)
    # The file is deliberately corrupted for this test.
    token_file = min(tmp_path.glob("*.rans"))
    content = bytearray(token_file.read_bytes())
    content[-1] ^= 1
    token_file.write_bytes(content)
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_produces_readable_output(spark, tmp_path):
    assert write_token_files(corpus(spark, []), str(tmp_path), TOKENIZER_PATH).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_query_matches_reference_tokenizer(spark, small_dir):
    expected, start = [], 0
    for doc_id, text in sorted(
        queries.read_corpus_table(spark, small_dir).select("doc_id", "text").collect()
    ):
        ids = np.array([*encode_text(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    rows_match(queries.coded_token_files(spark, small_dir).collect(), expected)

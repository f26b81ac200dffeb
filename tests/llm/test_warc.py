"""Tests for WARC round trips and for linking records to their captures across files."""

import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries, sql, warc
from tallyhouse.llm.warc import (
    assemble_captures,
    get_field_value,
    read_records,
    write_archives,
)
from tallyhouse.llm.warc_records import parse_records
from tests.comparison import assert_matches_sql
from tests.llm.corpora import corpus, rows_match

SCHEMA = "page_id long, url string, html string"
PAGES = [
    *((n, f"http://a.example/{n}", "é" * 500) for n in range(12)),
    *((n, "http://b.example/", "x" * 999) for n in (20, 21)),
    (30, None, None),
    (31, "", ""),
    # Synthetic input that attempts to inject a header and a record boundary.
    (
        32,
        "http://c.example/ü b\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00",
    ),
    (33, "http://d.example/", "<p>long</p>" * 500_000),
]


def record(record_type, record_id, *fields, block=""):
    header = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *fields,
    ]
    return "\r\n".join(
        [*header, f"Content-Length: {len(block)}", "", block, "", ""]
    ).encode()


def test_round_trip_preserves_every_page_and_payload(spark, tmp_path, as_if_large):
    pages = [*PAGES, PAGES[0], PAGES[11], (None, "http://e.example/", "é" * 500)]
    output_dir = str(tmp_path / "with space")
    manifest_df = write_archives(
        corpus(spark, pages, SCHEMA), output_dir, F.timestamp_seconds(F.lit(7))
    )
    assert sum(row.n_pages for row in manifest_df.collect()) == len(pages)
    captures_df, unattached_df = assemble_captures(read_records(spark, output_dir))
    page_id_col = get_field_value(F.col("metadata"), "page-id").cast("long")
    fetched_at_col = F.unix_seconds("response.date")
    columns = [
        page_id_col,
        F.md5("original.payload"),
        "response.record_type",
        F.size("requests"),
        fetched_at_col,
    ]
    expected = [
        (
            page_id,
            hashlib.md5((html or "").encode()).hexdigest(),
            "revisit" if (page_id or 0) < 11 else "response",
            1,
            7,
        )
        for page_id, _, html in pages
    ]
    rows_match(captures_df.select(columns).collect(), expected)
    assert {row.record_type for row in unattached_df.collect()} == {"warcinfo"}


def test_resolves_record_links_in_both_directions_and_across_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "NESTED_RECORDS", 3)
    http_response = "HTTP/1.1 404 Not Found\r\nServer: one\r\n two\r\n\r\nbody"
    records_a = [
        record("metadata", "m1", "WARC-Concurrent-To: <q1>"),
        record(
            "response",
            "r1",
            "WARC-Concurrent-To: <q1>",
            "Content-Type: application/http",
            block=http_response,
        ),
        record(
            "request", "q2", "WARC-Concurrent-To: <gone>", "WARC-Concurrent-To: <r2>"
        ),
        record("request", "orphan", "WARC-Concurrent-To: <gone>"),
    ]
    records_b = [
        record("request", "q1"),
        record("revisit", "r2", "WARC-Refers-To: <r1>"),
        record("revisit", "r3"),
    ]
    records_b += [
        record("metadata", f"n{n}", "WARC-Concurrent-To: <r3>") for n in range(4)
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records_a))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records_b)))
    captures_df, unattached_df = assemble_captures(read_records(spark, str(tmp_path)))
    nested_columns = (
        "requests.record_id",
        "metadata.record_id",
        "original.payload",
        "original.fields",
    )
    result_df = captures_df.select("capture_id", *nested_columns)
    assert sorted(map(tuple, result_df.collect())) == [
        ("<r1>", ["<q1>"], ["<m1>"], b"body", [("server", "one two")]),
        ("<r2>", ["<q2>"], [], b"body", [("server", "one two")]),
        ("<r3>", [], ["<n0>", "<n1>", "<n2>"], None, None),
    ]
    assert sorted(row.record_id for row in unattached_df.collect()) == [
        "<n3>",
        "<orphan>",
    ]


# Deliberately corrupted records.
@pytest.mark.parametrize(
    "content",
    [record("resource", "a", block="payload")[:-6], b"WARC/1.0\r\nA: b", b"junk"],
)
def test_rejects_malformed_record_framing(content):
    with pytest.raises(ValueError, match="record"):
        list(parse_records(io.BytesIO(content)))


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_query_matches_reference_sql(spark, tmp_path, pages):
    corpus(spark, pages, SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    result_df = queries.archived_captures(spark, str(tmp_path)).drop(
        "target_uri", "request_line"
    )
    assert_matches_sql(result_df, sql.ARCHIVED_CAPTURES, str(tmp_path))

"""Test the CSV feed and JSON document readers. All malformed files are synthetic."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from tallyhouse.sources.documents import read_catalog
from tallyhouse.sources.feeds import read_feed
from tests.helpers import settings, collect_sorted_tuples, write_csv


def test_csv_round_trip_preserves_text(spark, tmp_path):
    texts = [
        " padded ",
        "007",
        'say "hi", ok',
        "two\nlines",
        "dos\r\nlines",
        "back\\",
        '"',
        "#1",
        "ज़ोया🙂",
        " NA",
    ]
    texts.append("long " * 20_000)
    path = write_csv(
        tmp_path / "feed.csv",
        ["a", "b"],
        [(text, text) for text in texts] + [("", ""), ("NA", "null")],
    )
    expected = [(text, text) for text in texts] + [(None, None)] * 2
    assert collect_sorted_tuples(read_feed(spark, path, ["a", "b"])) == [
        (index, *row) for index, row in enumerate(expected)
    ]


def test_rows_are_ordered_by_file_name_not_file_size(spark, tmp_path):
    numbers = iter(range(1000))
    for name, size in (("a b", 1), ("a!", 300), ("a+", 0), ("b", 20), ("c", 679)):
        write_csv(
            tmp_path / f"{name}.csv", ["n"], [[next(numbers)] for _ in range(size)]
        )
    assert collect_sorted_tuples(read_feed(spark, str(tmp_path), ["n"])) == [
        (index, str(index)) for index in range(1000)
    ]


def test_row_order_is_preserved_across_file_splits(spark, tmp_path):
    path = write_csv(tmp_path / "feed.csv", ["n"], zip(range(3000)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert collect_sorted_tuples(
            read_feed(spark, path, ["n"], multi_line=False)
        ) == [(n, str(n)) for n in range(3000)]


def test_columns_are_resolved_by_name_in_spreadsheet_export(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(
        "b,note,a\r\n1,x,2\r\n3\r\n", encoding="utf-8-sig", newline=""
    )
    assert collect_sorted_tuples(read_feed(spark, str(tmp_path), ["a", "b"])) == [
        (0, "2", "1"),
        (1, None, "3"),
    ]


def test_quoted_newlines_are_preserved_when_files_have_different_line_endings(
    spark, tmp_path
):
    line_endings = {"1 dos.csv": b"\r\n", "2.csv": b"\n", "3.csv": b"\r\n"}
    for name, line_ending in line_endings.items():
        (tmp_path / name).write_bytes(
            line_ending.join([b"a,b", b'"x\r\ny","p\nq\r"', b'5" nail,"ends,"', b""])
        )
    expected = [("x\r\ny", "p\nq\r"), ('5" nail', "ends,")] * 3
    assert collect_sorted_tuples(read_feed(spark, str(tmp_path), ["a", "b"])) == [
        (index, *row) for index, row in enumerate(expected)
    ]


@pytest.mark.parametrize(
    "records", [b'1,"x\n2,y\n3,z\n', b'1,"\n2,y\n', b'1,"x\n2,"y"\n', b'"1","cut sh']
)
def test_unclosed_quote_raises(spark, tmp_path, records):
    (tmp_path / "feed.csv").write_bytes(b"a,b\n" + records)
    with pytest.raises(Exception, match="never closed|Unescaped quote"):
        read_feed(spark, str(tmp_path), ["a", "b"])


@pytest.mark.parametrize("n_strays", [0, 1, 2])
def test_stray_quotes_do_not_affect_unclosed_quote_detection(spark, tmp_path, n_strays):
    valid_csv = b"a,b\n" + b'5" nail,x\n' * n_strays + b'1,"ends\n"\n"\n","\n"\n'
    (tmp_path / "1.csv").write_bytes(valid_csv)
    expected = [('5" nail', "x")] * n_strays + [("1", "ends\n"), ("\n", "\n")]
    assert collect_sorted_tuples(read_feed(spark, str(tmp_path), ["a", "b"])) == [
        (index, *row) for index, row in enumerate(expected)
    ]
    (tmp_path / "2.csv").write_bytes(valid_csv + b'2,"\n3,y\n')
    with pytest.raises(ValueError, match="2.csv is never closed"):
        read_feed(spark, str(tmp_path), ["a", "b"])


def test_quote_state_is_tracked_across_file_splits(spark, tmp_path):
    valid_csv = b'a,b\n5" nail,x\n' + b'1,"\n"\n' * 100
    (tmp_path / "whole.csv").write_bytes(valid_csv)
    (tmp_path / "cut.csv").write_bytes(valid_csv[:-2])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50"}):
        assert read_feed(spark, str(tmp_path / "whole.csv"), ["a", "b"]).count() == 101
        with pytest.raises(ValueError, match="never closed"):
            read_feed(spark, str(tmp_path / "cut.csv"), ["a", "b"])


def test_missing_feed_or_column_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_feed(spark, str(tmp_path / "absent.csv"), ["a"])
    with pytest.raises(ValueError, match="lacks b"):
        read_feed(spark, write_csv(tmp_path / "feed.csv", ["a"], [["1"]]), ["a", "b"])


def test_header_mismatch_between_files_raises(spark, tmp_path):
    write_csv(tmp_path / "1.csv", ["a", "b"], [[1, 2]])
    write_csv(tmp_path / "2.csv", ["b", "a"], [[1, 2]])
    with pytest.raises(Exception, match="header does not conform"):
        read_feed(spark, str(tmp_path), ["a", "b"])


def test_extra_fields_raise_instead_of_being_dropped(spark, tmp_path):
    with pytest.raises(Exception, match="too many fields: 1,2,3"):
        read_feed(
            spark, write_csv(tmp_path / "feed.csv", ["a", "b"], [[1, 2, 3]]), ["a", "b"]
        )


def test_read_catalog_preserves_nulls_and_order_and_accepts_review_field_aliases(
    spark, tmp_path
):
    reviews = [
        {
            "reviewer": "C1",
            "rating": 5,
            "comment_text": 'a "b"\n🙂',
            "review_ts": "2024-03-10T02:30:00.000001",
        },
        None,
        {"user": "C2", "comment": "short names", "date": "2024-01-15"},
    ]
    documents = [
        {"product_id": "P1", "price": 0.1, "specs": {"size": None}, "reviews": reviews},
        {"doc_no": 40},
        {},
    ]
    (tmp_path / "catalog.json").write_text(json.dumps(documents, indent=2))
    prenumbered, first, last = (
        read_catalog(spark, str(tmp_path)).orderBy("doc_no").collect()
    )
    assert (
        prenumbered.doc_no,
        prenumbered.specs,
        prenumbered.reviews,
        last.product_id,
    ) == (40, None, None, None)
    assert (first.price, first.specs) == (Decimal("0.1"), {"size": None})
    assert first.reviews == [
        ("C1", 5, 'a "b"\n🙂', datetime(2024, 3, 10, 2, 30, 0, 1)),
        None,
        ("C2", None, "short names", datetime(2024, 1, 15)),
    ]


def test_json_lines_are_numbered_in_order(spark, tmp_path):
    (tmp_path / "catalog.json").write_text('{"name": "b"}\n{"name": "a"}\n')
    assert collect_sorted_tuples(
        read_catalog(spark, str(tmp_path), json_lines=True), "doc_no", "name"
    ) == [(1, "b"), (2, "a")]


@pytest.mark.parametrize("text", ['[{"name": "a"}, {"name": ', '[{"stock": "many"}]'])
def test_malformed_json_raises(spark, tmp_path, text):
    (tmp_path / "catalog.json").write_text(text)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_catalog(spark, str(tmp_path))


def test_json_line_with_two_documents_raises(spark, tmp_path):
    (tmp_path / "catalog.json").write_text('{"name": "a"} {"name": "b"}\n')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_catalog(spark, str(tmp_path), json_lines=True)

"""Tests for memory usage and disk I/O when reading large feeds. All rows are synthetic."""

import gzip

from tallyhouse.sources.feeds import read_feed
from tests.helpers import collect_stage_metrics, collect_sorted_tuples, write_csv


def test_read_feed_inspects_lines_without_buffering_them(spark, tmp_path):
    path, feed_dfs = tmp_path / "feed.csv.gz", []
    text = "code,note\r\n" + "".join(f"{n},{'x' * 1000}\r\n" for n in range(200_000))
    path.write_bytes(gzip.compress(text.encode(), compresslevel=1))
    peak_memory = collect_stage_metrics(
        spark,
        lambda: feed_dfs.append(read_feed(spark, str(path), ["code"])),
        "peakExecutionMemory",
    )
    assert collect_sorted_tuples(
        feed_dfs[0].selectExpr("count(*)", "count_if(row_index = code)")
    ) == [(200_000, 200_000)]
    assert max(peak_memory) < len(text) / 2


def test_feed_is_scanned_once_per_action(spark, tmp_path):
    files = {
        "a": [(n % 10, "x") for n in range(1000)],
        "b": [],
        "c": [("", "N/A"), (1, "x"), (1, "x")],
    }
    for name, rows in files.items():
        write_csv(tmp_path / f"{name}.csv", ["code", "note"], rows)
    feed_df = read_feed(spark, str(tmp_path), ["code", "note"])
    actual = []
    input_records = collect_stage_metrics(
        spark, lambda: actual.extend(collect_sorted_tuples(feed_df)), "inputRecords"
    )
    expected = [(str(n % 10), "x") for n in range(1000)] + [
        (None, None),
        ("1", "x"),
        ("1", "x"),
    ]
    assert actual == [(index, *row) for index, row in enumerate(expected)]
    assert sum(input_records) <= len(expected) + len(files)

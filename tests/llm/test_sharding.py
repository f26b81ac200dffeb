"""Shard assignments match recursive bucket splitting and respect the size limit."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries, sharding
from tallyhouse.llm.sharding import assign_shards, read_shards, write_shards
from tests.comparison import assert_scalable_plan
from tests.helpers import create_df
from tests.llm.corpora import (
    SCHEMA,
    collect_and_check_passthrough,
    corpus,
    make_edge_case_rows,
    rows_match,
)


def compute_expected_shards(rows, limit, prefix=""):
    if len(rows) < 2 or sum(size for _, _, size in rows) <= limit:
        return [(doc_id, f"b{prefix}") for doc_id, _, _ in rows]
    children = (
        (prefix + bit, [row for row in rows if row[1].startswith(prefix + bit)])
        for bit in "01"
    )
    return [
        assignment
        for child_prefix, child_rows in children
        for assignment in compute_expected_shards(child_rows, limit, child_prefix)
    ]


@pytest.mark.parametrize(
    ("limit", "broadcast_buckets"), [(60, 0), (900, 1 << 20), (10**6, 1 << 20)]
)
def test_splits_only_oversized_buckets(spark, monkeypatch, limit, broadcast_buckets):
    monkeypatch.setattr(sharding, "BROADCAST_BUCKETS", broadcast_buckets)
    docs_df = create_df(
        spark, SCHEMA, [(n, "é" * (10 + n * 7 % 20)) for n in range(400)]
    )
    hashed_rows = docs_df.select(
        "doc_id", F.lpad(F.bin(F.xxhash64("doc_id")), 64, "0"), F.octet_length("text")
    ).collect()
    sharded_df, directory_df = assign_shards(docs_df, limit)
    assert_scalable_plan(sharded_df)
    expected = compute_expected_shards(hashed_rows, limit)
    rows_match(sharded_df.select("doc_id", "shard").collect(), expected)
    assert tuple(directory_df.agg(F.count("*"), F.sum("n_rows")).first()) == (
        len(set(dict(expected).values())),
        400,
    )


def test_shards_respect_limit_with_hot_keys_duplicates_and_oversized_rows(
    spark, tmp_path
):
    rows = [
        *make_edge_case_rows(),
        *[(1, "same" * 25)] * 45,
        *((2, f"{n:0100d}") for n in range(45)),
        *[(3, "y" * 2000)] * 2,
    ]
    write_shards(
        assign_shards(corpus(spark, rows).withColumn("shard", F.lit(7)), 1000),
        str(tmp_path),
    )
    stored_rows = collect_and_check_passthrough(read_shards(spark, str(tmp_path)).rows)
    sizes_by_shard = defaultdict(list)
    rows_match([(row.doc_id, row.text) for row in stored_rows], rows)
    for row in stored_rows:
        sizes_by_shard[row.shard].append(len((row.text or "").encode()))
    assert all(
        sum(sizes) <= 1000 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == len(sizes_by_shard)


def test_empty_input_produces_no_shards(spark, tmp_path):
    write_shards(assign_shards(corpus(spark, []), 1000), str(tmp_path))
    assert all(df.isEmpty() for df in read_shards(spark, str(tmp_path)))


def test_query_assigns_every_document_to_a_shard(spark, small_dir):
    docs_df = queries.read_corpus_table(spark, small_dir).select(
        "doc_id", F.octet_length("text")
    )
    rows_match(
        queries.hash_shards(spark, small_dir).select("doc_id", "n_bytes").collect(),
        docs_df.collect(),
    )

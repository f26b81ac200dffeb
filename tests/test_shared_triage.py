"""Test that loads of the same feeds reuse shared preprocessing. All rows are synthetic."""

from collections import Counter
from unittest.mock import Mock

import pytest

from tallyhouse.cleaning import feeds, sales
from tallyhouse.plans.full_run import run_all
from tallyhouse.schemas import PRODUCT_CATALOG, SALES_RAW
from tallyhouse.sources.tables import RAW_TABLES
from tests.helpers import feed, create_df, collect_sorted_tuples
from tests.sample_feeds import SALES, create_raw_feeds

# Include enough sales with the same key, and with a missing key, for both to be hot keys when tables are treated as large.
EDGE_CASE_SALES = [
    *SALES,
    *SALES,
    *((f"H{n}", "C1", "P1", "1", "2", "2024-01-01", None) for n in range(12)),
    *((f"N{n}", None, " ", "1", "2", "2024-01-01", None) for n in range(12)),
    (None, "C9", "P9", "1", "2", "2024-01-01", None),
    (None,) * 7,
]


def test_full_run_cleans_master_data_and_finds_duplicate_keys_once(
    spark, tmp_path, monkeypatch, as_if_large
):
    for table, df in zip(
        RAW_TABLES,
        create_raw_feeds(spark)._replace(sales=feed(spark, SALES_RAW, EDGE_CASE_SALES)),
    ):
        df.write.parquet(f"{tmp_path}/{table.name}.parquet")
    PRODUCT_CATALOG.empty(spark).write.parquet(
        f"{tmp_path}/{PRODUCT_CATALOG.name}.parquet"
    )
    steps = [
        (feeds, "clean_customers"),
        (feeds, "clean_products"),
        (sales, "repeated_keys"),
    ]
    for module, name in steps:
        monkeypatch.setattr(module, name, Mock(wraps=getattr(module, name)))

    summary = run_all(spark, str(tmp_path), str(tmp_path / "run"))

    expected_sales = [("Home-Decor", 1, 0.12), ("Toys", 13, 26124), ("Unknown", 1, -5)]
    assert collect_sorted_tuples(summary.filter("category IS NOT NULL")) == [
        (job, *row)
        for job in ("feeds_to_warehouse", "run_etl", "stream_load_orders")
        for row in expected_sales
    ]
    assert [getattr(module, name).call_count for module, name in steps] == [1, 1, 1]


@pytest.mark.parametrize("rows", [EDGE_CASE_SALES, []], ids=["odd", "empty"])
def test_precomputed_triage_preserves_results_and_counts_all_rows(
    spark, as_if_large, rows
):
    customers = create_df(
        spark, "customer_id string", [("C1",), ("C1",), ("C2",), (None,)]
    )
    products = create_df(
        spark, "product_id string", [("P1",), ("P3",), ("P4",), (None,)]
    )
    tables = feed(spark, SALES_RAW, rows), customers, products
    triage = sales.triage_sales(*tables)
    for step in (sales.clean_sales, sales.judge_sales):
        assert collect_sorted_tuples(
            step(*tables, triage=triage)
        ) == collect_sorted_tuples(step(*tables))
    for index, column in ((1, "customer_id"), (2, "product_id")):
        assert dict(collect_sorted_tuples(triage.code_counts[column])) == Counter(
            (row[index] or "").strip() or None for row in rows
        )

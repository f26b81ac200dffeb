"""Tests that a load shuffles full sales rows only when necessary."""

import pytest

from tallyhouse.cleaning.sales import clean_sales, judge_sales
from tallyhouse.plans import etl
from tallyhouse.shop import loading
from tests.helpers import (
    NO_BROADCAST_CONF,
    create_df,
    settings,
    count_shuffled_rows,
    collect_sorted_tuples,
)
from tests.long_feeds import VALID_SALES_COUNT, create_large_feeds
from tests.sample_feeds import write_feeds


def test_clean_sales_shuffles_only_ids_for_valid_rows(spark):
    (customers, products, sales), actual = create_large_feeds(spark), []
    with settings(spark, NO_BROADCAST_CONF):
        shuffled_rows = count_shuffled_rows(
            spark,
            lambda: actual.extend(clean_sales(sales, customers, products).collect()),
        )
    assert sorted((row.row_no, row.subtotal) for row in actual) == [
        (n, 3) for n in range(VALID_SALES_COUNT)
    ]
    assert shuffled_rows < 1.1 * VALID_SALES_COUNT


def test_new_sales_are_sorted_once_and_not_joined_to_existing_orders(spark):
    (customers, products, sales), actual = create_large_feeds(spark), []
    existing_orders = create_df(
        spark, "order_id long, transaction_id string", [(5, "T0"), (6, None)]
    )

    def assign_order_ids():
        actual.extend(
            loading.number_judged_sales(
                judge_sales(sales, customers, products), existing_orders
            ).collect()
        )

    with settings(spark, NO_BROADCAST_CONF):
        shuffled_rows = count_shuffled_rows(spark, assign_order_ids)
    new_order_ids = {
        txn_id: order_id
        for order_id, txn_id in enumerate(
            sorted(f"T{n}" for n in range(1, VALID_SALES_COUNT)), 7
        )
    }
    assert {
        row.transaction_id: row.order_id for row in actual
    } == new_order_ids | dict.fromkeys(["T0", "X1", "X2", "X3"])
    assert [
        (row.row_no, row.copies, row.subtotal) for row in actual if row.copies != 1
    ] == [(7, 2, 3)]
    assert shuffled_rows < 2.1 * VALID_SALES_COUNT


def test_load_interrupted_after_master_data_does_not_sort_sales(
    spark, tmp_path, monkeypatch
):
    def interrupt(step):
        raise InterruptedError(step)

    calls = []
    feed_dir = write_feeds(tmp_path / "feeds")
    monkeypatch.setattr(
        loading, "number_judged_sales", lambda *args: calls.append(args)
    )
    with pytest.raises(InterruptedError, match=etl.MASTERS_WRITTEN):
        etl.run_etl(
            spark,
            feed_dir,
            str(tmp_path / "store"),
            str(tmp_path / "reports"),
            on_progress=interrupt,
        )
    assert not calls


def test_load_interrupted_after_master_data_does_not_shuffle_sales(spark, tmp_path):
    def interrupt(step):
        raise InterruptedError(step)

    def run_interrupted_load():
        with pytest.raises(InterruptedError, match=etl.MASTERS_WRITTEN):
            etl.run_etl(
                spark,
                feed_dir,
                str(tmp_path / "store"),
                str(tmp_path / "reports"),
                on_progress=interrupt,
            )

    sales = [
        (f"T{n}", "C1", "P1", "1", "1", "2024-01-01", "")
        for n in range(VALID_SALES_COUNT)
    ]
    feed_dir = write_feeds(tmp_path / "feeds", sales=sales)
    with settings(spark, NO_BROADCAST_CONF):
        assert count_shuffled_rows(spark, run_interrupted_load) < VALID_SALES_COUNT / 10

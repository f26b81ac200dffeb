"""End-to-end ETL tests, from CSV feeds to shop tables. All contact details are synthetic."""

from datetime import date

import pytest

from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.plans import etl
from tallyhouse.schemas import SHOP_CUSTOMERS, SHOP_ORDERS, SHOP_PRODUCTS
from tallyhouse.shop import views
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import SHOP_TABLES
from tests.helpers import NO_BROADCAST_CONF, settings, collect_sorted_tuples, write_csv
from tests.sample_feeds import SALES, write_feeds


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def run(spark, tmp_path, store):
    return lambda feed_dir, **options: etl.run_etl(
        spark, feed_dir, store.root, str(tmp_path / "reports"), **options
    )


def collect_shop_tables(store):
    return [collect_sorted_tuples(store.read(table)) for table in SHOP_TABLES]


def test_incremental_loads_preserve_ids_and_are_atomic_and_idempotent(
    tmp_path, store, run
):
    def interrupt(step):
        raise InterruptedError(step)

    run(write_feeds(tmp_path / "first"))
    before = collect_shop_tables(store)
    second_feed_dir = write_feeds(
        tmp_path / "second",
        customers=[
            ("N", "New", "One", "new@example.com", "", "", ""),
            ("K", "X", "Y", "asha@example.com", "", "Goa", ""),
        ],
        products=[("Q", "Vase", "home-decor", "99", "3")],
        sales=[
            ("T9", "K", "Q", "7", "1", "2024-09-09", ""),
            ("T0", "K", "Q", "2", "1", "2024-09-09", ""),
        ],
    )
    with pytest.raises(InterruptedError, match=etl.MASTERS_WRITTEN):
        run(second_feed_dir, on_progress=interrupt)
    assert collect_shop_tables(store) == before

    run(second_feed_dir)
    customers = collect_sorted_tuples(store.read(SHOP_CUSTOMERS))
    assert customers[0] == (1, "Asha", "Rao", "asha@example.com", None, "Goa", None)
    assert customers[1:] == [
        *before[0][1:],
        (5, "New", "One", "new@example.com", None, None, None),
    ]
    assert (2, "Vase", "Home-Decor", 99, 3) in collect_sorted_tuples(
        store.read(SHOP_PRODUCTS)
    )
    assert collect_sorted_tuples(store.read(SHOP_ORDERS)) == [
        *before[2],
        (4, 1, date(2024, 9, 9), 2, "Pending", "T0"),
    ]
    assert collect_sorted_tuples(
        views.build_order_summaries(store.snapshot()),
        "order_id",
        "line_count",
        "list_value",
    )[-1] == (4, 1, 198)

    after = collect_shop_tables(store)
    run(second_feed_dir)
    assert collect_shop_tables(store) == after


def test_rerun_after_interruption_counts_duplicate_blank_and_missing_key_sales(
    spark, tmp_path, store, run
):
    def interrupt(step):
        raise InterruptedError(step)

    invalid_sales = [
        ("",) * 7,
        ("T7", "", "N/A", "1", "5", "2024-01-01", ""),
        ("", "C9", "P9", "1", "5", "2024-01-01", ""),
    ]
    feed_dir = write_feeds(tmp_path / "feeds", sales=[*SALES, *invalid_sales, *SALES])
    with settings(spark, NO_BROADCAST_CONF):
        with pytest.raises(InterruptedError, match=etl.MASTERS_WRITTEN):
            run(feed_dir, on_progress=interrupt)
        metrics = dict(collect_sorted_tuples(run(feed_dir), "metric", "value"))
    orders = collect_sorted_tuples(
        store.read(SHOP_ORDERS), "order_id", "transaction_id", "customer_id"
    )
    assert orders == [(1, "T10", 2), (2, "T6", 1), (3, "T9", 1)]
    assert [
        metrics[f"sales_{name}"]
        for name in ("processed", "dupes_removed", "invalid_dropped")
    ] == [23, 11, 9]


def test_largest_parseable_numbers_load_without_precision_loss(tmp_path, store, run):
    max_value = "99999999999999.9999"
    run(
        write_feeds(
            tmp_path / "feeds",
            sales=[("T1", "C1", "P1", max_value, max_value, "0001-01-01", "")],
        )
    )
    assert collect_sorted_tuples(
        views.build_order_lines(store.snapshot()),
        "order_date",
        "quantity",
        "total_amount",
    ) == [(date(1, 1, 1), 10**14 - 1, 10**28 - 2 * 10**10)]


def test_missing_feed_fails_before_any_write(tmp_path, run):
    write_csv(tmp_path / "feeds" / "customers_raw.csv", ["customer_id"], [])
    with pytest.raises(FileNotFoundError, match="products_raw.csv.*sales_raw.csv"):
        run(str(tmp_path / "feeds"))
    assert [path.name for path in tmp_path.iterdir()] == ["feeds"]


def test_feed_without_prices_fails_and_publishes_nothing(tmp_path, store, run):
    with pytest.raises(ConstraintViolation, match="price"):
        run(
            write_feeds(
                tmp_path / "feeds", products=[("P1", "Kettle", "toys", "", "1")]
            )
        )
    assert store.snapshot().table_names == [] and not (tmp_path / "reports").exists()

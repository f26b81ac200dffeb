"""Tests for streaming queries restarted between input batches. All customers and reviews are synthetic."""

import os
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyhouse.cleaning.feeds import clean_master_data
from tallyhouse.runtime import files
from tallyhouse.schemas import (
    CUSTOMERS_RAW,
    PRODUCT_CATALOG,
    QUARANTINED_SALES,
    REVIEW_EVENTS,
    SHOP_CUSTOMERS,
    STAGED_SALES,
)
from tallyhouse.sources.store import Load, Store
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming import reviews, sessions, shop, warehouse
from tallyhouse.streaming.batches import Pace
from tallyhouse.warehouse.staging import current_facts, quarantined_sales, sale_versions
from tallyhouse.warehouse.star import read_products
from tallyhouse.warehouse.views import with_category
from tests.helpers import feed, create_df, settings, collect_sorted_tuples
from tests.sample_feeds import create_raw_feeds

NOON = datetime(2024, 3, 1, 12)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox")


@pytest.fixture
def staged(spark, odd_dir):
    return read_table(spark, odd_dir, STAGED_SALES)


def write_and_process_batches(inbox, start_query, df, *batch_filters):
    for batch_filter in batch_filters:
        df.filter(batch_filter).write.parquet(inbox, "append")
        start_query().awaitTermination()


def make_sale(load_seq, sale_id, sale_ts, customer="C1"):
    return (
        load_seq,
        date(2024, 3, 2),
        sale_id,
        customer,
        "P1",
        sale_ts,
        None,
        Decimal(1),
    )


def test_order_deduplication_keeps_first_row_per_transaction_across_batches(
    spark, inbox, store
):
    raw_feeds = create_raw_feeds(spark)
    master_data = clean_master_data(raw_feeds.customers, raw_feeds.products)
    batch_filters = "row_no < 10", "row_no BETWEEN 10 AND 40", "row_no > 40"
    write_and_process_batches(
        inbox,
        lambda: shop.stream_orders(inbox, store, *master_data),
        raw_feeds.sales,
        *batch_filters,
    )
    assert collect_sorted_tuples(
        store.read(shop.STREAMED_ORDERS),
        "transaction_id",
        "email",
        "product_name",
        "status",
    ) == [
        ("T10", "unknown+C2@example.com", "Vase", "Cancelled"),
        ("T6", "asha@example.com", "Atlas", "Completed"),
        ("T9", "asha@example.com", "Kettle XL", "Pending"),
    ]


@pytest.mark.parametrize(
    "deliveries", [["true"], ["row_no < 20", "row_no > 20"]], ids=["at_once", "in_two"]
)
def test_customer_upsert_keeps_original_name_and_latest_details(
    spark, inbox, store, deliveries
):
    with store.load() as load:
        load.replace(
            SHOP_CUSTOMERS,
            create_df(
                spark,
                SHOP_CUSTOMERS,
                [(7, "Old", "", "o@example.com", None, "Goa", None)],
            ),
        )
    incoming_customers = [
        ("C9", "First", None, "Pune"),
        (None, "Lost", " ", None),
        ("C1", "New", "o@example.com ", None),
    ]
    incoming_customers += [
        (" C9", "Last", "NA", "Agra"),
        (None, None, "a@example.com", None),
    ]
    rows = [
        (code, name, None, email, None, city, None)
        for code, name, email, city in incoming_customers
    ]
    raw_df = feed(spark, CUSTOMERS_RAW, rows)
    write_and_process_batches(
        inbox, lambda: shop.stream_customers(inbox, store), raw_df, *deliveries
    )
    assert collect_sorted_tuples(
        store.read(SHOP_CUSTOMERS), "customer_id", "first_name", "email", "city"
    ) == [
        (7, "Old", "o@example.com", None),
        (8, "First", "unknown+C9@example.com", "Agra"),
        (9, "", "a@example.com", None),
    ]
    assert collect_sorted_tuples(
        store.read(shop.QUARANTINED_CUSTOMERS), "first_name"
    ) == [("Lost",)]


OUT_OF_ORDER_FILTERS = (
    "load_seq BETWEEN 500 AND 1000",
    "load_seq > 1000",
    "load_seq < 500",
)


def test_facts_match_batch_result_with_out_of_order_input(inbox, store, staged):
    write_and_process_batches(
        inbox,
        lambda: warehouse.stream_facts(inbox, store),
        staged,
        *OUT_OF_ORDER_FILTERS,
    )
    fact_table = warehouse.STREAMED_FACTS
    assert collect_sorted_tuples(store.read(fact_table)) == collect_sorted_tuples(
        current_facts(staged), *fact_table.columns
    )
    assert collect_sorted_tuples(
        store.read(QUARANTINED_SALES)
    ) == collect_sorted_tuples(quarantined_sales(staged))


def test_daily_revenue_matches_batch_result_with_out_of_order_input(
    spark, odd_dir, inbox, store, staged
):
    products_df = read_products(spark, odd_dir)
    write_and_process_batches(
        inbox,
        lambda: warehouse.stream_daily_revenue(inbox, store, products_df),
        staged,
        *OUT_OF_ORDER_FILTERS,
    )
    grouped_sales = with_category(current_facts(staged), products_df).groupBy(
        "date_id", "category"
    )
    expected_df = grouped_sales.agg(F.count("*"), F.sum("quantity"), F.sum("amount"))
    assert collect_sorted_tuples(
        store.read(warehouse.DAILY_REVENUE)
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize(
    "published", [False, True], ids=["before_publishing", "after_publishing"]
)
def test_batch_is_applied_exactly_once_after_crash(
    spark, inbox, store, monkeypatch, published
):
    original_create_bytes = files.create_bytes

    def simulate_crash(*args):
        if published:
            original_create_bytes(*args)
        raise InterruptedError

    def start_query():
        return warehouse.stream_staging_quality(inbox, store)

    rows = [
        make_sale(1, "S1", NOON),
        make_sale(2, None, None),
        make_sale(3, "S1", NOON - timedelta(1)),
        make_sale(4, "S2", NOON),
    ]
    staged_df = create_df(
        spark,
        STAGED_SALES,
        [*rows, make_sale(5, "S2", NOON), make_sale(6, "S2", NOON, customer=None)],
    )
    write_and_process_batches(inbox, start_query, staged_df, "load_seq <= 2")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "create_bytes", simulate_crash)
        write_and_process_batches(
            inbox, start_query, staged_df, "load_seq BETWEEN 3 AND 5"
        )
    write_and_process_batches(inbox, start_query, staged_df, "load_seq = 6")
    assert collect_sorted_tuples(store.read(warehouse.STAGING_QUALITY)) == [
        (date(2024, 3, 2), 6, 1, 2, 6, 0, 1, 3)
    ]


def test_sessions_match_brute_force_result(inbox, store, staged):
    batch_filters = "load_seq < 400", "load_seq BETWEEN 400 AND 900", "load_seq > 900"
    write_and_process_batches(
        inbox, lambda: sessions.stream_sessions(inbox, store), staged, *batch_filters
    )
    first_versions = {
        row.sale_id: row
        for row in sale_versions(staged).orderBy(F.desc("load_seq")).collect()
    }
    sessions_by_customer = defaultdict(list)
    for row in sorted(first_versions.values(), key=lambda row: row.sale_ts):
        customer_sessions = sessions_by_customer[row.customer_id]
        if not customer_sessions or row.sale_ts - customer_sessions[-1][
            -1
        ].sale_ts > timedelta(minutes=30):
            customer_sessions.append([])
        customer_sessions[-1].append(row)
    assert collect_sorted_tuples(store.read(sessions.SHOPPING_SESSIONS)) == sorted(
        (
            customer_id,
            session[0].sale_ts,
            session[-1].sale_ts,
            len(session),
            sum(row.amount for row in session),
        )
        for customer_id, customer_sessions in sessions_by_customer.items()
        for session in customer_sessions
    )


def test_late_sale_merges_two_sessions_in_running_stream(spark, inbox, store):
    timestamps = [NOON + timedelta(minutes=minutes) for minutes in (0, 60, 30)] + [
        NOON + timedelta(minutes=90, seconds=1)
    ]
    staged_df = create_df(
        spark,
        STAGED_SALES,
        [make_sale(seq, f"S{seq}", ts) for seq, ts in enumerate(timestamps)],
    )
    query = sessions.stream_sessions(
        inbox, store, pace=Pace("100 milliseconds", files_per_batch=1)
    )
    try:
        sale_counts = []
        for batch_filter in ("load_seq < 2", "load_seq >= 2"):
            staged_df.filter(batch_filter).coalesce(1).write.parquet(inbox, "append")
            query.processAllAvailable()
            sale_counts.append(
                [
                    row[3]
                    for row in collect_sorted_tuples(
                        store.read(sessions.SHOPPING_SESSIONS)
                    )
                ]
            )
    finally:
        query.stop()
    assert sale_counts == [[1, 1], [3, 1]]


def test_file_with_epoch_mtime_is_loaded(spark, inbox, store):
    staged_df = create_df(spark, STAGED_SALES, [make_sale(1, "S1", NOON)])
    write_and_process_batches(
        inbox, lambda: warehouse.stream_staging_quality(inbox, store), staged_df, "true"
    )
    staged_df.write.parquet(inbox, "append")
    for file in Path(inbox).glob("*.parquet"):
        os.utime(file, (0, 0))
    warehouse.stream_staging_quality(inbox, store).awaitTermination()
    assert collect_sorted_tuples(
        store.read(warehouse.STAGING_QUALITY), "processed"
    ) == [(2,)]


def test_new_sessions_bypass_change_log_and_updates_are_compacted(spark, inbox, store):
    timestamps = [NOON + timedelta(minutes=n) for n in range(20)]
    sales = [
        make_sale(2 * n + m, f"S{n}-{m}", ts, f"C{n * m + m}")
        for n, ts in enumerate(timestamps)
        for m in (0, 1)
    ]
    create_df(spark, STAGED_SALES, sales).coalesce(1).write.option(
        "maxRecordsPerFile", 2
    ).parquet(inbox, "append")
    for mtime, file in enumerate(sorted(Path(inbox).glob("*.parquet"))):
        os.utime(file, (mtime, mtime))
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        sessions.stream_sessions(
            inbox, store, pace=Pace(files_per_batch=1)
        ).awaitTermination()
    sessions_df = store.read(sessions.SHOPPING_SESSIONS)
    assert store.snapshot().version == 20 and collect_sorted_tuples(
        sessions_df, "sale_count"
    ) == [(1,)] * 20 + [(20,)]
    changes_df = spark.read.parquet(
        *(file for file in sessions_df.inputFiles() if "_new=false" in file)
    )
    assert collect_sorted_tuples(changes_df, "customer_id", "sale_count") == [
        ("C0", count) for count in (18, 19, 20)
    ]
    on_disk_df = spark.read.schema(sessions.SHOPPING_SESSIONS.ddl).parquet(
        *sessions_df.inputFiles()
    )
    assert collect_sorted_tuples(
        on_disk_df.filter("customer_id = 'C0'"), "sale_count"
    ) == [(1,), (17,), (18,), (19,), (20,)]


def test_insert_only_batch_skips_reading_revenue_contributions(
    spark, odd_dir, inbox, store, monkeypatch
):
    original_read, tables_read = Load.read, []
    monkeypatch.setattr(
        Load,
        "read",
        lambda load, table: tables_read.append(table) or original_read(load, table),
    )
    staged_df = create_df(
        spark, STAGED_SALES, [make_sale(n, f"S{n}", NOON) for n in (1, 2)]
    )
    products_df = read_products(spark, odd_dir)
    batch_filters = ("load_seq = 1", "load_seq = 2")
    write_and_process_batches(
        inbox,
        lambda: warehouse.stream_daily_revenue(inbox, store, products_df),
        staged_df,
        *batch_filters,
    )
    assert collect_sorted_tuples(store.read(warehouse.DAILY_REVENUE), "sale_count") == [
        (2,)
    ]
    assert (
        warehouse.DAILY_REVENUE in tables_read
        and warehouse.REVENUE_CONTRIBUTIONS not in tables_read
    )


def test_redelivered_reviews_are_deduplicated(spark, inbox, store):
    embedded_reviews = {
        1: ("P1", [(None, 3, None, None), None]),
        2: ("P1", [(None, 4, None, None)]),
        3: ("P2", None),
    }
    documents = [
        (doc_no, code, None, None, None, None, None, doc_reviews)
        for doc_no, (code, doc_reviews) in embedded_reviews.items()
    ]
    catalog_df = create_df(spark, PRODUCT_CATALOG, documents)
    incoming_reviews = [
        (1, "P1", 5),
        (1, "P1", 5),
        (2, "P1", None),
        (3, "P9", 5),
        (4, None, 5),
    ]
    events_df = create_df(
        spark,
        REVIEW_EVENTS,
        [
            (event_id, code, None, rating, None, None)
            for event_id, code, rating in incoming_reviews
        ],
    )
    write_and_process_batches(
        inbox,
        lambda: reviews.stream_ratings(inbox, store, catalog_df),
        events_df,
        "event_id = 1",
        "true",
    )
    assert collect_sorted_tuples(store.read(reviews.PRODUCT_RATINGS)) == [
        ("P1", 2, 3, 12, 4.0, True),
        ("P2", 0, 0, 0, None, False),
    ]


def test_reviews_are_verified_regardless_of_arrival_order(
    spark, tmp_path, inbox, store
):
    sales_inbox = str(tmp_path / "sales")
    epsilon = timedelta(microseconds=1)
    verification_window = timedelta(days=60)
    timestamps = [
        NOON - epsilon,
        NOON,
        NOON + verification_window,
        NOON + verification_window + epsilon,
        None,
    ]
    events_df = create_df(
        spark,
        REVIEW_EVENTS,
        [(event_id, "P1", "C1", 5, None, ts) for event_id, ts in enumerate(timestamps)],
    )

    def ingest_and_collect_verified(purchases, event_filter):
        create_df(spark, STAGED_SALES, purchases).write.parquet(sales_inbox, "append")
        write_and_process_batches(
            inbox,
            lambda: reviews.stream_verified_reviews(inbox, sales_inbox, store),
            events_df,
            event_filter,
        )
        return collect_sorted_tuples(
            store.read(reviews.VERIFIED_REVIEWS), "event_id", "purchase_ts"
        )

    assert (
        ingest_and_collect_verified(
            [
                make_sale(1, None, NOON),
                make_sale(2, "S2", NOON - verification_window, customer="C2"),
            ],
            "event_id = 0",
        )
        == []
    )
    assert ingest_and_collect_verified([], "true") == [(1, NOON), (2, NOON)]
    assert not any(
        "_new=false" in file
        for file in store.read(reviews.VERIFIED_REVIEWS).inputFiles()
    )
    late_sales = [
        make_sale(3, "S3", NOON + epsilon),
        make_sale(4, "S4", NOON - verification_window),
        make_sale(5, None, NOON),
    ]
    assert ingest_and_collect_verified(late_sales, "false") == [
        (0, NOON - verification_window),
        (1, NOON),
        (2, NOON + epsilon),
        (3, NOON + epsilon),
    ]

"""Edge-case tests for analytics and audit queries, with hand-computed results. All personal data is synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse import schemas
from tallyhouse.analytics import queries as analytics
from tallyhouse.catalog import queries as catalog
from tallyhouse.cleaning import queries as cleaning
from tallyhouse.quality import queries as quality
from tests.helpers import create_df, collect_sorted_tuples
from tests.sample_feeds import CUSTOMERS

DAY = date(2024, 6, 30)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        for name, rows in tables.items():
            create_df(spark, getattr(schemas, name.upper()), rows).coalesce(
                1
            ).write.parquet(f"{tmp_path}/{name}.parquet")
        return query(spark, str(tmp_path))

    return run_query


def make_sale(
    seq,
    sale_id=None,
    customer="C",
    product="P",
    day=DAY,
    quantity=1,
    amount=1,
    batch=DAY,
):
    timestamp = datetime(day.year, day.month, day.day, 23, 59)
    return (
        seq,
        batch,
        sale_id or f"S{seq}",
        customer,
        product,
        timestamp,
        quantity,
        amount,
    )


def test_tied_customers_get_equal_rfm_scores(run):
    sales = [
        make_sale(n, customer=customer_id, amount=amount)
        for n, (customer_id, amount) in enumerate(zip("ABCDE", (1, 5, 5, 5, 4)))
    ]
    sales += [
        make_sale(8, customer="E", amount=5),
        make_sale(9, "S0", "A", day=DAY - timedelta(1)),
    ]
    segments = run(analytics.customer_rfm_segments, staged_sales=sales)
    scores = collect_sorted_tuples(
        segments, "customer_id", "r_score", "f_score", "m_score"
    )
    assert scores == [
        ("A", 1, 1, 1),
        ("B", 2, 1, 2),
        ("C", 2, 1, 2),
        ("D", 2, 1, 2),
        ("E", 2, 5, 5),
    ]


def test_month_close_includes_batch_from_first_day_of_next_month(run):
    july_1 = date(2024, 7, 1)
    july_2 = date(2024, 7, 2)
    sales = [
        make_sale(1, amount=10, batch=july_1),
        make_sale(2, amount=3, batch=july_2),
        make_sale(3, "S1", day=july_1, batch=july_2),
    ]
    assert collect_sorted_tuples(
        run(analytics.monthly_restatement, staged_sales=sales)
    ) == [
        (date(2024, 6, 1), 1, 10, 1, 3, -7),
        (july_1, 1, 1, 1, 1, 0),
    ]


def test_product_after_exactly_80_percent_cumulative_revenue_is_class_b(run):
    order_items = [(n, 1, n, 1, price, price) for n, price in enumerate((5, 80, 15, 0))]
    classes = collect_sorted_tuples(
        run(analytics.product_abc_classes, shop_order_items=order_items),
        "place",
        "product_id",
        "abc_class",
    )
    assert classes == [(1, 1, "A"), (2, 2, "B"), (3, 0, "C")]


def test_stock_cover_window_includes_day_90_and_excludes_day_91(run):
    orders = [
        (days_ago, 1, DAY - timedelta(days_ago), 0, None, None)
        for days_ago in (0, 89, 90)
    ]
    order_items = [
        (1, 89, 1, 3, 1, 3),
        (2, 90, 1, 100, 1, 100),
        (3, 90, 2, 1, 1, 1),
        (4, 7, 1, 100, 1, 100),
    ]
    products = [(1, "a", "c", 2, 6), (2, "b", "c", 2, None)]
    assert collect_sorted_tuples(
        run(
            analytics.stock_cover,
            shop_products=products,
            shop_orders=orders,
            shop_order_items=order_items,
        )
    ) == [
        (1, 6, 3, 180, 12, DAY - timedelta(89)),
        (2, 0, 0, None, 0, DAY - timedelta(90)),
    ]


def test_cohorts_use_calendar_months(run):
    purchases = [
        (1, date(2023, 12, 31)),
        (1, date(2024, 1, 1)),
        (1, date(2024, 1, 31)),
        (2, date(2023, 12, 1)),
    ]
    orders = [
        (n, customer_id, order_date, 2, None, None)
        for n, (customer_id, order_date) in enumerate(purchases)
    ]
    cohorts = collect_sorted_tuples(run(analytics.cohort_retention, shop_orders=orders))
    assert cohorts == [
        (date(2023, 12, 1), 0, 2, 2, 1, 4),
        (date(2023, 12, 1), 1, 1, 2, 0.5, 4),
    ]


def test_revenue_bridge_separates_volume_price_and_assortment_effects(run):
    sales_by_year = {
        2021: [("kept", 9, 9)],
        2023: [("kept", 2, 20), ("lost", 1, 7)],
        2024: [("kept", 3, 36), ("new", 1, 5)],
    }
    rows = [
        (year, *line) for year, lines in sales_by_year.items() for line in lines
    ] + [(2024, "refund", -1, -2)]
    sales = [
        make_sale(n, None, "C", product_id, date(year, 1, 1), *measures)
        for n, (year, product_id, *measures) in enumerate(rows)
    ]
    bridge = run(analytics.revenue_bridge, staged_sales=sales, staged_products=[])
    assert collect_sorted_tuples(bridge) == [(2024, None, 27, 39, 10, 6, 5, -7, -2)]


def test_reconciliation_flags_one_cent_difference(run):
    orders = [(n, 1, DAY, 5, None, None) for n in (1, 2, 3)]
    order_items = [
        (1, 1, 1, 1, 5, 5),
        (2, 2, 1, 1, 5, Decimal("4.99")),
        (3, 4, 1, 1, 2, 2),
    ]
    issues = run(
        quality.order_total_reconciliation,
        shop_orders=orders,
        shop_order_items=order_items,
    )
    expected = [(2, "mismatch", 0.01), (3, "no_lines", 5), (4, "no_header", -2)]
    assert collect_sorted_tuples(issues, "order_id", "issue", "difference") == expected


def test_orphan_facts_exclude_superseded_sales(run):
    sales = [make_sale(1, customer="gone"), make_sale(2, "S1", "C ", amount=4)]
    dimensions = {
        "staged_customers": [(1, DAY, "C", *[None] * 5)],
        "staged_products": [(1, DAY, "P", *[None] * 5)],
    }
    assert collect_sorted_tuples(
        run(quality.orphan_facts, staged_sales=sales, **dimensions)
    ) == [("customer", "C ", 1, 4, DAY, DAY)]


def test_all_25_audit_rules_detect_one_violation_each(run):
    primary_keys = (1, 1, None)
    natural_keys = ("K", "K", None)
    foreign_keys = (1, 1, 9)
    dimension_keys = ("K", "?", None)
    timestamps = (datetime(2024, 1, 1),) * 2 + (None,)
    audit_df = run(
        quality.constraint_audit,
        shop_customers=[
            (pk, "", "", email, None, None, None)
            for pk, email in zip(primary_keys, natural_keys)
        ],
        shop_products=[
            (pk, name, "c", 1, 1) for pk, name in zip(primary_keys, natural_keys)
        ],
        shop_orders=[
            (pk, fk, DAY, 1, None, None) for pk, fk in zip(primary_keys, foreign_keys)
        ],
        shop_order_items=[
            (pk, fk, fk, 1, 1, 1) for pk, fk in zip(primary_keys, foreign_keys)
        ],
        staged_customers=[
            (n, DAY, key, *[None] * 5) for n, key in enumerate(natural_keys)
        ],
        staged_products=[
            (n, DAY, key, *[None] * 5) for n, key in enumerate(natural_keys)
        ],
        staged_sales=[
            (0, DAY, key, fk, fk, ts, 1, 1)
            for key, fk, ts in zip(natural_keys, dimension_keys, timestamps)
        ],
    )
    assert (
        collect_sorted_tuples(audit_df, "checked_rows", "violations") == [(3, 1)] * 25
    )
    assert collect_sorted_tuples(audit_df.groupBy("rule").count()) == [
        ("foreign_key", 5),
        ("not_null", 11),
        ("unique", 9),
    ]


def test_functional_dependencies_report_minimum_rows_to_remove(run):
    pairs = [("P1", "a"), ("P1 ", "a"), ("P1", "b"), ("P2", "b"), ("P3", "NA")]
    products = [(n, *pair, None, None, None) for n, pair in enumerate(pairs)]
    dependencies = run(
        quality.feed_dependencies, customers_raw=[], products_raw=products, sales_raw=[]
    ).collect()
    assert len(dependencies) == 104 and sorted(
        row[1:] for row in dependencies if row.checked_rows
    ) == [
        ("product_id", "product_name", 4, 2, 1, 1),
        ("product_name", "product_id", 4, 2, 1, 1),
    ]


def test_substitutes_are_strictly_cheaper_in_stock_and_well_rated(run):
    products = [
        ("gone", 9, None, 1),
        ("same", 9, 1, 5),
        ("poor", 8, 1, 3),
        ("b", 7, 1, 4),
        ("a", 7, 1, 5),
    ]
    products += [("out", 6, 0, 5), ("c", 0, 1, 4), ("d", -1, 1, 4)]
    documents = [
        (n, product_id, None, "Toys", price, stock, None, [(None, rating, None, None)])
        for n, (product_id, price, stock, rating) in enumerate(products)
    ]
    substitutes_df = run(catalog.catalog_substitutes, product_catalog=documents)
    actual = collect_sorted_tuples(
        substitutes_df, "product_id", "place", "substitute_id"
    )
    assert actual == [
        ("gone", 1, "a"),
        ("gone", 2, "b"),
        ("gone", 3, "c"),
        ("out", 1, "c"),
        ("out", 2, "d"),
    ]


def test_fill_emails_preserves_row_count(run):
    emails = collect_sorted_tuples(
        run(
            cleaning.fill_emails,
            customers_raw=[(n, *row) for n, row in enumerate(CUSTOMERS)],
        )
    )
    assert len(emails) == len(CUSTOMERS)
    assert [row[2] for row in emails[4:6]] == [
        "unknown+row4@example.com",
        "unknown+row5@example.com",
    ]

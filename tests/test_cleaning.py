"""Tests for cleaning the sample feeds, with hand-computed expected results. All contact details are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.cleaning.customers import clean_customers
from tallyhouse.cleaning.feeds import clean_feeds, validate_feeds
from tallyhouse.cleaning.products import deduplicate_products
from tallyhouse.cleaning.rules import CleaningRules
from tallyhouse.cleaning.sales import derive_order_items, derive_orders
from tallyhouse.quality.report import quality_report
from tallyhouse.schemas import CUSTOMERS_RAW
from tests.helpers import feed, collect_sorted_tuples
from tests.sample_feeds import create_raw_feeds


@pytest.fixture(scope="module")
def raw(spark):
    return create_raw_feeds(spark)


@pytest.fixture(scope="module")
def clean(raw):
    return clean_feeds(raw)


def test_customers_are_unique_by_email_or_placeholder(clean):
    assert collect_sorted_tuples(
        clean.customers,
        "email",
        "customer_id",
        "first_name",
        "phone",
        "registration_date",
    ) == [
        ("ASHA@example.com", "C1", "Asha", None, None),
        ("asha@example.com", "C1", "Asha", "+91-9000000001", date(2023, 1, 15)),
        ("unknown+C2@example.com", "C2", "Dev", None, None),
        ("unknown+row4@example.com", " ", "No", None, None),
    ]


def test_median_price_includes_dropped_duplicates(clean):
    assert collect_sorted_tuples(
        clean.products, "product_name", "category", "price", "stock_quantity"
    ) == [
        ("Atlas", "Unknown", 20, -2),
        ("Kettle", "Home-Decor", 10, 5),
        ("Kettle XL", "Toys", 9000, 1),
        ("Vase", "Home-Decor", 15, 0),
    ]


def test_sales_keep_only_valid_first_occurrences(clean):
    assert collect_sorted_tuples(
        clean.sales, "transaction_id", "transaction_date", "status", "subtotal"
    ) == [
        ("T10", date(2024, 1, 31), "Cancelled", Decimal("0.12")),
        ("T6", date(2024, 1, 25), "Completed", -5),
        ("T9", date(2024, 5, 6), None, 26100),
    ]


def test_quality_report_metrics(raw):
    assert dict(
        collect_sorted_tuples(
            quality_report(raw, validate_feeds(raw)), "metric", "value"
        )
    ) == {
        "customers_processed": 7,
        "customers_exact_dupes_removed": 2,
        "customers_missing_emails_filled": 3,
        "customers_missing_emails_actual": 2,
        "customers_loaded": 4,
        "products_processed": 5,
        "products_missing_price_imputed": 2,
        "products_missing_stock_defaulted": 1,
        "products_loaded": 4,
        "sales_processed": 10,
        "sales_dupes_removed": 2,
        "sales_fk_missing_dropped": 7,
        "sales_invalid_dropped": 5,
        "orders_to_load": 3,
        "order_items_to_load": 3,
    }


def test_orders_aggregate_all_line_items(raw):
    orders = derive_orders(derive_order_items(raw.sales)).filter(
        "transaction_id = 'T9'"
    )
    assert collect_sorted_tuples(orders, "line_count", "total_amount") == [(2, 26115)]


def test_custom_cleaning_rules_are_applied_and_validated(spark, raw):
    rules = CleaningRules(
        "44", "shop.test", free_form_dates=True, category_aliases={"Home-Decor": "DIY"}
    )
    customers = feed(
        spark,
        CUSTOMERS_RAW,
        [("C1", "A", "B", None, "+44 7700 900001", None, "3 May 2021")],
    )
    assert collect_sorted_tuples(
        clean_customers(customers, rules), "email", "phone", "registration_date"
    ) == [("unknown+C1@shop.test", "+44-7700900001", date(2021, 5, 3))]
    assert set(
        collect_sorted_tuples(deduplicate_products(raw.products, rules), "category")
    ) == {("DIY",), ("Toys",), ("Unknown",)}
    with pytest.raises(ValueError):
        CleaningRules("+44")

"""Test report boundary conditions, predicate pushdown and column pruning."""

from datetime import date
from decimal import Decimal

from tallyhouse.catalog import queries as catalog_queries
from tallyhouse.cleaning import queries as cleaning_queries
from tallyhouse.shop import queries as shop_queries
from tallyhouse.shop import reports as shop
from tallyhouse.warehouse import queries as warehouse_queries
from tallyhouse.warehouse import reports as warehouse
from tests.helpers import create_df, get_physical_plan, collect_sorted_tuples

ORDER_LINE_SCHEMA = (
    "order_id int, product_id int, quantity int, unit_price decimal(18,4)"
)
FACT_SCHEMA = "customer_id string, product_id string, quantity int, amount int"


def test_spend_and_revenue_thresholds_are_exclusive(spark):
    customer_rows = [(key, "A", "", str(key)) for key in (1, 2, 3)]
    customers = create_df(
        spark,
        "customer_id int, first_name string, last_name string, email string",
        customer_rows,
    )
    orders = create_df(
        spark,
        "order_id int, customer_id int",
        [(1, 1), (2, 1), (3, 2), (4, 2), (5, 3), (6, 3)],
    )
    prices = [
        (1, 1, "2500"),
        (2, 1, "2500"),
        (3, 2, "2500"),
        (4, 2, "2500.0001"),
        (5, 1, "5000"),
        (5, 2, "5000"),
    ]
    lines = create_df(
        spark,
        ORDER_LINE_SCHEMA,
        [(order, product, 1, Decimal(price)) for order, product, price in prices],
    )
    products = create_df(
        spark, "product_id int, category string", [(1, "at"), (2, "above")]
    )
    assert collect_sorted_tuples(
        shop.customer_purchase_history(customers, orders, lines)
    ) == [("A ", "2", 2, Decimal("5000.0001"))]
    assert collect_sorted_tuples(shop.category_sales(products, lines)) == [
        ("above", 1, 3, Decimal("10000.0001"))
    ]


def test_monthly_trend_covers_one_year_in_calendar_order(spark):
    days = [date(2022, 12, 31), date(2023, 12, 31), date(2023, 1, 1), date(2024, 1, 1)]
    orders = create_df(spark, "order_id int, order_date date", enumerate(days))
    lines = create_df(
        spark, ORDER_LINE_SCHEMA, [(order, 1, order, Decimal(10)) for order in range(4)]
    )
    assert shop.monthly_sales_trend(orders, lines, 2023).collect() == [
        ("January", 1, 20, 20),
        ("December", 1, 10, 30),
    ]


def test_revenue_handles_unmatched_products_and_price_band_boundaries(spark):
    facts = create_df(
        spark,
        FACT_SCHEMA,
        [("C", key, 1, amount) for key, amount in zip("abcx", (1, 2, 4, 8))],
    )
    product_rows = [("a", "Toys", 999.99), ("b", "Toys", 1000.0), ("c", None, 10000.0)]
    products = create_df(
        spark, "product_id string, category string, price double", product_rows
    )
    assert warehouse.category_revenue(facts, products).collect() == [
        (None, 1, 2, 12),
        ("Toys", 2, 2, 3),
    ]
    bands = warehouse.price_band_revenue(facts, products)
    assert bands.collect() == [(">= 10k", 1, 4), ("1k–5k", 1, 2), ("< 1k", 1, 1)]


def test_top_customers_breaks_ties_by_id_and_keeps_unmatched_customers(spark):
    facts = create_df(
        spark,
        FACT_SCHEMA,
        [("b", "P", 1, 5), ("B", "P", 1, 5), ("a", "P", 1, 5), ("z", "P", 1, 9)],
    )
    customers = create_df(
        spark, "customer_id string, full_name string", [("B", "Known")]
    )
    assert warehouse.top_customers(facts, customers, 2).collect() == [
        ("z", None, 9),
        ("B", "Known", 5),
    ]


def test_filters_are_pushed_down_to_scan(spark, small_dir):
    assert "GreaterThanOrEqual(order_date,2024-01-01)" in get_physical_plan(
        shop_queries.monthly_sales_trend(spark, small_dir)
    )
    assert "EqualTo(category,Electronics), LessThan(price," in get_physical_plan(
        catalog_queries.catalog_find(spark, small_dir)
    )


def test_scans_prune_unused_columns(spark, small_dir):
    plan = get_physical_plan(warehouse_queries.top_customers(spark, small_dir))
    assert (
        "TakeOrderedAndProject" in plan
        and "email" not in plan
        and "quantity" not in plan
    )
    assert "comment_text" not in get_physical_plan(
        catalog_queries.catalog_top_rated(spark, small_dir)
    )
    assert "comment_text" not in get_physical_plan(
        catalog_queries.rating_versus_sales(spark, small_dir)
    )


def test_sales_field_is_parsed_once(spark, small_dir):
    assert (
        get_physical_plan(cleaning_queries.clean_sales(spark, small_dir)).count(
            "$4-$1-$3"
        )
        == 1
    )

"""Denormalized views of the shop tables, for export and inspection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.operators.joins import lookup_join
from tallyhouse.schemas import (
    SHOP_CUSTOMERS,
    SHOP_ORDER_ITEMS,
    SHOP_ORDERS,
    SHOP_PRODUCTS,
)
from tallyhouse.sources.store import Snapshot


def build_order_lines(shop: Snapshot) -> DataFrame:
    """Return each order item with its order header, customer email, and product name, category and list price."""
    lines = lookup_join(
        _lines_with_products(shop),
        _with_customers(shop.read(SHOP_ORDERS), shop),
        ["order_id"],
        "left",
        spread_by="order_item_id",
        census=shop.read(SHOP_ORDER_ITEMS),
    )
    order_columns = (
        "order_id",
        "transaction_id",
        "order_date",
        "status",
        "total_amount",
        "customer_id",
        "email",
    )
    product_columns = ("product_id", "product_name", "category", "list_price")
    return lines.select(
        "order_item_id", *order_columns, *product_columns, "quantity", "unit_price"
    )


def build_order_summaries(shop: Snapshot) -> DataFrame:
    """Return each order with its customer's email and city, line count and total value at list price."""
    totals = (
        _lines_with_products(shop)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum(F.col("quantity") * F.col("list_price")).alias("list_value"),
        )
    )
    columns = (
        "order_id",
        "transaction_id",
        "customer_id",
        "order_date",
        "status",
        "total_amount",
        "email",
        "city",
    )
    metrics = (zero_if_null(name).alias(name) for name in ("line_count", "list_value"))
    # Join email and city last to avoid shuffling them with every order.
    return _with_customers(
        shop.read(SHOP_ORDERS).join(totals, "order_id", "left"), shop
    ).select(*columns, *metrics)


def _with_customers(orders: DataFrame, shop: Snapshot) -> DataFrame:
    customers = shop.read(SHOP_CUSTOMERS).select("customer_id", "email", "city")
    return lookup_join(
        orders,
        customers,
        ["customer_id"],
        "left",
        spread_by="order_id",
        census=shop.read(SHOP_ORDERS),
    )


def _lines_with_products(shop: Snapshot) -> DataFrame:
    products = shop.read(SHOP_PRODUCTS).withColumnRenamed("price", "list_price")
    return lookup_join(
        shop.read(SHOP_ORDER_ITEMS),
        products,
        ["product_id"],
        "left",
        spread_by="order_item_id",
    )

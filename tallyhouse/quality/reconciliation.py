"""Reconciliation checks that find and quantify discrepancies between related datasets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import zero_if_null, truncate_quantity
from tallyhouse.operators.constraints import Rule, foreign_key, not_null, unique
from tallyhouse.schemas import NUMBER
from tallyhouse.shop.loading import CONTACT_COLUMNS


def _primary_key_rules(column: str) -> tuple[Rule, Rule]:
    return not_null(column), unique(column)


DECLARED_RULES: Mapping[str, tuple[Rule, ...]] = {
    "shop_customers": (
        *_primary_key_rules("customer_id"),
        *_primary_key_rules("email"),
    ),
    "shop_products": (
        *_primary_key_rules("product_id"),
        unique("product_name", "category"),
    ),
    "shop_orders": (
        *_primary_key_rules("order_id"),
        foreign_key("customer_id", "shop_customers"),
    ),
    "shop_order_items": (
        *_primary_key_rules("order_item_id"),
        foreign_key("order_id", "shop_orders"),
        foreign_key("product_id", "shop_products"),
    ),
    "staged_customers": _primary_key_rules("customer_id"),
    "staged_products": _primary_key_rules("product_id"),
    "staged_sales": (
        *_primary_key_rules("sale_id"),
        not_null("customer_id"),
        not_null("product_id"),
        not_null("sale_ts"),
        foreign_key("customer_id", "staged_customers"),
        foreign_key("product_id", "staged_products"),
    ),
}


def preview_customer_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Preview an upsert of cleaned customers, returning the action and number of values set to null per email."""
    old, new = F.col("old"), F.col("new")
    contact = F.struct(*CONTACT_COLUMNS)
    joined = existing.select("email", "customer_id", contact.alias("old")).join(
        incoming.select("email", contact.alias("new")), "email", "full"
    )
    changes = {
        name: old.isNotNull() & new.isNotNull() & ~old[name].eqNullSafe(new[name])
        for name in CONTACT_COLUMNS
    }
    action = (
        F.when(old.isNull(), "insert")
        .when(new.isNull(), "untouched")
        .when(old == new, "unchanged")
    )
    return joined.select(
        "email",
        "customer_id",
        action.otherwise("update").alias("action"),
        F.concat_ws(
            ",", *(F.when(changed, name) for name, changed in changes.items())
        ).alias("changed_columns"),
        sum(
            (changed & new[name].isNull()).cast("int")
            for name, changed in changes.items()
        ).alias("erased_values"),
    )


def reconcile_order_totals(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return orders whose total differs from the sum of their line items, or that lack a header or line items."""
    header_total = F.col("total_amount")
    line_total = F.col("line_total")
    totals_by_order = order_items.groupBy("order_id").agg(
        F.sum("subtotal").alias("line_total"), F.count("*").alias("line_count")
    )
    issue = (
        F.when(line_total.isNull(), "no_lines")
        .when(header_total.isNull(), "no_header")
        .otherwise("mismatch")
    )
    return (
        orders.join(totals_by_order, "order_id", "full")
        .filter(~header_total.eqNullSafe(line_total))
        .select(
            "order_id",
            issue.alias("issue"),
            header_total,
            line_total,
            zero_if_null("line_count").alias("line_count"),
            (zero_if_null(header_total) - zero_if_null(line_total)).alias("difference"),
        )
    )


def reconcile_revenue(sales: DataFrame) -> DataFrame:
    """Break down the monthly difference between shop and warehouse revenue for the same cleaned sales.

    The shop multiplies the truncated quantity by the unit price, while the warehouse sums subtotals rounded to two
    decimal places. ``truncation_gap`` and ``rounding_gap`` sum exactly to the difference.
    """
    quantity = F.col("quantity")
    price = F.col("unit_price")
    whole_units = truncate_quantity(quantity).cast(NUMBER)
    return sales.groupBy(month_start("transaction_date").alias("month_start")).agg(
        F.count("*").alias("sale_count"),
        F.sum("subtotal").alias("warehouse_revenue"),
        F.sum(whole_units * price).alias("store_revenue"),
        F.count_if(quantity != whole_units).alias("fractional_sales"),
        F.sum((quantity - whole_units) * price).alias("truncation_gap"),
        F.sum(F.col("subtotal") - quantity * price).alias("rounding_gap"),
    )


def find_orphan_facts(
    facts: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Return customer and product IDs in the facts that have no dimension row, with the affected revenue."""
    dims_by_key = {"customer_id": "customer", "product_id": "product"}
    references = facts.withColumnsRenamed(dims_by_key).unpivot(
        ["date_id", "amount"], list(dims_by_key.values()), "dimension", "missing_id"
    )
    sales_by_key = references.groupBy("dimension", "missing_id").agg(
        F.count("*").alias("sale_count"),
        F.sum("amount").alias("revenue"),
        F.min("date_id").alias("first_day"),
        F.max("date_id").alias("last_day"),
    )
    dimension_keys = dim_customer.select(F.lit("customer"), "customer_id").union(
        dim_product.select(F.lit("product"), "product_id")
    )
    return sales_by_key.join(
        dimension_keys.toDF("dimension", "missing_id"),
        ["dimension", "missing_id"],
        "anti",
    )

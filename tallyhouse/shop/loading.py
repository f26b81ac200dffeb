"""Load cleaned feeds into the shop tables.

The shop does not store the feeds' customer and product codes. Customers are matched on email, products on name
and category, and orders on transaction id, so reloading the same feeds is idempotent.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cleaning.sales import KeyCounts
from tallyhouse.functions.numbers import line_subtotal, truncate_quantity
from tallyhouse.operators.columns import fill_defaults, drop_null_rows
from tallyhouse.operators.dedupe import keep_first, keep_last
from tallyhouse.operators.joins import lookup_join, prefilter_by_keys, sparse_left_join
from tallyhouse.operators.upsert import assign_keys, merge
from tallyhouse.runtime.parallel import run_concurrently
from tallyhouse.runtime.scratch import BULK_CODEC, materialize
from tallyhouse.schemas import (
    SHOP_CUSTOMERS,
    SHOP_ORDER_ITEMS,
    SHOP_ORDERS,
    SHOP_PRODUCTS,
    Table,
)
from tallyhouse.sources.store import Load
from tallyhouse.sources.tables import read_table

NAME_COLUMNS = ("first_name", "last_name")
CONTACT_COLUMNS = ("phone", "city", "registration_date")
DEFAULT_STATUS = "Pending"


def import_tables(load: Load, data_dir: str, tables: Sequence[Table]) -> None:
    """Seed tables missing from the store with Parquet data, such as a legacy database export."""
    import_steps = (
        partial(load.ensure, table, read_table(load.spark, data_dir, table))
        for table in tables
    )
    run_concurrently(load.spark, *import_steps)


def merge_customers(existing: DataFrame, customers: DataFrame) -> DataFrame:
    """Assign surrogate keys to cleaned customers, moving the feed id to ``code``. Existing names are preserved."""
    batch = fill_defaults(
        customers.withColumnRenamed("customer_id", "code"),
        dict.fromkeys(NAME_COLUMNS, ""),
    )
    return merge(SHOP_CUSTOMERS, existing, batch, ["row_no"], keep=NAME_COLUMNS)


def merge_products(existing: DataFrame, products: DataFrame) -> DataFrame:
    """Assign surrogate keys to cleaned products, moving the feed id to ``code``."""
    return merge(
        SHOP_PRODUCTS,
        existing,
        products.withColumnRenamed("product_id", "code"),
        ["row_no"],
    )


def upsert_customers(load: Load, customers: DataFrame) -> DataFrame:
    """Insert new customers and update the contact details of existing ones. Return them with their surrogate keys."""
    return load.write_merge(
        SHOP_CUSTOMERS, merge_customers(load.read(SHOP_CUSTOMERS), customers)
    )


def upsert_products(load: Load, products: DataFrame) -> DataFrame:
    """Insert new products and update the price and stock of existing ones. Return them with their surrogate keys."""
    return load.write_merge(
        SHOP_PRODUCTS, merge_products(load.read(SHOP_PRODUCTS), products)
    )


def dedupe_customers_by_code(customers: DataFrame, code: str) -> DataFrame:
    """Deduplicate cleaned customers by code, keeping the first row in feed order and dropping null codes."""
    return keep_first(drop_null_rows(customers, [code]), [code], "row_no")


def dedupe_products_by_code(products: DataFrame, code: str) -> DataFrame:
    """Deduplicate cleaned products by code, keeping the last row in feed order and dropping null codes."""
    return keep_last(drop_null_rows(products, [code]), [code], "row_no")


def resolve_customer_ids(
    sales: DataFrame, merged_customers: DataFrame, counts: KeyCounts | None = None
) -> DataFrame:
    """Replace customer codes in sales with surrogate keys. Pass the feed's ``counts`` to avoid a scan for hot keys."""
    return _resolve_surrogate_key(
        sales, "customer_id", dedupe_customers_by_code(merged_customers, "code"), counts
    )


def resolve_product_ids(
    sales: DataFrame, merged_products: DataFrame, counts: KeyCounts | None = None
) -> DataFrame:
    """Replace product codes in sales with surrogate keys. Pass the feed's ``counts`` to avoid a scan for hot keys."""
    return _resolve_surrogate_key(
        sales, "product_id", dedupe_products_by_code(merged_products, "code"), counts
    )


def assign_new_order_ids(sales: DataFrame, existing_orders: DataFrame) -> DataFrame:
    """Return the cleaned sales not yet loaded, assigning each an ``order_id`` in transaction id order."""
    existing_ids = prefilter_by_keys(
        existing_orders.select("transaction_id"), sales, ["transaction_id"]
    ).distinct()
    new_sales = sales.join(existing_ids, "transaction_id", "anti")
    return assign_keys(new_sales, existing_orders, "order_id", ["transaction_id"])


def number_judged_sales(sales: DataFrame, existing_orders: DataFrame) -> DataFrame:
    """Assign ids like ``assign_new_order_ids`` to new sales flagged ``is_valid``. Other rows get a null id."""
    # Materialize first, or the filters and the sort's sampling pass would each reparse the feed.
    sales = materialize(sales.drop("subtotal"), codec=BULK_CODEC)
    existing_ids = prefilter_by_keys(
        existing_orders.select("transaction_id"), sales, ["transaction_id"]
    ).distinct()
    if existing_orders.isEmpty():
        flagged = sales.withColumn("is_stored", F.lit(None).cast("boolean"))
    else:
        flagged = sparse_left_join(
            sales, existing_ids.withColumn("is_stored", F.lit(True)), ["transaction_id"]
        )
    is_new = F.col("is_valid") & F.col("is_stored").isNull()
    with_ids = assign_keys(
        flagged, existing_orders, "order_id", [~is_new, "transaction_id"]
    )
    return _with_subtotal(with_ids).withColumn(
        "order_id", F.when(is_new, F.col("order_id"))
    )


def to_order_headers(sales: DataFrame) -> DataFrame:
    """Convert single-item sales to order headers by renaming columns and filling in the default status."""
    renamed = sales.withColumnsRenamed(
        {"transaction_date": "order_date", "subtotal": "total_amount"}
    )
    return fill_defaults(renamed, {"status": DEFAULT_STATUS})


def append_orders(
    load: Load,
    new_sales: DataFrame,
    merged_customers: DataFrame,
    counts: KeyCounts | None = None,
) -> None:
    """Append one order header per new sale. Each sale must already have an ``order_id``."""
    load.append(
        SHOP_ORDERS.with_generated_ids(),
        to_order_headers(resolve_customer_ids(new_sales, merged_customers, counts)),
    )


def append_order_items(
    load: Load,
    new_sales: DataFrame,
    merged_products: DataFrame,
    counts: KeyCounts | None = None,
) -> None:
    """Append one order item per new sale, in feed order. Quantity is truncated after computing the subtotal."""
    resolved = resolve_product_ids(new_sales, merged_products, counts)
    items = resolved.select(
        "row_no", "order_id", "product_id", "quantity", "unit_price"
    )
    with_ids = _with_subtotal(
        assign_keys(items, load.read(SHOP_ORDER_ITEMS), "order_item_id", ["row_no"])
    )
    load.append(
        SHOP_ORDER_ITEMS.with_generated_ids(),
        with_ids.withColumn("quantity", truncate_quantity("quantity")),
    )


def _with_subtotal(sales: DataFrame) -> DataFrame:
    # The subtotal is a sale's widest decimal, so recomputing it is cheaper than carrying it through a sort.
    return sales.withColumn("subtotal", line_subtotal("quantity", "unit_price"))


def _resolve_surrogate_key(
    sales: DataFrame, surrogate: str, lookup: DataFrame, counts: KeyCounts | None
) -> DataFrame:
    source = sales.withColumnRenamed(surrogate, "code")
    key_map = lookup.select("code", surrogate)
    skew_df, weight = (
        (counts[surrogate].withColumnRenamed(surrogate, "code"), "count")
        if counts
        else (source, None)
    )
    return lookup_join(
        source, key_map, ["code"], spread_by="row_no", census=skew_df, weight=weight
    ).drop("code")

"""Upsert the cleaned product feed into the catalog: update prices and stock, and insert new products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.catalog.collection import first_documents
from tallyhouse.operators.joins import sparse_left_join
from tallyhouse.operators.upsert import INSERT, UPDATE, assign_keys
from tallyhouse.runtime.scratch import materialize
from tallyhouse.schemas import CATALOG_PAGES
from tallyhouse.shop.loading import dedupe_products_by_code


def detect_feed_changes(pages: DataFrame, products: DataFrame) -> DataFrame:
    """Return the documents that the feed inserts or updates, with their ``action`` and new values.

    For duplicate product ids, the last feed row is used and the first document is updated. New documents are
    numbered after the existing ones, in feed order.
    """
    renamed = products.withColumnsRenamed(
        {"product_name": "name", "stock_quantity": "stock"}
    )
    feed = dedupe_products_by_code(renamed, "product_id")
    old = F.col("old")
    existing = first_documents(pages).select(
        "product_id", F.struct("doc_no", "price", "stock").alias("old")
    )
    is_unchanged = (
        old.isNotNull()
        & old["price"].eqNullSafe(F.col("price"))
        & old["stock"].eqNullSafe(F.col("stock"))
    )
    changed = materialize(
        feed.join(existing, "product_id", "left").filter(~is_unchanged)
    )
    inserts = assign_keys(changed.filter(old.isNull()), pages, "doc_no", ["row_no"])
    updates = changed.filter(old.isNotNull()).withColumn("doc_no", old["doc_no"])
    action = F.when(old.isNull(), INSERT).otherwise(UPDATE)
    return inserts.unionByName(updates).withColumns(
        {"action": action, "review_offset": F.lit(0).cast("bigint")}
    )


def apply_changes(pages: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the output of ``detect_feed_changes`` and return all pages. Updates change only price and stock."""
    new_values = F.struct("price", "stock").alias("new")
    updates = changes.filter(F.col("action") == UPDATE).select(
        *CATALOG_PAGES.key, new_values
    )
    update_exprs = {
        name: F.nvl2("new", f"new.{name}", name) for name in ("price", "stock")
    }
    updated = sparse_left_join(pages, updates, CATALOG_PAGES.key).withColumns(
        update_exprs
    )
    inserts = changes.filter(F.col("action") == INSERT)
    return CATALOG_PAGES.conform(updated.unionByName(inserts, allowMissingColumns=True))

"""End-to-end queries that run each job on a data directory, write to scratch stores and return the output."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cleaning.rules import CleaningRules
from tallyhouse.operators.columns import cast_decimals_to_double
from tallyhouse.operators.upsert import INSERT, UPDATE
from tallyhouse.plans import catalog, etl, full_run, warehouse
from tallyhouse.plans.thresholds import CatalogThresholds, ShopThresholds
from tallyhouse.runtime.scratch import new_scratch_path
from tallyhouse.schemas import BRANCH_SALES_RAW, PRODUCT_CATALOG, PRODUCTS_RAW
from tallyhouse.sources.documents import read_catalog
from tallyhouse.sources.store import Snapshot, Store
from tallyhouse.sources.tables import read_raw_feeds, read_tables
from tallyhouse.warehouse.queries import BACKFILL_END
from tallyhouse.warehouse.views import denormalize_facts

_PRODUCT_ATTRIBUTES = ("category", "price", "currency", "active")


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse and return all facts with their date, customer and product attributes."""
    snapshot = warehouse.rebuild_warehouse(
        spark, data_dir, new_scratch_path(spark, "warehouse")
    )
    attributes = (
        "year",
        "quarter",
        "month_name",
        "full_name",
        "city",
        *_PRODUCT_ATTRIBUTES,
    )
    return cast_decimals_to_double(denormalize_facts(snapshot, attributes))


def rebuild_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse and return the row count of each table, including the quarantine table."""
    return warehouse.rebuild_warehouse(
        spark, data_dir, new_scratch_path(spark, "warehouse")
    ).row_counts()


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill followed by an incremental refresh and return the warehouse load log."""
    warehouse_dir = new_scratch_path(spark, "warehouse")
    warehouse.refresh_warehouse(spark, data_dir, warehouse_dir, before=BACKFILL_END)
    snapshot = warehouse.refresh_warehouse(spark, data_dir, warehouse_dir)
    return cast_decimals_to_double(
        snapshot.read(warehouse.LOAD_LOG).drop("finished_at")
    )


def feeds_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse from the raw feeds and return all facts with their customer and product attributes."""
    snapshot = warehouse.feeds_to_warehouse(
        read_raw_feeds(spark, data_dir), Store.scratch(spark)
    )
    return cast_decimals_to_double(
        denormalize_facts(
            snapshot, ("full_name", "email", "name", *_PRODUCT_ATTRIBUTES)
        )
    )


def feeds_to_business_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shop from the raw feeds, publish the three business reports and return their key metrics."""
    shop = etl.load_shop(Store.scratch(spark), read_raw_feeds(spark, data_dir))
    published = etl.publish_business_reports(shop, Store.scratch(spark))
    report_exprs = {
        "customer_purchase_history": (
            "'customers'",
            "email",
            "total_orders",
            "total_spent",
            "NULL",
        ),
        "category_sales": (
            "'categories'",
            "category",
            "num_products",
            "total_revenue",
            "NULL",
        ),
        "monthly_sales_trend": (
            "'months'",
            "month_name",
            "total_orders",
            "monthly_revenue",
            "cumulative_revenue",
        ),
    }
    return _union_report_metrics(
        published,
        report_exprs,
        ("report", "label", "item_count", "revenue", "cumulative_revenue"),
    )


def staging_to_warehouse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse, publish the five warehouse reports and return their key metrics."""
    snapshot = warehouse.rebuild_warehouse(
        spark, data_dir, new_scratch_path(spark, "warehouse")
    )
    published = warehouse.publish_warehouse_reports(snapshot, Store.scratch(spark))
    report_exprs = {
        "sales_kpis": ("'all'", "total_orders", "total_revenue"),
        "top_customers": ("customer_id", "NULL", "total_spent"),
        "category_revenue": ("category", "num_products", "total_revenue"),
        "year_to_date_revenue": (
            "concat(year, ' ', month_name)",
            "NULL",
            "cumulative_revenue",
        ),
        "price_band_revenue": ("price_band", "num_products", "revenue"),
    }
    labeled_exprs = {
        report: (f"'{report}'", *exprs) for report, exprs in report_exprs.items()
    }
    return _union_report_metrics(
        published, labeled_exprs, ("report", "label", "item_count", "revenue")
    )


def feeds_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the catalog from the product feed and return every exported document with its upsert action."""
    store = Store.scratch(spark)
    export_dir = new_scratch_path(spark, "export")
    documents, raw_products = read_tables(
        spark, data_dir, PRODUCT_CATALOG, PRODUCTS_RAW
    )
    catalog.replace_catalog(store, documents)
    changes = catalog.refresh_catalog_from_feed(store, raw_products, export_dir)
    sizes = {
        "spec_count": F.array_size(F.map_keys("specs")),
        "review_count": F.array_size("reviews"),
    }
    exported = read_catalog(spark, export_dir).withColumns(
        {name: size.cast("bigint") for name, size in sizes.items()}
    )
    action = F.when(F.col("action") == INSERT, "inserted").when(
        F.col("action") == UPDATE, "updated"
    )
    joined = exported.drop("specs", "reviews").join(changes, "doc_no", "left")
    return cast_decimals_to_double(
        joined.withColumn("action", action.otherwise("unchanged"))
    )


def run_with_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for all three loads and four reports, using branch sales, free-form dates and stricter thresholds."""
    return full_run.run_all(
        spark,
        data_dir,
        new_scratch_path(spark, "run"),
        [BRANCH_SALES_RAW.name],
        CleaningRules(free_form_dates=True, category_aliases={"Men'S Wear": "Fashion"}),
        ShopThresholds(min_orders=3, spent_over=20_000, revenue_over=500_000),
        CatalogThresholds(search_category="Fashion", price_below=3000, min_rating=4.5),
    )


def _union_report_metrics(
    published: Snapshot,
    report_exprs: Mapping[str, Sequence[str]],
    columns: Sequence[str],
) -> DataFrame:
    report_dfs = (
        published.read(report).select(*map(F.expr, exprs))
        for report, exprs in report_exprs.items()
    )
    return cast_decimals_to_double(reduce(DataFrame.union, report_dfs).toDF(*columns))

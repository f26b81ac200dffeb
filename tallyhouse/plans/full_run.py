"""End-to-end run that loads the shop, warehouse and order stream under the same rules, and reports on them."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cleaning.feeds import clean_master_data
from tallyhouse.cleaning.rules import DEFAULT_RULES, CleaningRules
from tallyhouse.cleaning.sales import SalesTriage, triage_sales
from tallyhouse.functions.numbers import total
from tallyhouse.operators.columns import cast_decimals_to_double
from tallyhouse.plans import catalog, etl, warehouse
from tallyhouse.plans.thresholds import CatalogThresholds, ShopThresholds
from tallyhouse.runtime import files
from tallyhouse.runtime.parallel import run_concurrently
from tallyhouse.runtime.scratch import BULK_CODEC, scratch_scope
from tallyhouse.runtime.session import temporary_defaults
from tallyhouse.schemas import (
    DIM_PRODUCT,
    FACT_SALES,
    PRODUCT_CATALOG,
    SALES_RAW,
    SHOP_ORDER_ITEMS,
    SHOP_PRODUCTS,
    Table,
)
from tallyhouse.sources.store import Snapshot, Store
from tallyhouse.sources.tables import Feeds, read_raw_feeds, read_table
from tallyhouse.streaming.shop import STREAMED_ORDERS, stream_orders

# The column to sum for each report's total in the run summary.
_REPORT_TOTALS = {
    "customer_purchase_history": "total_spent",
    "category_sales": "total_revenue",
    "catalog_find": "price",
    "catalog_top_rated": "avg_rating",
}


def run_all(
    spark: SparkSession,
    data_dir: str,
    target_dir: str,
    extra_sales_feeds: Sequence[str] = (),
    rules: CleaningRules = DEFAULT_RULES,
    shop_thresholds: ShopThresholds = ShopThresholds(),
    catalog_thresholds: CatalogThresholds = CatalogThresholds(),
) -> DataFrame:
    """Populate the ``shop``, ``warehouse``, ``orders`` and ``reports`` stores in the new directory ``target_dir``.

    ``extra_sales_feeds`` names additional feeds in ``data_dir``, appended to ``sales_raw`` in order. The result has
    ``row_count`` and ``total`` per load and category, which must reconcile across loads, and per report.
    """
    if files.exists(spark, target_dir):
        raise FileExistsError(f"{target_dir} exists already.")
    raw_feeds = read_raw_feeds(spark, data_dir)
    extra_sales_dfs = (
        read_table(spark, data_dir, Table(name, SALES_RAW.columns))
        for name in extra_sales_feeds
    )
    raw_feeds = raw_feeds._replace(
        sales=reduce(_concat_feeds, extra_sales_dfs, raw_feeds.sales)
    )
    shop_store = Store(spark, f"{target_dir}/shop")
    warehouse_store = Store(spark, f"{target_dir}/warehouse")
    with scratch_scope(spark):
        triage = triage_sales(
            raw_feeds.sales,
            *clean_master_data(raw_feeds.customers, raw_feeds.products, rules),
        )
        shop_snapshot, warehouse_snapshot, orders = run_concurrently(
            spark,
            lambda: etl.load_shop(shop_store, raw_feeds, rules, triage),
            lambda: warehouse.feeds_to_warehouse(
                raw_feeds, warehouse_store, rules=rules, triage=triage
            ),
            lambda: _stream_sales(raw_feeds, target_dir, rules, triage),
        )
    report_store = Store(spark, f"{target_dir}/reports")
    etl.publish_business_reports(shop_snapshot, report_store, shop_thresholds)
    report_snapshot = report_store.publish(
        catalog.build_catalog_reports(
            read_table(spark, data_dir, PRODUCT_CATALOG), catalog_thresholds
        )
    )

    summaries = {
        "run_etl": _aggregate_by_category(
            shop_snapshot, SHOP_ORDER_ITEMS, SHOP_PRODUCTS, "subtotal"
        ),
        "feeds_to_warehouse": _aggregate_by_category(
            warehouse_snapshot, FACT_SALES, DIM_PRODUCT, "amount"
        ),
        "stream_load_orders": orders.groupBy("category").agg(
            *_count_and_total("total_amount")
        ),
    }
    for name, column in _REPORT_TOTALS.items():
        summaries[name] = report_snapshot.read(name).agg(
            F.lit(None).alias("category"), *_count_and_total(column)
        )
    # Cast to double, since a union of high-precision decimals would round them all to the smallest scale.
    summary_dfs = (
        cast_decimals_to_double(df).select(F.lit(job).alias("job"), "*")
        for job, df in summaries.items()
    )
    return reduce(DataFrame.union, summary_dfs)


def _concat_feeds(feed: DataFrame, later: DataFrame) -> DataFrame:
    offset = (
        (feed.agg(F.max("row_no")).first()[0] or 0)
        + 1
        - (later.agg(F.min("row_no")).first()[0] or 0)
    )
    return feed.union(later.withColumn("row_no", F.col("row_no") + offset))


def _stream_sales(
    raw_feeds: Feeds, target_dir: str, rules: CleaningRules, triage: SalesTriage
) -> DataFrame:
    spark = raw_feeds.sales.sparkSession
    landing_dir = f"{target_dir}/inbox"
    store = Store(spark, f"{target_dir}/orders")
    raw_feeds.sales.write.parquet(landing_dir, compression=BULK_CODEC)
    with scratch_scope(spark):
        # AQE does not coalesce streaming state, so an untuned session would keep 200 state stores on a few cores.
        with temporary_defaults(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    spark.sparkContext.defaultParallelism
                )
            },
        ):
            query = stream_orders(
                landing_dir, store, *triage.masters, rules, counts=triage.code_counts
            )
        query.awaitTermination()
    return store.read(STREAMED_ORDERS)


def _aggregate_by_category(
    snapshot: Snapshot, sales: Table, products: Table, amount_col: str
) -> DataFrame:
    product_sales = (
        snapshot.read(sales)
        .groupBy("product_id")
        .agg(*_count_and_total(amount_col))
        .join(snapshot.read(products), "product_id")
    )
    return product_sales.groupBy("category").agg(
        *(F.sum(name).alias(name) for name in ("row_count", "total"))
    )


def _count_and_total(column: str) -> tuple[Column, Column]:
    return F.count("*").alias("row_count"), total(column).alias("total")

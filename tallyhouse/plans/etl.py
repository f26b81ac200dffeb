"""Jobs that load the three CSV feeds into the shop tables and build the business reports from them."""

import logging
from collections.abc import Callable
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cleaning.feeds import clean_master_data, validate_feeds
from tallyhouse.cleaning.rules import DEFAULT_RULES, CleaningRules
from tallyhouse.cleaning.sales import SalesTriage, triage_sales
from tallyhouse.plans.thresholds import ShopThresholds
from tallyhouse.quality.report import QUALITY_REPORT, quality_report, write_report
from tallyhouse.quality.sales import REJECTED_SALES, rejected_sales
from tallyhouse.runtime.parallel import run_concurrently
from tallyhouse.schemas import SHOP_ORDERS, Table
from tallyhouse.shop import loading, reports
from tallyhouse.sources.feeds import read_csv_feeds
from tallyhouse.sources.store import Load, Snapshot, Store
from tallyhouse.sources.tables import SHOP_TABLES, Feeds

log = logging.getLogger(__name__)

MASTERS_WRITTEN = "customers and products written"
ORDERS_WRITTEN = "orders and lines written"


def run_etl(
    spark: SparkSession,
    feed_dir: str,
    store_dir: str,
    report_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
    keep_rejects: bool = False,
    multi_line: bool = True,
    on_progress: Callable[[str], None] = log.info,
) -> DataFrame:
    """Clean the feeds, merge them into the store, and publish and return the quality report.

    Supports both initial and incremental loads. If a feed is missing or a rule is violated, nothing is published.
    With ``keep_rejects``, rejected sales rows are published alongside the report. For ``multi_line``, see
    ``read_feed``.
    """
    store = Store(spark, store_dir)
    report_store = Store(spark, report_dir)
    is_same_store = store.root == report_store.root
    with report_store.load() as report_load, (
        nullcontext(report_load) if is_same_store else store.load()
    ) as shop_load:
        raw_feeds = read_csv_feeds(spark, feed_dir, multi_line)

        def write_quality_outputs(validated_feeds: Feeds) -> None:
            write_report(report_load, quality_report(raw_feeds, validated_feeds, rules))
            if keep_rejects:
                rejected_df = rejected_sales(
                    raw_feeds,
                    validated_feeds._replace(
                        sales=validated_feeds.sales.filter("is_valid")
                    ),
                    rules,
                )
                report_load.replace(
                    Table.like(REJECTED_SALES, rejected_df), rejected_df
                )

        _write_shop(shop_load, raw_feeds, rules, on_progress, write_quality_outputs)
    return report_load.read(QUALITY_REPORT)


def load_shop(
    store: Store,
    raw_feeds: Feeds,
    rules: CleaningRules = DEFAULT_RULES,
    triage: SalesTriage | None = None,
) -> Snapshot:
    """Clean the feeds, upsert the master data, append new orders and their line items, and publish atomically.

    Loads of the same feeds under the same rules may share one ``triage``.
    """
    with store.load() as load:
        _write_shop(load, raw_feeds, rules, log.info, triage=triage)
    return store.snapshot(load.version)


def publish_business_reports(
    shop_snapshot: Snapshot,
    report_store: Store,
    thresholds: ShopThresholds = ShopThresholds(),
) -> Snapshot:
    """Publish the three business reports from a single snapshot of the shop tables."""
    customers, products, orders, order_items = map(shop_snapshot.read, SHOP_TABLES)
    purchase_history = reports.customer_purchase_history(
        customers, orders, order_items, thresholds.min_orders, thresholds.spent_over
    )
    return report_store.publish(
        {
            "customer_purchase_history": purchase_history,
            "category_sales": reports.category_sales(
                products, order_items, thresholds.revenue_over
            ),
            "monthly_sales_trend": reports.monthly_sales_trend(
                orders, order_items, thresholds.year
            ),
        }
    )


def _write_shop(
    load: Load,
    raw_feeds: Feeds,
    rules: CleaningRules,
    on_progress: Callable[[str], None],
    *concurrent_steps: Callable[[Feeds], None],
    triage: SalesTriage | None = None,
) -> None:
    """Upsert the master data, then append new orders and their line items.

    Sales are cleaned as they are written to the table that assigns their ids, which ``concurrent_steps`` may also
    read. They are processed after the master data, so a load that fails at that stage has not needlessly scanned
    or sorted the much larger sales feed.
    """
    clean_customers, clean_products = (
        triage.masters
        if triage
        else clean_master_data(raw_feeds.customers, raw_feeds.products, rules)
    )
    customers, products = run_concurrently(
        load.spark,
        lambda: loading.upsert_customers(load, clean_customers),
        lambda: loading.upsert_products(load, clean_products),
    )
    on_progress(MASTERS_WRITTEN)
    triage = triage or triage_sales(raw_feeds.sales, clean_customers, clean_products)
    validated_feeds = validate_feeds(raw_feeds, rules, triage)
    sales = loading.number_judged_sales(validated_feeds.sales, load.read(SHOP_ORDERS))
    new_sales = sales.filter("order_id IS NOT NULL")
    run_concurrently(
        load.spark,
        lambda: loading.append_orders(load, new_sales, customers, triage.code_counts),
        lambda: loading.append_order_items(
            load, new_sales, products, triage.code_counts
        ),
        *(
            partial(step, validated_feeds._replace(sales=sales))
            for step in concurrent_steps
        ),
    )
    on_progress(ORDERS_WRITTEN)

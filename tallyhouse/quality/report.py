"""Data quality metrics for a single cleaning run."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cleaning.customers import standardize_customers
from tallyhouse.cleaning.products import standardize_products
from tallyhouse.cleaning.rules import DEFAULT_RULES, CleaningRules
from tallyhouse.functions.numbers import total
from tallyhouse.functions.text import trim_to_null
from tallyhouse.schemas import CUSTOMER_FIELDS, Table
from tallyhouse.sources.store import Load
from tallyhouse.sources.tables import Feeds

QUALITY_REPORT = "quality_report"

# Metrics by report section, defined as SQL expressions over the counts computed below.
_METRICS = {
    "customers": {
        "customers_processed": "customer_rows",
        "customers_exact_dupes_removed": "customer_rows - distinct_customer_rows",
        "customers_missing_emails_filled": "without_email + null_emails",
        "customers_missing_emails_actual": "without_email",
        "customers_loaded": "clean_customers",
    },
    "products": {
        "products_processed": "product_rows",
        "products_missing_price_imputed": "without_price",
        "products_missing_stock_defaulted": "without_stock",
        "products_loaded": "clean_products",
    },
    "sales": {
        "sales_processed": "sale_rows",
        "sales_dupes_removed": "repeated_sales",
        "sales_fk_missing_dropped": "sale_rows - clean_sales",
        "sales_invalid_dropped": "sale_rows - clean_sales - repeated_sales",
        "orders_to_load": "clean_sales",
        "order_items_to_load": "clean_sales",
    },
}


def quality_report(
    raw: Feeds, validated: Feeds, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows processed, dropped, imputed and retained, as ``section``, ``metric`` and ``value``.

    ``validated`` comes from ``validate_feeds``, so the sales counts reuse the deduplication done during cleaning.

    Two legacy metrics overcount and are retained so that reports remain comparable over time.
    ``customers_missing_emails_filled`` counts null emails twice, and ``sales_fk_missing_dropped`` includes
    duplicates. ``customers_missing_emails_actual`` and ``sales_invalid_dropped`` are the accurate counts.
    """
    count_dfs = [
        _compute_customer_metrics(raw.customers, rules),
        _compute_product_metrics(raw.products),
        raw.sales.agg(F.count("*").alias("sale_rows")),
        validated.customers.agg(F.count("*").alias("clean_customers")),
        validated.products.agg(F.count("*").alias("clean_products")),
        validated.sales.agg(
            F.count_if("is_valid").alias("clean_sales"),
            F.sum(F.col("copies") - 1).alias("repeated_sales"),
        ),
    ]
    counts = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs)
    metrics = (
        F.struct(
            F.lit(section).alias("section"),
            F.lit(metric).alias("metric"),
            F.expr(formula).alias("value"),
        )
        for section, formulas in _METRICS.items()
        for metric, formula in formulas.items()
    )
    return counts.agg(*(total(name).alias(name) for name in counts.columns)).select(
        F.inline(F.array(*metrics))
    )


def write_report(load: Load, report: DataFrame) -> None:
    """Write the metrics, with a ``created_at`` timestamp, to the report store as part of ``load``."""
    timestamped = report.withColumn("created_at", F.current_timestamp())
    load.replace(Table.like(QUALITY_REPORT, timestamped), timestamped)


def _compute_customer_metrics(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    distinct_customers = (
        standardize_customers(raw, rules).groupBy(*CUSTOMER_FIELDS).count()
    )
    return distinct_customers.agg(
        F.sum("count").alias("customer_rows"),
        F.count("*").alias("distinct_customer_rows"),
        F.count_if(F.col("email").isNull()).alias("null_emails"),
        F.count_if(trim_to_null("email").isNull()).alias("without_email"),
    )


def _compute_product_metrics(raw: DataFrame) -> DataFrame:
    return standardize_products(raw).agg(
        F.count("*").alias("product_rows"),
        F.count_if(F.col("price").isNull()).alias("without_price"),
        F.count_if(F.col("stock_quantity").isNull()).alias("without_stock"),
    )

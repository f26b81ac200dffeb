"""Orchestrate cleaning of the customer, product and sales feeds."""

from pyspark.sql import DataFrame

from tallyhouse.cleaning.customers import clean_customers
from tallyhouse.cleaning.products import clean_products, deduplicate_products
from tallyhouse.cleaning.rules import DEFAULT_RULES, CleaningRules
from tallyhouse.cleaning.sales import SalesTriage, clean_sales, judge_sales
from tallyhouse.runtime.parallel import run_concurrently
from tallyhouse.runtime.scratch import BULK_CODEC, materialize
from tallyhouse.sources.tables import Feeds


def clean_master_data(
    raw_customers: DataFrame,
    raw_products: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
) -> list[DataFrame]:
    """Clean and materialize customers and products concurrently."""
    return run_concurrently(
        raw_customers.sparkSession,
        lambda: materialize(clean_customers(raw_customers, rules)),
        lambda: materialize(clean_products(raw_products, rules)),
    )


def clean_feeds(
    raw: Feeds,
    rules: CleaningRules = DEFAULT_RULES,
    triage: SalesTriage | None = None,
    read_once: bool = False,
) -> Feeds:
    """Clean all three feeds, computing each once. If given, ``triage`` is reused and must be built with the same rules.

    Sales are materialized for jobs that read them repeatedly; set ``read_once`` to skip that write.
    """
    customers, products = (
        triage.masters
        if triage
        else clean_master_data(raw.customers, raw.products, rules)
    )
    sales = clean_sales(raw.sales, customers, products, rules, triage)
    return Feeds(
        customers,
        products,
        sales if read_once else materialize(sales, codec=BULK_CODEC),
    )


def validate_feeds(
    raw: Feeds, rules: CleaningRules = DEFAULT_RULES, triage: SalesTriage | None = None
) -> Feeds:
    """Clean the master data, or reuse it from ``triage``, and build the ``judge_sales`` validation plan against it."""
    customers, products = (
        triage.masters
        if triage
        else clean_master_data(raw.customers, raw.products, rules)
    )
    return Feeds(
        customers, products, judge_sales(raw.sales, customers, products, rules, triage)
    )


def get_valid_master_keys(
    raw: Feeds, rules: CleaningRules = DEFAULT_RULES
) -> list[DataFrame]:
    """Return only the ids of the customer and product rows that remain after cleaning.

    Audits only need the ids, so this lets them skip price imputation.
    """
    return run_concurrently(
        raw.customers.sparkSession,
        lambda: materialize(
            clean_customers(raw.customers, rules).select("customer_id")
        ),
        lambda: materialize(
            deduplicate_products(raw.products, rules).select("product_id")
        ),
    )


def clean_sales_against_master_keys(
    raw: Feeds, rules: CleaningRules = DEFAULT_RULES
) -> Feeds:
    """Clean the sales, validating their foreign keys against ``get_valid_master_keys``."""
    customers, products = get_valid_master_keys(raw, rules)
    return Feeds(
        customers, products, clean_sales(raw.sales, customers, products, rules)
    )

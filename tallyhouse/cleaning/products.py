"""Clean the product feed: deduplicate by name and category, and impute missing prices."""

from pyspark.sql import DataFrame

from tallyhouse.cleaning.rules import DEFAULT_RULES, CleaningRules
from tallyhouse.functions.numbers import zero_if_null, truncate_quantity
from tallyhouse.operators.columns import (
    coerce_numbers,
    fill_defaults,
    nullify_missing_values,
    standardize_categories,
    trim_text,
)
from tallyhouse.operators.dedupe import keep_first
from tallyhouse.operators.medians import impute_median
from tallyhouse.schemas import PRODUCT_FIELDS, SHOP_PRODUCTS


def standardize_products(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Trim the name, standardize the category, and parse price and stock as numbers. No rows are dropped."""
    return (
        nullify_missing_values(raw.select("row_no", *PRODUCT_FIELDS), PRODUCT_FIELDS)
        .transform(trim_text, ["product_name"])
        .transform(fill_defaults, {"product_name": ""})
        .transform(standardize_categories, "category", rules.category_aliases)
        .transform(coerce_numbers, ["price", "stock_quantity"])
    )


def deduplicate_products(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Keep the first standardized row per name and category, without imputation. Sufficient for foreign key checks."""
    return keep_first(standardize_products(raw, rules), SHOP_PRODUCTS.key, "row_no")


def clean_products(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Deduplicate products, then fill missing prices with the category median and missing stock with 0.

    Medians are computed over all priced feed rows, including duplicates. Stock is truncated to whole units.
    """
    standardized = standardize_products(raw, rules)
    imputed = impute_median(
        deduplicate_products(raw, rules),
        "price",
        "category",
        "row_no",
        population=standardized,
    )
    return imputed.withColumn(
        "stock_quantity", zero_if_null(truncate_quantity("stock_quantity"))
    ).drop("price_source")

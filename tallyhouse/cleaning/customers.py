"""Clean the customer feed and deduplicate it by email."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cleaning.rules import DEFAULT_RULES, CleaningRules
from tallyhouse.functions.contacts import placeholder_email
from tallyhouse.functions.text import trim_to_null
from tallyhouse.operators.columns import (
    nullify_missing_values,
    drop_null_rows_without_pushdown,
    standardize_dates,
    standardize_phones,
    trim_text,
)
from tallyhouse.operators.dedupe import dedupe_exact, keep_first
from tallyhouse.operators.ordering import number_rows
from tallyhouse.schemas import CUSTOMER_FIELDS


def standardize_customers(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Trim names and city, and standardize phone and date. No rows are dropped; customer id and email stay untrimmed."""
    return (
        nullify_missing_values(raw.select("row_no", *CUSTOMER_FIELDS), CUSTOMER_FIELDS)
        .transform(trim_text, ["first_name", "last_name", "city"])
        .transform(standardize_phones, "phone", rules.country_code)
        .transform(standardize_dates, "registration_date", rules.free_form_dates)
    )


def fill_emails(
    customers: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Trim emails and fill missing ones with a placeholder derived from the customer id, if present."""
    placeholder = placeholder_email(
        trim_to_null("customer_id"), rules.placeholder_domain
    )
    return customers.withColumn("email", F.coalesce(trim_to_null("email"), placeholder))


def fill_remaining_emails(
    customers: DataFrame, raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """For rows with no email or customer id, derive a placeholder email from the row's index in ``raw``.

    No rows are dropped. The index is computed unless ``raw`` already has a ``row_index`` column.
    """
    anonymous_customers = _add_placeholder_emails(
        customers.filter(F.col("email").isNull()), raw, rules
    )
    return drop_null_rows_without_pushdown(customers, ["email"]).unionByName(
        anonymous_customers
    )


def clean_customers(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Standardize customers and keep the first row per email or placeholder (case-sensitive).

    Exact duplicates with no email or customer id are dropped first; otherwise each would become a separate customer.
    """
    customers = fill_emails(standardize_customers(raw, rules), rules)
    anonymous_customers = _add_placeholder_emails(
        dedupe_exact(customers.filter(F.col("email").isNull()), "row_no"), raw, rules
    )
    return keep_first(
        drop_null_rows_without_pushdown(customers, ["email"]).unionByName(
            anonymous_customers
        ),
        ["email"],
        "row_no",
    )


def _add_placeholder_emails(
    anonymous_customers: DataFrame, raw: DataFrame, rules: CleaningRules
) -> DataFrame:
    if "row_index" not in raw.columns:
        raw = number_rows(raw.select("row_no"), ["row_no"], "row_index", start=0)
    email = placeholder_email(
        F.concat(F.lit("row"), "row_index"), rules.placeholder_domain
    )
    return (
        anonymous_customers.join(raw.select("row_no", "row_index"), "row_no")
        .withColumn("email", email)
        .drop("row_index")
    )

"""Clean the sales feed into one valid row per transaction, with its subtotal."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cleaning.rules import DEFAULT_RULES, CleaningRules
from tallyhouse.functions.numbers import line_subtotal
from tallyhouse.functions.text import missing_as_null, present, trimmed
from tallyhouse.operators.columns import (
    all_not_null,
    coerce_numbers,
    drop_null_rows_without_pushdown,
    standardize_dates,
)
from tallyhouse.operators.dedupe import keep_first, repeated_keys
from tallyhouse.operators.joins import lookup_join, split_by_key_lists
from tallyhouse.runtime.scratch import materialize
from tallyhouse.schemas import SALE_FIELDS

SALE_IDS = ("transaction_id", "customer_id", "product_id")
SALE_VALUES = ("quantity", "unit_price", "transaction_date")

# Maps each foreign key column of a sales feed to its distinct values, including null, and their row ``count``.
KeyCounts = Mapping[str, DataFrame]


class SalesTriage(NamedTuple):
    """Result of ``triage_sales``. ``parts`` holds the suspect sales, the remaining sales and the suspect keys."""

    masters: tuple[DataFrame, DataFrame]
    code_counts: KeyCounts
    parts: tuple[DataFrame, DataFrame, dict[str, DataFrame]]


def normalize_sale_ids(raw: DataFrame) -> DataFrame:
    """Trim the three ID columns, converting missing or blank values to null."""
    return raw.select("row_no", *SALE_FIELDS).withColumns(
        {name: present(name) for name in SALE_IDS}
    )


def cast_sales_columns(
    sales: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Trim the status and parse quantity, price and date. Unparseable values become null."""
    return (
        sales.withColumn("status", trimmed(missing_as_null("status")))
        .transform(coerce_numbers, ["quantity", "unit_price"])
        .transform(standardize_dates, "transaction_date", rules.free_form_dates)
    )


def parse_valid_sales(
    sales: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Cast sales with normalized IDs, drop rows with a null in any field but status, and add ``subtotal``."""
    complete_df = drop_null_rows_without_pushdown(
        cast_sales_columns(sales, rules), SALE_IDS + SALE_VALUES
    )
    return complete_df.withColumn("subtotal", line_subtotal("quantity", "unit_price"))


def filter_foreign_keys(
    sales: DataFrame, parents: Mapping[str, DataFrame], census: DataFrame | None = None
) -> DataFrame:
    """Keep sales whose foreign keys all exist in ``parents``, a mapping of join key to parent table.

    Duplicate parent keys do not fan out rows. ``census`` is a cheaper DataFrame to scan for skewed keys.
    """
    matched_df = sales
    census = sales if census is None else census
    for key, parent in parents.items():
        matched_df = lookup_join(
            matched_df,
            parent.select(key).distinct(),
            [key],
            "semi",
            spread_by="row_no",
            census=census,
        )
    return matched_df.select(*sales.columns)


def find_unmatched_keys(sales: DataFrame, master: DataFrame, code: str) -> DataFrame:
    """Return the distinct values of join key ``code``, including null, that have no match in the master table."""
    master_keys = master.select(code).distinct().withColumn("known", F.lit(True))
    # Avoid an anti join: the optimizer may push it below the ``distinct`` and shuffle every sales row.
    return (
        sales.select(code)
        .distinct()
        .join(master_keys, code, "left")
        .filter(F.col("known").isNull())
        .drop("known")
    )


def triage_sales(
    raw: DataFrame, customers: DataFrame, products: DataFrame
) -> SalesTriage:
    """Count rows per foreign key and split out duplicate or unmatched sales, for reuse across loads.

    Pass the result to ``clean_sales`` or ``judge_sales`` with the same three tables. Downstream joins can also
    use the counts to detect skewed keys.
    """
    masters = {"customer_id": customers, "product_id": products}
    keys_df = normalize_sale_ids(raw).unpivot([], list(masters), "field", "code")
    counts_df = materialize(keys_df.groupBy("field", "code").count())
    counts = {
        key: counts_df.filter(F.col("field") == key).selectExpr(
            f"code AS {key}", "count"
        )
        for key in masters
    }
    return SalesTriage(
        (customers, products), counts, _split_suspect_sales(raw, masters, counts)
    )


def clean_sales(
    raw: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    triage: SalesTriage | None = None,
) -> DataFrame:
    """Keep each transaction's first row if it parses and both foreign keys exist in the cleaned master tables.

    Deduplication runs before validation, so an invalid first row drops the transaction even if a later row is valid.
    """
    masters = {"customer_id": customers, "product_id": products}
    suspect_df, remaining_df, _ = (
        triage.parts if triage else _split_suspect_sales(raw, masters)
    )
    parsed_df = parse_valid_sales(
        keep_first(suspect_df, ["transaction_id"], "row_no", packed=True), rules
    )
    return filter_foreign_keys(parsed_df, masters, census=suspect_df).unionByName(
        parse_valid_sales(remaining_df, rules)
    )


def judge_sales(
    raw: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    triage: SalesTriage | None = None,
) -> DataFrame:
    """Return each transaction's first row with its row count (``copies``) and an ``is_valid`` flag.

    The valid rows match ``clean_sales``. Invalid rows are retained so one pass can feed both a load and its metrics.
    """
    masters = {"customer_id": customers, "product_id": products}
    suspect_df, remaining_df, suspect_keys = (
        triage.parts if triage else _split_suspect_sales(raw, masters)
    )
    first_row = F.min_by(F.struct(*suspect_df.drop("transaction_id").columns), "row_no")
    deduped_df = suspect_df.groupBy("transaction_id").agg(
        first_row.alias("first"), F.count("*").alias("copies")
    )
    flagged_df = deduped_df.select("transaction_id", "first.*", "copies").withColumn(
        "known", all_not_null(masters)
    )
    for key in masters:
        unmatched_keys = suspect_keys[key].withColumn("unmatched", F.lit(True))
        flagged_df = lookup_join(
            flagged_df,
            unmatched_keys,
            [key],
            "left",
            spread_by="row_no",
            census=suspect_df,
        )
        flagged_df = flagged_df.withColumn(
            "known", F.col("known") & F.col("unmatched").isNull()
        ).drop("unmatched")
    typed_df = cast_sales_columns(
        flagged_df.unionByName(
            remaining_df.withColumns({"copies": F.lit(1), "known": F.lit(True)})
        ),
        rules,
    )
    is_valid = F.col("known") & all_not_null(SALE_VALUES)
    return typed_df.withColumns(
        {"subtotal": line_subtotal("quantity", "unit_price"), "is_valid": is_valid}
    ).drop("known")


def derive_order_items(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct parseable line items, with subtotals, from a feed with multiple lines per transaction."""
    return parse_valid_sales(normalize_sale_ids(raw), rules).drop("row_no").distinct()


def derive_orders(order_items: DataFrame) -> DataFrame:
    """Aggregate line items into order headers. Lines that differ in customer, date or status get separate headers."""
    return order_items.groupBy(
        "transaction_id", "customer_id", "transaction_date", "status"
    ).agg(F.count("*").alias("line_count"), F.sum("subtotal").alias("total_amount"))


def _split_suspect_sales(
    raw: DataFrame,
    masters: Mapping[str, DataFrame],
    key_counts: KeyCounts | None = None,
) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """Split out sales with duplicate IDs or unmatched foreign keys, so the rest can be validated without a shuffle."""
    sales = drop_null_rows_without_pushdown(normalize_sale_ids(raw), ["transaction_id"])
    key_sources = key_counts or dict.fromkeys(masters, sales)
    unmatched_keys = {
        key: find_unmatched_keys(key_sources[key], master, key)
        for key, master in masters.items()
    }
    return split_by_key_lists(
        sales,
        {"transaction_id": repeated_keys(sales, ["transaction_id"]), **unmatched_keys},
    )

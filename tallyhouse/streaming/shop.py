"""Streaming ingestion of orders and customers from the raw feeds."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.cleaning.customers import fill_emails, standardize_customers
from tallyhouse.cleaning.rules import DEFAULT_RULES, CleaningRules
from tallyhouse.cleaning.sales import KeyCounts, normalize_sale_ids, parse_valid_sales
from tallyhouse.functions.text import present
from tallyhouse.operators.columns import drop_null_rows_without_pushdown
from tallyhouse.operators.joins import lookup_join, prefilter_by_keys
from tallyhouse.operators.upsert import collapse_batch
from tallyhouse.runtime.parallel import run_concurrently
from tallyhouse.runtime.scratch import materialize
from tallyhouse.schemas import (
    CUSTOMERS_RAW,
    LINE_AMOUNT,
    SALES_RAW,
    SHOP_CUSTOMERS,
    Table,
    text_columns,
)
from tallyhouse.shop import loading
from tallyhouse.sources.store import Load, Store
from tallyhouse.streaming.batches import (
    AVAILABLE_NOW,
    Pace,
    read_parquet_stream,
    start_streaming_load,
)
from tallyhouse.streaming.keys import get_first_seen_rows, with_key_history

STREAMED_ORDERS = Table(
    "streamed_orders",
    {
        **text_columns("transaction_id", "email", "product_name", "category"),
        "order_date": "date",
        "status": "string",
        "total_amount": LINE_AMOUNT,
    },
)
QUARANTINED_CUSTOMERS = Table("quarantined_customers", CUSTOMERS_RAW.columns)


def stream_orders(
    input_dir: str,
    store: Store,
    customers: DataFrame,
    products: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    pace: Pace = AVAILABLE_NOW,
    counts: KeyCounts | None = None,
) -> StreamingQuery:
    """Append each transaction's first raw row as an order, if it is valid and matches the cleaned master data.

    Pass ``counts``, the join key frequencies for the whole input, to avoid scanning each batch for hot keys.
    """
    lookup_tables = {
        "customer_id": materialize(
            loading.dedupe_customers_by_code(customers, "customer_id").select(
                "customer_id", "email"
            )
        ),
        "product_id": materialize(
            loading.dedupe_products_by_code(products, "product_id").select(
                "product_id", "product_name", "category"
            )
        ),
    }

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        valid_df = parse_valid_sales(
            get_first_seen_rows(batch_df, "transaction_id", "row_no"), rules
        )
        for join_key, lookup_df in lookup_tables.items():
            frequency_source, weight_col = (
                (counts[join_key], "count") if counts else (batch_df, None)
            )
            filtered_lookup = prefilter_by_keys(lookup_df, batch_df, [join_key])
            valid_df = lookup_join(
                valid_df,
                filtered_lookup,
                [join_key],
                spread_by="row_no",
                census=frequency_source,
                weight=weight_col,
            )
        load.append(STREAMED_ORDERS, loading.to_order_headers(valid_df))

    stream_df = drop_null_rows_without_pushdown(
        normalize_sale_ids(
            read_parquet_stream(store.spark, input_dir, SALES_RAW, pace)
        ),
        ["transaction_id"],
    )
    return start_streaming_load(
        with_key_history(stream_df, "transaction_id", "row_no"),
        store,
        "orders",
        process_batch,
        pace,
    )


def stream_customers(
    input_dir: str,
    store: Store,
    rules: CleaningRules = DEFAULT_RULES,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert raw rows into the shop's customer table as if applied sequentially, so the last row per email wins.

    Rows with neither an email nor a customer ID cannot be matched later, so they are quarantined.
    """

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        identified_df = drop_null_rows_without_pushdown(
            fill_emails(standardize_customers(batch_df, rules), rules), ["email"]
        )
        deduped_df = collapse_batch(
            identified_df, SHOP_CUSTOMERS.key, loading.CONTACT_COLUMNS, "row_no"
        )
        unidentified_df = batch_df.filter(
            present("email").isNull() & present("customer_id").isNull()
        )
        run_concurrently(
            store.spark,
            lambda: loading.upsert_customers(load, deduped_df),
            lambda: load.append(QUARANTINED_CUSTOMERS, unidentified_df),
        )

    return start_streaming_load(
        read_parquet_stream(store.spark, input_dir, CUSTOMERS_RAW, pace),
        store,
        "customers",
        process_batch,
        pace,
    )

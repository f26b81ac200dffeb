"""Jobs that load the star schema from staging tables or raw feeds and publish the warehouse reports."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cleaning.feeds import clean_feeds
from tallyhouse.cleaning.rules import DEFAULT_RULES, CleaningRules
from tallyhouse.cleaning.sales import SalesTriage
from tallyhouse.functions.numbers import total
from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.operators.upsert import INSERT
from tallyhouse.runtime.parallel import run_concurrently
from tallyhouse.schemas import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, FACT_SALES, Table
from tallyhouse.sources.store import Load, Snapshot, Store
from tallyhouse.sources.tables import STAGED_TABLES, Feeds, read_table
from tallyhouse.warehouse import reports
from tallyhouse.warehouse.gate import validate_staging_batches
from tallyhouse.warehouse.loading import load_star_schema
from tallyhouse.warehouse.staging import stage_feeds

LOAD_LOG = Table(
    "load_log",
    {
        "load_no": "int",
        "table_name": "string",
        **dict.fromkeys(("inserted", "matched", "total_rows"), "bigint"),
        "revenue": "decimal(38,2)",
        "finished_at": "timestamp",
    },
)
STAR_TABLES = (FACT_SALES, DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE)

_LOGGED_TOTALS_BOOKMARK = "load whose logged totals still hold"


def rebuild_warehouse(
    spark: SparkSession, staging_dir: str, warehouse_dir: str, strict: bool = False
) -> Snapshot:
    """Replace the warehouse with a full load of all staging rows.

    Incomplete sales are quarantined and over-length strings are stored untruncated. With ``strict``, both raise.
    """
    store = Store(spark, warehouse_dir)
    with store.load(from_scratch=True) as load:
        load_star_schema(load, _consume_new_batches(load, staging_dir, None, strict))
    return store.snapshot(load.version)


def refresh_warehouse(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str,
    before: date | None = None,
    strict: bool = False,
) -> Snapshot:
    """Incrementally upsert unprocessed staging rows and record the load metrics in ``load_log``.

    Rows are tracked by ``load_seq``, which must increase in arrival order, so late-arriving files for an already
    loaded batch date are also picked up. Batches dated on or after ``before`` are deferred to a later load.
    """
    store = Store(spark, warehouse_dir)
    with store.load() as load:
        previous_totals = [_get_previous_totals(load, table) for table in STAR_TABLES]
        merged = load_star_schema(
            load, _consume_new_batches(load, staging_dir, before, strict)
        )
        changes = (_summarize_changes(name, df) for name, df in merged.items())
        metrics = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            [*changes, *previous_totals],
        )
        log_entries = metrics.groupBy("table_name").agg(
            *(F.sum(name).alias(name) for name in metrics.columns[1:])
        )
        audit_columns = {
            "load_no": F.lit(load.version),
            "finished_at": F.current_timestamp(),
        }
        load.append(LOAD_LOG, log_entries.withColumns(audit_columns))
        load.marks[_LOGGED_TOTALS_BOOKMARK] = load.version
    return store.snapshot(load.version)


def feeds_to_warehouse(
    raw: Feeds,
    store: Store,
    batch_date: date | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    triage: SalesTriage | None = None,
) -> Snapshot:
    """Clean the raw feeds, overwrite the store's staging tables and upsert them into the star schema.

    ``triage`` can be reused across loads with the same feeds and cleaning rules.
    """
    with store.load() as load:
        staged = stage_feeds(
            clean_feeds(raw, rules, triage, read_once=True), batch_date or date.today()
        )
        run_concurrently(
            store.spark,
            *(partial(load.replace, *pair) for pair in zip(STAGED_TABLES, staged)),
        )
        load_star_schema(load, Feeds(*map(load.read, STAGED_TABLES)))
        load.marks.pop(_LOGGED_TOTALS_BOOKMARK, None)
    return store.snapshot(load.version)


def publish_warehouse_reports(warehouse: Snapshot, report_store: Store) -> Snapshot:
    """Publish the five warehouse reports from a single warehouse snapshot."""
    facts, customers, products = map(
        warehouse.read, (FACT_SALES, DIM_CUSTOMER, DIM_PRODUCT)
    )
    return report_store.publish(
        {
            "sales_kpis": reports.sales_kpis(facts),
            "top_customers": reports.top_customers(facts, customers),
            "category_revenue": reports.category_revenue(facts, products),
            "year_to_date_revenue": reports.year_to_date_revenue(facts),
            "price_band_revenue": reports.price_band_revenue(facts, products),
        }
    )


def _consume_new_batches(
    load: Load, staging_dir: str, before: date | None, strict: bool
) -> Feeds:
    def consume_new_rows(table: Table) -> DataFrame:
        # Each bookmark is a high-water mark on ``load_seq`` and ``batch_date``. Bookmarks fully covered by a
        # newer one are dropped, so there is usually just one.
        df = read_table(load.spark, staging_dir, table)
        bookmark_key = f"loaded from {table.name}"
        bookmarks = load.marks.get(bookmark_key, [])
        for last_seq, last_date in bookmarks:
            df = df.filter(
                (F.col("load_seq") > last_seq)
                | (F.col("batch_date") > date.fromisoformat(last_date))
            )
        if before:
            df = df.filter(F.col("batch_date") < before)
        max_seq, max_date = df.agg(
            F.max("load_seq"), F.max("batch_date").cast("string")
        ).first()
        if max_seq is not None:
            load.marks[bookmark_key] = [
                old for old in bookmarks if old[0] > max_seq or old[1] > max_date
            ] + [[max_seq, max_date]]
        return df

    staged = Feeds(
        *run_concurrently(
            load.spark, *(partial(consume_new_rows, table) for table in STAGED_TABLES)
        )
    )
    rejected_batch = (
        strict
        and validate_staging_batches(staged)
        .filter(~F.col("accepted"))
        .orderBy("batch_date", "table_name")
        .first()
    )
    if rejected_batch:
        raise ConstraintViolation(
            f"{rejected_batch.table_name} of {rejected_batch.batch_date} has {rejected_batch.incomplete} incomplete "
            f"and {rejected_batch.too_long} over-long rows."
        )
    return staged


def _get_previous_totals(load: Load, table: Table) -> DataFrame:
    """Return a table's row count and revenue from the latest log entry, recomputing only after an unlogged load."""
    if _LOGGED_TOTALS_BOOKMARK in load.marks:
        is_latest = (F.col("load_no") == load.marks[_LOGGED_TOTALS_BOOKMARK]) & (
            F.col("table_name") == table.name
        )
        return (
            load.read(LOAD_LOG)
            .filter(is_latest)
            .select("table_name", "total_rows", "revenue")
        )
    revenue = total("amount") if table is FACT_SALES else F.lit(None)
    agg_exprs = F.count("*").alias("total_rows"), revenue.alias("revenue")
    return load.read(table).agg(F.lit(table.name).alias("table_name"), *agg_exprs)


def _summarize_changes(table_name: str, merged: DataFrame) -> DataFrame:
    is_insert = F.col("action") == INSERT
    revenue_delta = (
        total("amount") - total("previous.amount")
        if table_name == FACT_SALES.name
        else F.lit(None)
    )
    return merged.agg(
        F.lit(table_name).alias("table_name"),
        F.count_if(is_insert).alias("inserted"),
        F.count_if(~is_insert).alias("matched"),
        F.count_if(is_insert).alias("total_rows"),
        revenue_delta.alias("revenue"),
    )

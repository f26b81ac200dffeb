"""Tests for nightly loads of the star schema."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.plans import warehouse
from tallyhouse.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    QUARANTINED_SALES,
)
from tallyhouse.sources.store import Load, Store
from tallyhouse.sources.tables import STAGED_TABLES, read_staging
from tallyhouse.warehouse.loading import load_star_schema
from tests.helpers import create_df, collect_sorted_tuples
from tests.sample_feeds import create_raw_feeds

MONDAY = date(2024, 4, 1)
TUESDAY = date(2024, 4, 2)
WAREHOUSE_TABLES = (DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE, FACT_SALES, QUARANTINED_SALES)
CUSTOMERS = [
    (1, MONDAY, "C5", "A", None, None, None, "Pune"),
    (2, TUESDAY, "C5", "B", "C", None, None, None),
]
CUSTOMERS += [
    (3, TUESDAY, "C1", None, None, None, None, None),
    (4, TUESDAY, None, "No", "Id", None, None, None),
]
PRODUCTS = [(1, MONDAY, "P1", "Kettle", None, None, None, None)]
SALES = [
    (1, MONDAY, "S1", "C5", "P1", datetime(2024, 3, 31, 23, 59), None, Decimal(10)),
    (2, MONDAY, "S2", "C9", "P9", datetime(2024, 3, 31), Decimal(2), None),
    (3, TUESDAY, "S1", "C5", "P1", datetime(2024, 3, 1), None, Decimal(7)),
    (4, TUESDAY, "S2", None, "P9", datetime(2024, 3, 31), None, Decimal(99)),
    (5, TUESDAY, None, "C5", "P1", datetime(2024, 4, 1), None, Decimal(99)),
]


@pytest.fixture(scope="module")
def staging_dir(spark, tmp_path_factory):
    staging_path = tmp_path_factory.mktemp("staging")
    for table, rows in zip(STAGED_TABLES, (CUSTOMERS, PRODUCTS, SALES)):
        create_df(spark, table, rows).write.parquet(
            f"{staging_path}/{table.name}.parquet"
        )
    return str(staging_path)


def collect_warehouse_tables(snapshot):
    return [collect_sorted_tuples(snapshot.read(table)) for table in WAREHOUSE_TABLES]


def test_refresh_loads_each_batch_exactly_once_after_failure(
    spark, staging_dir, tmp_path, monkeypatch
):
    def simulate_failure(*_):
        raise InterruptedError

    warehouse.refresh_warehouse(spark, staging_dir, tmp_path, before=TUESDAY)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Load, "append", simulate_failure)
        warehouse.refresh_warehouse(spark, staging_dir, tmp_path)
    warehouse.refresh_warehouse(spark, staging_dir, tmp_path)
    snapshot = warehouse.refresh_warehouse(spark, staging_dir, tmp_path)

    customers, products, dates, facts, quarantined = collect_warehouse_tables(snapshot)
    assert customers == [
        (1, "C5", "B C", None, None, None),
        (2, "C1", "", None, None, None),
    ]
    assert products == [(1, "P1", "Kettle", None, 0, "INR", True)]
    assert [row[:2] for row in dates] == [
        (1, date(2024, 3, 31)),
        (2, date(2024, 3, 1)),
        (3, MONDAY),
    ]
    assert facts == [
        (1, "S1", "C5", "P1", date(2024, 3, 1), 1, 7),
        (2, "S2", "C9", "P9", date(2024, 3, 31), 2, 0),
    ]
    assert quarantined == [SALES[3]]
    load_log_df = snapshot.read(warehouse.LOAD_LOG).filter("table_name = 'fact_sales'")
    assert collect_sorted_tuples(
        load_log_df, "load_no", "inserted", "matched", "revenue"
    ) == [(1, 2, 0, 10), (2, 0, 1, 7), (3, 0, 0, 7)]


def test_late_and_out_of_order_rows_are_loaded_exactly_once(spark, tmp_path):
    def stage_and_refresh(*seq_date_pairs, before=None):
        sales = [
            (
                seq,
                batch_date,
                f"S{seq}",
                "C1",
                "P1",
                datetime(2024, 3, 1),
                None,
                Decimal(seq),
            )
            for seq, batch_date in seq_date_pairs
        ]
        for table, rows in zip(STAGED_TABLES, ([], [], sales)):
            create_df(spark, table, rows).write.parquet(
                f"{tmp_path}/{table.name}.parquet", "append"
            )
        snapshot = warehouse.refresh_warehouse(
            spark, str(tmp_path), tmp_path / "star", before
        )
        load_log_df = snapshot.read(warehouse.LOAD_LOG).filter(
            f"table_name = 'fact_sales' AND load_no = {snapshot.version}"
        )
        return collect_sorted_tuples(
            load_log_df, "inserted", "matched", "total_rows", "revenue"
        )

    assert stage_and_refresh(
        (1, MONDAY), (2, TUESDAY), (4, MONDAY), before=TUESDAY
    ) == [(2, 0, 2, 5)]
    assert stage_and_refresh((8, MONDAY)) == [(2, 0, 4, 15)]


def test_rebuild_drops_stale_tables_and_reload_is_idempotent(
    spark, staging_dir, tmp_path
):
    store = Store(spark, tmp_path)
    store.publish({"leftover": spark.range(1)})
    rebuilt = warehouse.rebuild_warehouse(spark, staging_dir, tmp_path)
    assert rebuilt.table_names == sorted(table.name for table in WAREHOUSE_TABLES)
    with store.load() as load:
        load_star_schema(load, read_staging(spark, staging_dir))
    assert collect_warehouse_tables(store.snapshot()) == collect_warehouse_tables(
        rebuilt
    )
    assert store.read(FACT_SALES).inputFiles() == rebuilt.read(FACT_SALES).inputFiles()


def test_strict_load_rejects_batch_with_incomplete_sale(spark, staging_dir, tmp_path):
    warehouse.refresh_warehouse(
        spark, staging_dir, tmp_path, before=TUESDAY, strict=True
    )
    with pytest.raises(
        ConstraintViolation, match="staged_sales of 2024-04-02 has 1 incomplete"
    ):
        warehouse.refresh_warehouse(spark, staging_dir, tmp_path, strict=True)
    assert Store(spark, tmp_path).snapshot().version == 1


def test_feeds_to_warehouse_is_idempotent(spark, tmp_path):
    first_snapshot, second_snapshot = (
        warehouse.feeds_to_warehouse(create_raw_feeds(spark), Store(spark, tmp_path))
        for _ in range(2)
    )
    assert collect_warehouse_tables(first_snapshot) == collect_warehouse_tables(
        second_snapshot
    )
    assert collect_sorted_tuples(
        second_snapshot.read(FACT_SALES), "sale_id", "quantity"
    ) == [("T10", 1), ("T6", -1), ("T9", Decimal("2.9"))]

"""End-to-end CLI tests, from input files to printed output. The review is synthetic."""

import pytest

from tallyhouse import cli
from tallyhouse.schemas import PRODUCT_CATALOG, SALES_RAW
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import RAW_TABLES
from tests.helpers import feed, create_df, collect_sorted_tuples
from tests.sample_feeds import SALES, create_raw_feeds, write_feeds

NONSTANDARD_DATE_SALE = ("T7", "C2", "P3", "2", "3", "5th March 2024", None)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_cli(*args, **options):
        cli.main(
            [
                *args,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )
        return capsys.readouterr().out

    return run_cli


def test_load_shop_build_reports_and_run_ad_hoc_sql(spark, run, tmp_path):
    store = tmp_path / "store"
    reports = tmp_path / "reports"
    assert "sales_processed" in run(
        "load-shop", feeds=write_feeds(tmp_path / "feeds"), store=store, reports=reports
    )
    assert "monthly_sales_trend" in run("report-shop", store=store, reports=reports)
    run(
        "sql",
        "SELECT email, total_spent FROM customer_purchase_history",
        store=reports,
        output=tmp_path / "out",
    )
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "out"))) == [
        ("asha@example.com", 17995)
    ]
    assert "days_of_cover" in run("query", "stock_cover", data=store)


def test_shop_and_warehouse_load_same_sales_with_same_rules(spark, run, tmp_path):
    common_options = {
        "feeds": write_feeds(tmp_path / "feeds", sales=[*SALES, NONSTANDARD_DATE_SALE]),
        "category_aliases": "TOYS=Games",
    }
    run(
        "load-shop",
        "--free-form-dates",
        store=tmp_path / "shop",
        reports=tmp_path / "shop",
        **common_options,
    )
    run(
        "load-warehouse", "--free-form-dates", store=tmp_path / "star", **common_options
    )
    shop = Store(spark, tmp_path / "shop")
    warehouse = Store(spark, tmp_path / "star")
    expected_ids = [("T10",), ("T6",), ("T7",), ("T9",)]
    assert (
        collect_sorted_tuples(shop.read("shop_orders"), "transaction_id")
        == collect_sorted_tuples(warehouse.read("fact_sales"), "sale_id")
        == expected_ids
    )
    for products in (shop.read("shop_products"), warehouse.read("dim_product")):
        assert ("Games",) in collect_sorted_tuples(products, "category")


def test_run_all_applies_rules_to_all_loads_and_thresholds_to_reports(
    spark, run, tmp_path
):
    catalog_rows = [
        (n, f"P{n}", "Ball", "Games", 10 * n, 1, None, [(None, n, None, None)])
        for n in (1, 2, 3)
    ]
    tables = {table.name: df for table, df in zip(RAW_TABLES, create_raw_feeds(spark))}
    tables["branch"] = feed(
        spark, SALES_RAW, [("T9", *NONSTANDARD_DATE_SALE[1:]), NONSTANDARD_DATE_SALE]
    )
    for name, df in {
        **tables,
        PRODUCT_CATALOG.name: create_df(spark, PRODUCT_CATALOG, catalog_rows),
    }.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    paths = {"data": tmp_path, "target": tmp_path / "run", "output": tmp_path / "out"}
    thresholds = {
        "min_orders": 1,
        "spent_over": 6,
        "revenue_over": 0,
        "price_below": 30,
        "min_rating": 2,
    }
    options = {
        "more_sales": "branch",
        "category_aliases": "toys=Games",
        "search_category": "Games",
    }
    run("run-all", "--free-form-dates", **paths, **thresholds, **options)
    expected_sales = [("Games", 1, 26100), ("Home-Decor", 2, 6.12), ("Unknown", 1, -5)]
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "out"))) == [
        ("catalog_find", None, 2, 30),
        ("catalog_top_rated", None, 2, 5),
        ("category_sales", None, 2, 18006.125),
        ("customer_purchase_history", None, 2, 18001.125),
        *(
            (job, *row)
            for job in ("feeds_to_warehouse", "run_etl", "stream_load_orders")
            for row in expected_sales
        ),
    ]


def test_warehouse_refresh_compact_and_report(spark, run, small_dir, tmp_path):
    store = Store(spark, tmp_path / "store")
    run("refresh-warehouse", staging=small_dir, store=store.root, before="2024-01-01")
    assert "fact_sales" in run("refresh-warehouse", staging=small_dir, store=store.root)
    facts = collect_sorted_tuples(store.read("fact_sales"))
    run("compact", store=store.root)
    assert (
        collect_sorted_tuples(
            spark.read.parquet(*store.read("fact_sales").inputFiles())
        )
        == facts
    )
    for query in ("category_revenue", "year_to_date_revenue"):
        assert run("query", query, data=store.root) == run(
            "query", query, data=small_dir
        )
    assert "top_customers" in run(
        "report-warehouse", store=store.root, reports=tmp_path / "reports"
    )


def test_catalog_import_add_review_and_report(run, tmp_path):
    store = tmp_path / "store"
    reports = tmp_path / "reports"
    (tmp_path / "catalog.json").write_text('[{"product_id": "P1", "name": "Kettle"}]')
    run("import-catalog", documents=tmp_path / "catalog.json", store=store)
    run(
        "add-review",
        store=store,
        product="P1",
        reviewer="C1",
        rating=5,
        comment="Boils fast",
    )
    run("report-catalog", store=store, reports=reports)
    assert "Kettle" in run("sql", "SELECT name FROM catalog_top_rated", store=reports)
    assert "Boils fast" in run(
        "sql", "SELECT reviews FROM product_catalog", store=store
    )
    assert "Boils fast" in run("query", "catalog_reviews", data=store)


def test_stream_processes_all_inbox_files(spark, run, small_dir, tmp_path):
    staged_df = spark.read.parquet(f"{small_dir}/staged_sales.parquet")
    staged_df.write.parquet(str(tmp_path / "inbox"))
    run("stream", "staging-quality", inbox=tmp_path / "inbox", store=tmp_path / "store")
    assert str(staged_df.count()) in run(
        "sql", "SELECT sum(processed) FROM staging_quality", store=tmp_path / "store"
    )


def test_queries_are_listed_and_run_by_name(run, small_dir):
    assert "The ten biggest spenders." in run("list-queries")
    assert "total_spent" in run("query", "top_customers", data=small_dir)


def test_usage_errors_exit_with_clear_message(run, small_dir, tmp_path):
    with pytest.raises(SystemExit, match="no query named nonsense"):
        run("query", "nonsense", data=small_dir)
    with pytest.raises(SystemExit, match="Nothing has been loaded"):
        run("report-shop", store=tmp_path / "absent", reports=tmp_path / "reports")
    with pytest.raises(SystemExit, match="needs --data"):
        run("stream", "ratings", inbox=tmp_path, store=tmp_path / "store")

"""Test sketch-based estimates against exact results."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics import queries, sketches
from tallyhouse.functions.sql import present
from tallyhouse.quality.profile import find_heavy_hitters
from tallyhouse.quality.queries import approx_heavy_keys
from tallyhouse.warehouse.sql import STAR_SCHEMA_CTES
from tests.comparison import connect_duckdb
from tests.helpers import collect_sorted_tuples


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, statement):
    return (
        connect_duckdb(data_dir)
        .execute(f"WITH {STAR_SCHEMA_CTES} {statement}")
        .fetchall()
    )


def test_distinct_counts_merge_across_months(spark, data_dir):
    periods = "unnest([strftime(date_id, '%Y-%m'), strftime(date_id, '%Y'), 'all'])"
    metrics = "count(*), sum(amount)::DOUBLE, count(DISTINCT customer_id), count(DISTINCT product_id)"
    expected = run_exact_query(
        data_dir,
        f"SELECT p, {metrics} FROM (SELECT *, {periods} AS p FROM facts) GROUP BY 1 ORDER BY 1",
    )
    for estimate, exact in zip(
        collect_sorted_tuples(queries.approx_sales_kpis(spark, data_dir)),
        expected,
        strict=True,
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.03, abs=1)


def test_distinct_counts_stay_accurate_beyond_sketch_capacity(spark):
    day = F.date_add(F.lit("2024-01-01"), (F.col("id") / 2000).cast("int"))
    facts = spark.range(600_000).select(
        day.alias("date_id"),
        F.lit(1).alias("amount"),
        (F.col("id") % 250_000).alias("customer_id"),
        "id",
    )
    kpis = sketches.compute_period_kpis(
        sketches.monthly_summaries(facts.withColumnRenamed("id", "product_id"))
    )
    estimates = (
        kpis.filter("period = 'all'")
        .select("unique_customers", "unique_products")
        .first()
    )
    assert tuple(estimates) == pytest.approx((250_000, 600_000), rel=0.03)


def test_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    amounts = defaultdict(list)
    for category, amount in run_exact_query(
        data_dir, "SELECT category, amount::DOUBLE FROM categorized"
    ):
        amounts[category].append(amount)
    estimates = queries.approx_amount_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len(amounts)
    for category, percentile, sale_count, amount in estimates:
        group = amounts[category]
        assert sale_count == len(group) and amount in group
        assert 100 * sum(other < amount for other in group) <= (percentile + 0.5) * len(
            group
        )
        assert 100 * sum(other <= amount for other in group) >= (
            percentile - 0.5
        ) * len(group)


def test_heavy_hitters_include_all_frequent_keys_and_exclude_rare_keys(spark, data_dir):
    estimates = approx_heavy_keys(spark, data_dir).collect()
    for column in ("customer_id", "product_id"):
        keys = [
            key
            for (key,) in run_exact_query(
                data_dir, f"SELECT {present(column)} FROM sales_raw"
            )
        ]
        counts = Counter(filter(None, keys))
        heavy_hitters = {
            row.code: row.estimated_rows
            for row in estimates
            if row.column_name == column
        }
        assert {
            key for key, count in counts.items() if count >= 0.005 * len(keys)
        } <= set(heavy_hitters)
        for key, estimate in heavy_hitters.items():
            assert counts[key] >= 0.004 * len(keys) and abs(
                estimate - counts[key]
            ) <= 0.001 * len(keys)


def test_finds_heavy_hitters_at_threshold_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    bucket = F.col("id") % 1000
    key = (
        F.when(bucket < 5, "at")
        .when(bucket < 8, "below")
        .when(bucket < 341, "hot")
        .when(bucket < 400, "NA")
    )
    feed = spark.range(500_000).select(
        key.otherwise(F.col("id").cast("string")).alias("code")
    )
    heavy_hitters = dict(
        collect_sorted_tuples(
            find_heavy_hitters(feed, ["code"]), "code", "estimated_rows"
        )
    )
    assert heavy_hitters == pytest.approx({"at": 2500, "hot": 166_500}, abs=500)

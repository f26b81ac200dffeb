"""Approximate aggregates from fixed-size, mergeable sketches, avoiding the large shuffles that exact results need."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.warehouse.views import with_category

MONTHLY_SUMMARIES = "monthly_summaries"
# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14
# Approximate percentiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000
PERCENTILES = (25, 50, 75, 90, 99)


def monthly_summaries(facts: DataFrame) -> DataFrame:
    """Aggregate to one row per month with exact totals and HyperLogLog sketches of customers and products."""

    def build_hll_sketch(column: str) -> Column:
        # Hash the ids first because the sketch ignores empty strings.
        return F.hll_sketch_agg(F.xxhash64(column), HLL_PRECISION)

    return facts.groupBy(month_start("date_id").alias("month_start")).agg(
        F.count("*").alias("total_orders"),
        F.sum("amount").alias("total_revenue"),
        build_hll_sketch("customer_id").alias("customers"),
        build_hll_sketch("product_id").alias("products"),
    )


def compute_period_kpis(summaries: DataFrame) -> DataFrame:
    """Merge monthly summaries into KPIs per month, per year and for ``all``, without reading the fact table."""
    periods = F.array(
        F.date_format("month_start", "yyyy-MM"),
        F.date_format("month_start", "yyyy"),
        F.lit("all"),
    )
    return (
        summaries.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            F.sum("total_revenue").alias("total_revenue"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "unique_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("products")).alias("unique_products"),
        )
    )


def estimate_amount_quantiles(
    facts: DataFrame, dim_product: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the sale amount per category. Results are observed amounts, not interpolated."""
    amounts = F.percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles], RANK_ACCURACY
    )
    return (
        with_category(facts, dim_product)
        .groupBy("category")
        .agg(
            F.count("*").alias("sale_count"),
            F.map_from_arrays(F.lit(list(percentiles)), amounts).alias("amounts"),
        )
        .select(
            "category", "sale_count", F.explode("amounts").alias("percentile", "amount")
        )
        .select("category", "percentile", "sale_count", "amount")
    )

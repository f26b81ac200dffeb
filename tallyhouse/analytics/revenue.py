"""Revenue analytics: rollups, daily trends, year-over-year bridges and restatements."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import zero_if_null, safe_divide, total
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.runtime.scratch import materialize
from tallyhouse.warehouse.staging import sale_versions, with_calendar
from tallyhouse.warehouse.views import with_category

# Exactly 52 weeks, so year-over-year comparisons fall on the same weekday.
RETAIL_YEAR_DAYS = 364


def compute_revenue_rollup(facts: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Roll up sales, distinct customers and revenue by month, quarter, year and overall, per category and in total."""
    periods = ["year", "quarter", "month"]
    # Pre-aggregate by month, category and customer before the eight grouping sets replicate each row.
    purchases = (
        with_calendar(with_category(facts, dim_product))
        .groupBy(*periods, "category", "customer_id")
        .agg(F.count("*").alias("sales"), F.sum("amount").alias("amount"))
    )
    grouping_sets = [
        periods[:depth] + dims
        for depth in range(len(periods) + 1)
        for dims in (["category"], [])
    ]
    level = F.coalesce(
        *(F.when(F.grouping(period) == 0, period) for period in reversed(periods)),
        F.lit("all"),
    )
    return (
        purchases.groupingSets(grouping_sets, *periods, "category")
        .agg(
            level.alias("period_level"),
            (F.grouping("category") == 1).alias("all_categories"),
            F.sum("sales").alias("sale_count"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("amount").alias("revenue"),
        )
        .select(
            "period_level",
            *periods,
            "all_categories",
            "category",
            "sale_count",
            "customers",
            "revenue",
        )
    )


def compute_daily_revenue_trend(facts: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue per category, with a 7-day moving average and prior-year revenue."""
    daily = materialize(
        with_category(facts, dim_product)
        .groupBy("category", "date_id")
        .agg(F.sum("amount").alias("revenue"))
    )
    date_range = daily.agg(F.sequence(F.min("date_id"), F.max("date_id"))).scalar()
    date_spine = (
        daily.select("category").distinct().select("category", date_range.alias("days"))
    )
    series = null_safe_join(
        date_spine.select("category", F.explode("days").alias("date_id")),
        daily,
        ["category", "date_id"],
        "left",
    )
    # With one row per day, each window partition is bounded by the date range regardless of category size.
    category_window = Window.partitionBy("category").orderBy("date_id")
    rolling_window = category_window.rowsBetween(-6, Window.currentRow)
    return series.withColumn("revenue", zero_if_null("revenue")).withColumns(
        {
            "average_7_days": safe_divide(
                F.sum("revenue").over(rolling_window), F.count("*").over(rolling_window)
            ),
            "revenue_year_before": F.lag("revenue", RETAIL_YEAR_DAYS).over(
                category_window
            ),
        }
    )


def compute_revenue_bridge(facts: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Decompose each category's revenue change between consecutive years with sales into five effects.

    For a product with a positive quantity in both years, ``volume_effect`` is the quantity change at the prior-year
    average price and ``price_effect`` is the remainder. For other products, the entire change goes to
    ``gained_effect``, ``lost_effect`` or, if the quantity is positive in neither year, ``other_effect``.
    """
    totals = F.struct(
        F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount")
    )
    yearly = materialize(
        facts.groupBy("product_id", F.year("date_id").alias("year")).agg(
            totals.alias("sold")
        )
    )
    years = {year for (year,) in yearly.select("year").distinct().collect()}
    prev_year_sales = yearly.select(
        "product_id", (F.col("year") + 1).alias("year"), F.col("sold").alias("previous")
    )
    products = (
        yearly.join(prev_year_sales, ["product_id", "year"], "full")
        .filter(F.col("year").isin([year for year in years if year - 1 in years]))
        .join(dim_product.select("product_id", "category"), "product_id", "left")
    )
    prev_units = zero_if_null("previous.quantity")
    prev_revenue = zero_if_null("previous.amount")
    curr_units = zero_if_null("sold.quantity")
    curr_revenue = zero_if_null("sold.amount")
    was_sold, is_sold = prev_units > 0, curr_units > 0
    volume_effect = safe_divide(curr_units - prev_units, prev_units) * prev_revenue
    effects = {
        "volume_effect": (was_sold & is_sold, volume_effect),
        "price_effect": (
            was_sold & is_sold,
            curr_revenue - prev_revenue - volume_effect,
        ),
        "gained_effect": (~was_sold & is_sold, curr_revenue - prev_revenue),
        "lost_effect": (was_sold & ~is_sold, curr_revenue - prev_revenue),
        "other_effect": (~was_sold & ~is_sold, curr_revenue - prev_revenue),
    }
    return products.groupBy("year", "category").agg(
        F.sum(prev_revenue).alias("previous_revenue"),
        F.sum(curr_revenue).alias("revenue"),
        *(total(F.when(*effect)).alias(name) for name, effect in effects.items()),
    )


def compute_monthly_restatement(staged_sales: DataFrame) -> DataFrame:
    """Compare each month's sales at month-end close with the final figures after later batches.

    A month closes with the batch dated the first day of the following month.
    """
    # Only the latest version per sale, sale month and arrival month can affect the result. Deduplicating
    # first keeps the window partitions small, however often a sale was resent.
    versions = (
        sale_versions(staged_sales)
        .groupBy(
            "sale_id",
            month_start("date_id").alias("month_start"),
            month_start(F.date_sub("batch_date", 1)).alias("known_from"),
        )
        .agg(
            F.max("load_seq").alias("load_seq"),
            F.max_by("amount", "load_seq").alias("amount"),
        )
    )
    # Emit two timeline events per version: its arrival and the close of its sale month.
    events = F.array(
        F.struct(F.col("known_from").alias("moment"), F.lit(False).alias("closing")),
        F.struct(F.col("month_start").alias("moment"), F.lit(True).alias("closing")),
    )
    sale_window = Window.partitionBy("sale_id").orderBy("moment")
    latest_load_seq = F.max(F.when(~F.col("closing"), F.col("load_seq")))
    latest_version_flags = {
        "closed": F.col("load_seq") == latest_load_seq.over(sale_window),
        "final": F.col("load_seq")
        == latest_load_seq.over(
            sale_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        ),
    }
    agg_exprs = []
    for name in latest_version_flags:
        agg_exprs.append(F.count_if(name).alias(f"{name}_sales"))
        agg_exprs.append(
            total(F.when(F.col(name), F.col("amount"))).alias(f"{name}_revenue")
        )
    return (
        versions.select("*", F.inline(events))
        .withColumns(latest_version_flags)
        .filter("closing")
        .groupBy("month_start")
        .agg(*agg_exprs)
        .withColumn("restatement", F.col("final_revenue") - F.col("closed_revenue"))
    )

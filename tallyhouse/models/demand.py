"""Forecast daily demand per category as the product of its recent level and weekly and yearly seasonal factors."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.revenue import RETAIL_YEAR_DAYS
from tallyhouse.functions.numbers import clamp, zero_if_null, total
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.runtime.scratch import materialize
from tallyhouse.warehouse.views import with_category

LEVEL_DAYS = 84
# Smoothing pseudo-counts: at this many sales, the data and the prior have equal weight. With fewer, the prior dominates.
WEEKDAY_PRIOR_SALES = 100
SEASON_PRIOR_SALES = 20
CATEGORY_PRIOR_SALES = 2000
# Cap on the seasonal factor. A larger change indicates a launch or a closure rather than seasonality.
MAX_SEASON = 5.0


def forecast_demand(
    facts: DataFrame, dim_product: DataFrame, start: date, horizon_days: int = 56
) -> DataFrame:
    """Forecast daily units for each known category for ``horizon_days`` from ``start``, using only earlier facts.

    ``actual_quantity`` is the quantity actually sold, included for evaluation. Seasonal factors are estimated from
    sale counts rather than units, so a single bulk order can't distort them.
    """
    if not 0 < horizon_days <= RETAIL_YEAR_DAYS - 7:
        raise ValueError("The forecast must cover between one day and 51 weeks.")
    daily_sales = materialize(
        with_category(facts, dim_product)
        .groupBy("category", F.datediff("date_id", F.lit(start)).alias("day"))
        .agg(F.sum("quantity").alias("quantity"), F.count("*").alias("sales"))
    )
    history = daily_sales.filter(F.col("day") < 0)
    observed_days = -(history.agg(F.min("day")).first()[0] or -1)
    recent_quantity = F.when(
        F.col("day") >= -LEVEL_DAYS, F.col("quantity").cast("double")
    )
    levels = history.groupBy("category").agg(
        (total(recent_quantity) / min(observed_days, LEVEL_DAYS)).alias("level")
    )

    grid = levels.withColumn(
        "day", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
    )
    with_seasonality = _add_seasonal_factor(grid, history, observed_days)
    forecast = (
        F.greatest(F.col("level"), F.lit(0.0))
        * F.col("season")
        * _weekday_factor(history, observed_days)
    )
    return null_safe_join(
        with_seasonality, daily_sales, ["category", "day"], "left"
    ).select(
        "category",
        F.date_add(F.lit(start), "day").alias("date_id"),
        zero_if_null("quantity").alias("actual_quantity"),
        forecast.alias("forecast_quantity"),
    )


def _weekday_factor(history: DataFrame, observed_days: int) -> Column:
    weekday = F.pmod("day", F.lit(7))
    whole_weeks = history.filter(
        F.col("day") >= -min(observed_days // 7 * 7, RETAIL_YEAR_DAYS)
    )
    sales_by_weekday = dict(whole_weeks.groupBy(weekday).agg(F.sum("sales")).collect())
    weights = [sales_by_weekday.get(day, 0) + WEEKDAY_PRIOR_SALES for day in range(7)]
    return F.lit([7 * weight / sum(weights) for weight in weights])[weekday]


def _add_seasonal_factor(
    grid: DataFrame, history: DataFrame, observed_days: int
) -> DataFrame:
    """Add ``season``, the smoothed ratio of each day's centered 7-day sales to baseline weekly sales.

    Both are measured one year earlier. The baseline covers the weeks leading up to the forecast start.
    """
    baseline_days = min(observed_days - RETAIL_YEAR_DAYS, LEVEL_DAYS)
    if baseline_days < 7:
        return grid.withColumn("season", F.lit(1.0))
    last_year = history.withColumn("day", F.col("day") + RETAIL_YEAR_DAYS)
    baseline = (
        last_year.filter(F.col("day").between(-baseline_days, -1))
        .groupBy("category")
        .agg((F.sum("sales") * 7 / baseline_days).alias("usual"))
    )
    rolling = (
        last_year.withColumn(
            "day", F.explode(F.sequence(F.col("day") - 3, F.col("day") + 3))
        )
        .groupBy("category", "day")
        .agg(F.sum("sales").alias("seen"))
    )
    joined = null_safe_join(
        null_safe_join(grid, baseline, ["category"], "left"),
        rolling,
        ["category", "day"],
        "left",
    )
    joined = materialize(joined.fillna(0, ["usual", "seen"]))
    overall_factor = (F.sum("seen") + SEASON_PRIOR_SALES) / (
        F.sum("usual") + SEASON_PRIOR_SALES
    )
    factor = (F.col("seen") + CATEGORY_PRIOR_SALES * F.col("overall")) / (
        F.col("usual") + CATEGORY_PRIOR_SALES
    )
    pooled = joined.groupBy("day").agg(overall_factor.alias("overall"))
    return joined.join(pooled, "day").withColumn(
        "season", clamp(factor, 1 / MAX_SEASON, MAX_SEASON)
    )

"""Customer analytics: RFM segmentation, cohort retention and cancellations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import safe_divide, total
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.medians import compute_value_ranks
from tallyhouse.runtime.scratch import materialize
from tallyhouse.shop.reports import order_status

SCORE_LEVELS = 5


def compute_rfm_metrics(facts: DataFrame) -> DataFrame:
    """Compute ``recency_days`` (relative to the latest sale overall), ``frequency`` and ``monetary`` per customer."""
    customers = materialize(
        facts.groupBy("customer_id").agg(
            F.max("date_id").alias("last_day"),
            F.count("*").alias("frequency"),
            F.sum("amount").alias("monetary"),
        )
    )
    recency = F.datediff(customers.agg(F.max("last_day")).scalar(), "last_day")
    return customers.select(
        "customer_id", recency.alias("recency_days"), "frequency", "monetary"
    )


def compute_rfm_segments(facts: DataFrame) -> DataFrame:
    """Assign each customer quintile scores from 1 to 5 for recency, frequency and monetary value.

    A score is 1 plus the number of quintile thresholds strictly exceeded. Comparing against the twelve exact
    thresholds avoids ranking every customer.
    """
    customers = compute_rfm_metrics(facts)
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    metric_values = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "value"
    )
    scaled_cutoff = F.col("level") * F.col("group_size")
    thresholds = (
        compute_value_ranks(metric_values, ["score"], "value")
        .withColumn("level", F.explode(F.lit(list(range(1, SCORE_LEVELS)))))
        .filter(
            (F.col("below") * SCORE_LEVELS < scaled_cutoff)
            & (scaled_cutoff <= F.col("through") * SCORE_LEVELS)
        )
        .select("score", "value")
        .collect()
    )
    scores = {
        name: sum(
            (
                (metric > row.value).cast("int")
                for row in thresholds
                if row.score == name
            ),
            F.lit(1),
        )
        for name, metric in metrics.items()
    }
    return customers.withColumns(scores)


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first order month."""
    # Pre-aggregate by customer and month so that hot keys, such as a walk-in account, don't skew the window.
    customer_months = orders.groupBy(
        "customer_id", month_start("order_date").alias("month")
    ).agg(F.sum("total_amount").alias("revenue"))
    offset = F.round(F.months_between("month", "cohort_month")).cast("int")
    return (
        customer_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", offset.alias("month_offset"))
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", safe_divide("active_customers", "cohort_size"))
        .select(
            "cohort_month",
            "month_offset",
            "active_customers",
            "cohort_size",
            "retention",
            "revenue",
        )
    )


def compute_order_status_breakdown(
    orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Break down order value per month and city by status: completed, pending, cancelled and other."""
    status = F.col("status")
    known_statuses = ("completed", "pending", "cancelled")
    conditions = {
        **{name: status == name for name in known_statuses},
        "other": ~status.isin(*known_statuses),
    }
    cancelled_count = F.count_if(conditions["cancelled"])
    return (
        lookup_join(
            orders,
            customers.select("customer_id", "city"),
            ["customer_id"],
            "left",
            spread_by="order_id",
        )
        .withColumn("status", order_status())
        .groupBy(month_start("order_date").alias("month_start"), "city")
        .agg(
            F.count("*").alias("order_count"),
            cancelled_count.alias("cancelled_orders"),
            safe_divide(cancelled_count, F.count("*")).alias("cancellation_rate"),
            *(
                total(F.when(cond, F.col("total_amount"))).alias(f"{name}_amount")
                for name, cond in conditions.items()
            ),
        )
    )

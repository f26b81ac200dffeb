"""Product analytics: version history, pricing, rankings and stock cover."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import zero_if_null, safe_divide
from tallyhouse.operators.columns import drop_null_rows
from tallyhouse.operators.dedupe import keep_last, top_per_group
from tallyhouse.operators.joins import lookup_join, null_safe_join
from tallyhouse.operators.ordering import (
    as_of_join,
    next_value,
    previous_value,
    add_running_aggregates,
    sum_so_far,
    sum_to_come,
)
from tallyhouse.runtime.scratch import materialize
from tallyhouse.shop.reports import line_revenue
from tallyhouse.warehouse.staging import product_versions

TRACKED_ATTRIBUTES = ("name", "category", "price", "currency", "active")
CLASS_A_SHARE = Decimal("0.8")
CLASS_B_SHARE = Decimal("0.95")


def build_product_history(staged_products: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with validity ranges, including versions that the dimension load overwrites."""
    snapshots = product_versions(staged_products).select(
        "product_id",
        "load_seq",
        F.col("batch_date").alias("valid_from"),
        F.struct(*TRACKED_ATTRIBUTES).alias("state"),
    )
    with_previous = add_running_aggregates(
        snapshots, ["product_id"], ["load_seq"], before=previous_value("state")
    )
    changes = with_previous.filter(~F.col("state").eqNullSafe(F.col("before"))).drop(
        "before"
    )
    versions = add_running_aggregates(
        changes,
        ["product_id"],
        ["load_seq"],
        version_no=sum_so_far(F.lit(1)),
        valid_to=next_value("valid_from"),
    )
    return versions.select(
        "product_id",
        F.col("version_no").cast("int"),
        "state.*",
        "valid_from",
        "valid_to",
    )


def join_list_prices(facts: DataFrame, staged_products: DataFrame) -> DataFrame:
    """Join each sale to the latest list price loaded as of the sale date, and compute the discount."""
    priced_products = drop_null_rows(staged_products, ["product_id", "price"])
    prices = keep_last(
        priced_products, ["product_id", "batch_date"], "load_seq"
    ).select(
        "product_id",
        F.col("price").alias("list_price"),
        F.col("batch_date").alias("priced_since"),
    )
    sales = facts.select("sale_id", "product_id", "date_id", "quantity", "amount")
    priced_sales = as_of_join(
        sales,
        prices,
        ["product_id"],
        at="date_id",
        since="priced_since",
        row_id="sale_id",
    )
    return priced_sales.withColumn(
        "discount", F.col("quantity") * F.col("list_price") - F.col("amount")
    )


def rank_top_products_per_category(
    facts: DataFrame, dim_product: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` products by revenue per month and category, with their share of category revenue."""
    group_keys = ["month_start", "category"]
    monthly_revenue = materialize(
        facts.groupBy(month_start("date_id").alias("month_start"), "product_id")
        .agg(F.sum("amount").alias("revenue"))
        .join(dim_product.select("product_id", "category"), "product_id", "left")
    )
    top_products = top_per_group(
        monthly_revenue, group_keys, [F.desc("revenue"), "product_id"], top_n
    )
    totals = monthly_revenue.groupBy(*group_keys).agg(
        F.sum("revenue").alias("shelf_revenue")
    )
    share = safe_divide("revenue", "shelf_revenue").alias("category_share")
    return null_safe_join(top_products, totals, group_keys).select(
        *group_keys, "place", "product_id", "revenue", share
    )


def classify_products_abc(order_items: DataFrame) -> DataFrame:
    """Rank products with positive revenue and classify by cumulative share: A (first 80%), B (next 15%), C (rest)."""
    revenues = (
        order_items.groupBy("product_id")
        .agg(F.sum(line_revenue()).alias("revenue"))
        .filter("revenue > 0")
    )
    ranked = add_running_aggregates(
        revenues,
        [],
        [F.desc("revenue"), "product_id"],
        place=sum_so_far(F.lit(1)),
        through=sum_so_far("revenue"),
        rest=sum_to_come("revenue"),
    )
    grand_total = F.col("through") + F.col("rest")
    prior_sum = F.col("through") - F.col("revenue")
    abc_class = F.when(prior_sum < grand_total * CLASS_A_SHARE, "A").when(
        prior_sum < grand_total * CLASS_B_SHARE, "B"
    )
    return ranked.select(
        "product_id",
        "revenue",
        "place",
        safe_divide("through", grand_total).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def stock_cover(
    products: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    lookback_days: int = 90,
) -> DataFrame:
    """Compute days of cover per product from its sales rate over the ``lookback_days`` ending at the latest order."""
    lines = lookup_join(
        order_items,
        orders.select("order_id", "order_date"),
        ["order_id"],
        spread_by="order_item_id",
    )
    age_days = F.datediff(orders.agg(F.max("order_date")).scalar(), "order_date")
    product_sales = (
        lines.withColumn(
            "recent_units", F.when(age_days < lookback_days, F.col("quantity"))
        )
        .groupBy("product_id")
        .agg(
            F.sum("recent_units").alias("units_sold"),
            F.max("order_date").alias("last_sold"),
        )
    )
    stock = zero_if_null("stock_quantity")
    units_sold = zero_if_null("units_sold")
    return products.join(product_sales, "product_id", "left").select(
        "product_id",
        stock.alias("stock_quantity"),
        units_sold.alias("units_sold"),
        F.when(
            units_sold > 0,
            safe_divide(stock.cast("bigint") * lookback_days, units_sold),
        ).alias("days_of_cover"),
        (stock * F.col("price")).alias("stock_value"),
        "last_sold",
    )

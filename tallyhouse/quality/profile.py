"""Data profiling for raw feeds before they are loaded."""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.contacts import standard_phone
from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.numbers import parse_number, total
from tallyhouse.functions.text import missing_as_null, trim_to_null, present
from tallyhouse.operators.columns import drop_null_rows
from tallyhouse.runtime.scratch import materialize

# Per-task sketches are merged into this many groups so that no single task has to merge them all.
NUM_SKETCHES = 512

_COLUMN_PARSERS = (
    (parse_number, ("price", "stock_quantity", "quantity", "unit_price")),
    (parse_date, ("registration_date", "transaction_date")),
    (standard_phone, ("phone",)),
)


def profile_feed(raw: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count missing, blank, padded, distinct and unparseable values, returning one row per field.

    The feed is scanned once, and each distinct value is evaluated once regardless of its frequency.
    """
    value_counts = (
        raw.unpivot([], list(fields), "column_name", "raw")
        .groupBy("column_name", "raw")
        .count()
    )
    # Ensure every field has an output row even if the feed is empty.
    placeholder_rows = raw.sparkSession.range(1).select(
        F.explode(F.lit(list(fields))), F.lit(None), F.lit(0)
    )
    text, value = F.col("text"), F.col("value")
    is_unparseable = F.coalesce(
        *(
            F.when(F.col("column_name").isin(*names), parser(value).isNull())
            for parser, names in _COLUMN_PARSERS
        )
    )

    def count_rows_where(condition: Column, name: str) -> Column:
        return total(F.when(condition, F.col("count"))).alias(name)

    return (
        value_counts.union(placeholder_rows)
        .withColumn("text", missing_as_null("raw"))
        .withColumn("value", trim_to_null(text))
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("total_rows"),
            count_rows_where(text.isNull(), "missing_values"),
            count_rows_where(text.isNotNull() & value.isNull(), "blank_values"),
            count_rows_where(value != text, "padded_values"),
            F.count_distinct(value).alias("distinct_values"),
            F.max(F.when(value.isNotNull(), F.length(text))).alias("max_length"),
            count_rows_where(value.isNotNull() & is_unparseable, "unreadable_values"),
        )
    )


def field_dependencies(raw: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Measure the functional dependency ``determinant`` -> ``dependent`` for every ordered pair of fields.

    Only rows with both values present are checked, and values are compared as trimmed strings. ``violating_rows``
    is the minimum number of rows to remove for the dependency to hold. Value pairs are counted once for both
    directions, and every step pre-aggregates before shuffling, so frequent placeholder values do not cause skew.

    Each pair of fields is aggregated separately to keep per-task aggregation state small. Only repeated value pairs
    are passed downstream: a determinant value with no repeated pair has exactly one consistent row.
    """
    normalized = materialize(
        raw.select(
            *(present(name).alias(f"field_{idx}") for idx, name in enumerate(fields))
        )
    )
    occurrences = normalized.select(
        F.posexplode(F.array(*normalized.columns)).alias("field", "value"),
        *(F.col(name).isNotNull().alias(name) for name in normalized.columns),
        F.lit(None).cast("int").alias("other"),
        F.lit(None).cast("bigint").alias("count"),
    )
    pair_counts = [
        _count_repeated_pairs(normalized, *pair)
        for pair in combinations(range(len(fields)), 2)
    ]
    if pair_counts:
        occurrences = occurrences.unionByName(
            reduce(DataFrame.union, pair_counts), allowMissingColumns=True
        )
    agg_exprs = (
        F.struct(
            F.lit(idx).alias("other"),
            F.count_if(name).alias("rows"),
            F.max(F.when(F.col("other") == idx, F.col("count")).otherwise(1)).alias(
                "agreeing"
            ),
        )
        for idx, name in enumerate(normalized.columns)
    )
    aggregated = (
        drop_null_rows(occurrences, ["value"])
        .groupBy("field", "value")
        .agg(F.array(*agg_exprs).alias("tallies"))
    )
    value_stats = aggregated.select("field", F.inline("tallies")).filter(
        "field != other AND rows > 0"
    )
    # Ensure every pair has an output row even if no input row has both fields populated.
    field_pairs = F.array(
        *(F.struct(F.lit(a), F.lit(b)) for a, b in permutations(range(len(fields)), 2))
    )
    placeholder_rows = raw.sparkSession.range(1).select(
        F.inline(field_pairs), F.lit(None), F.lit(None)
    )
    names = F.lit(list(fields))
    row_count = F.col("rows")
    consistent_count = F.col("agreeing")
    return (
        value_stats.union(placeholder_rows)
        .groupBy(
            names[F.col("field")].alias("determinant"),
            names[F.col("other")].alias("dependent"),
        )
        .agg(
            total(row_count).alias("checked_rows"),
            F.count(row_count).alias("determinant_values"),
            F.count_if(row_count > consistent_count).alias("conflicting_values"),
            total(row_count - consistent_count).alias("violating_rows"),
        )
    )


def find_heavy_hitters(
    raw: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find keys that occur in at least ``min_share`` of the rows, in one pass and without shuffling the raw keys.

    The frequent-items sketch has no false negatives. The error in ``estimated_rows`` is less than 10% of the
    threshold row count, so keys just below the threshold may also be returned.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError("The share must lie between 0.0001 and 1.")
    # Each sketch's overcount, and its undercount from top-k truncation, stay below 5% of ``min_share``.
    top_k = F.lit(math.ceil(20 / min_share))
    max_tracked = F.lit(math.ceil(70 / min_share))
    sketches = materialize(
        raw.select(*columns, (F.spark_partition_id() % NUM_SKETCHES).alias("sketch_no"))
        .groupBy("sketch_no")
        .agg(
            F.count("*").alias("feed_rows"),
            *(
                F.call_function(
                    "approx_top_k", present(name), top_k, max_tracked
                ).alias(name)
                for name in columns
            ),
        )
    )
    min_rows = sketches.agg(F.sum("feed_rows") * min_share * 0.95).scalar()
    return (
        sketches.unpivot([], list(columns), "column_name", "codes")
        .select("column_name", F.inline("codes"))
        .groupBy("column_name", F.col("item").alias("code"))
        .agg(F.sum("count").alias("estimated_rows"))
        .filter(F.col("code").isNotNull() & (F.col("estimated_rows") >= min_rows))
    )


def _count_repeated_pairs(df: DataFrame, left_idx: int, right_idx: int) -> DataFrame:
    """Count the value pairs that occur more than once in two columns, emitting one row per direction."""
    left = df.columns[left_idx]
    right = df.columns[right_idx]
    repeated_pairs = (
        drop_null_rows(df, [left, right])
        .groupBy(left, right)
        .count()
        .filter("count > 1")
    )
    stack_expr = f"stack(2, {left_idx}, {left}, {right_idx}, {right_idx}, {right}, {left_idx}) AS (field, value, other)"
    return repeated_pairs.selectExpr(stack_expr, "count")

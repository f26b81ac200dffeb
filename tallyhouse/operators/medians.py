"""Exact medians and ranks for groups of any size.

Spark's ``median`` holds all distinct values of a group in one task's memory. Counting the values first and
ranking them with range-partitioned running sums keeps memory use independent of group size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import (
    add_running_aggregates,
    sum_so_far,
    sum_to_come,
)
from tallyhouse.runtime.scratch import materialize


def compute_value_ranks(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the rank bounds of each distinct non-null value within its group.

    ``below`` counts the group's rows with a smaller value, ``through`` those with a smaller or equal value,
    and ``group_size`` all those with a non-null value.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    ranked_df = add_running_aggregates(
        value_counts,
        group_cols,
        [value_col],
        through=sum_so_far("count"),
        above=sum_to_come("count"),
    )
    return ranked_df.select(
        *group_cols,
        value_col,
        (F.col("through") - F.col("count")).alias("below"),
        "through",
        (F.col("through") + F.col("above")).alias("group_size"),
    )


def compute_exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's ``median`` and ``group_size``. Even-sized groups average the two middle values, unrounded."""
    is_middle_value = F.col("group_size").between(
        2 * F.col("below"), 2 * F.col("through")
    )
    middle_values = compute_value_ranks(df, group_cols, value_col).filter(
        is_middle_value
    )
    return middle_values.groupBy(*group_cols).agg(
        ((F.min(value_col) + F.max(value_col)) / 2).alias("median"),
        F.max("group_size").alias("group_size"),
    )


def impute_median(
    df: DataFrame,
    value_col: str,
    group_col: str,
    row_id: str,
    population: DataFrame | None = None,
) -> DataFrame:
    """Fill nulls in ``value_col`` with the median per ``group_col``, falling back to the global median.

    Medians are computed from ``population``, which defaults to ``df``. The added ``<value_col>_source`` column
    records where each value came from: ``feed``, the name of the group column, ``global`` or ``none``.
    """
    population = df if population is None else population
    rollup_key = F.explode(F.array_distinct(F.array(F.col(group_col), F.lit(None))))
    medians = compute_exact_medians(
        population.select(rollup_key.alias(group_col), value_col),
        [group_col],
        value_col,
    )
    median = F.col("median").cast(df.schema[value_col].dataType)
    medians = materialize(medians.select(group_col, median.alias("_median")))
    global_median = medians.filter(F.col(group_col).isNull()).select("_median").scalar()
    source = (
        F.when(F.col(value_col).isNotNull(), "feed")
        .when(F.col("_median").isNotNull(), group_col)
        .when(F.col("_overall").isNotNull(), "global")
        .otherwise("none")
    )
    return (
        lookup_join(
            df, medians, [group_col], "left", spread_by=row_id, census=population
        )
        .withColumn("_overall", global_median)
        .withColumns(
            {
                value_col: F.coalesce(value_col, "_median", "_overall"),
                f"{value_col}_source": source,
            }
        )
        .select(*df.columns, f"{value_col}_source")
    )

"""Row numbers and running aggregates without a window over an entire table or group.

A plain window sends each group, or the whole table, to one task. Here the rows are sorted into range partitions
of about equal size, which splits a large group into segments. Each segment is aggregated independently, and its
partial aggregate is carried over to the following segments.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.runtime.scratch import materialize


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    start: int = 1,
    codec: str | None = None,
) -> DataFrame:
    """Add consecutive row numbers from ``start`` as ``output_col``. ``order_by`` must have no ties."""
    partitioned_df = _range_partition_and_sort(df, order_by, codec)
    # Collects only one row per shuffle partition, regardless of table size.
    partition_stats = (
        partitioned_df.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = [0] * (max((stats[0] for stats in partition_stats), default=0) + 1)
    for partition_id, first_position, row_count in sorted(partition_stats):
        offsets[partition_id] = start - first_position
        start += row_count
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        F.col("_range")
    ]
    return partitioned_df.withColumn(output_col, F.col("_place") + offset).drop(
        "_range", "_place"
    )


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate definition. Build one with the functions below and pass it to ``add_running_aggregates``."""

    value: Column
    accumulate: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    backward: bool
    inclusive: bool

    def along(self, position_col: str) -> Column:
        """Return the sort key that orders ``position_col`` in this aggregate's direction."""
        return -F.col(position_col) if self.backward else F.col(position_col)


def sum_so_far(value: ColumnOrName) -> RunningAggregate:
    """Build an aggregate that sums the current row and all preceding rows."""
    return _running_sum(value, backward=False, inclusive=True)


def sum_to_come(value: ColumnOrName) -> RunningAggregate:
    """Build an aggregate that sums all following rows, giving 0 for the last row."""
    return _running_sum(value, backward=True, inclusive=False)


def previous_value(value: ColumnOrName) -> RunningAggregate:
    """Build an aggregate that finds the nearest non-null value before the current row."""
    return _nearest_non_null(value, backward=False)


def next_value(value: ColumnOrName) -> RunningAggregate:
    """Build an aggregate that finds the nearest non-null value after the current row."""
    return _nearest_non_null(value, backward=True)


def add_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group, or over all rows if ``group_cols`` is empty.

    ``order_by`` must have no ties within a group, because tied rows can't be split across range partitions.
    """
    partitioned_df = _range_partition_and_sort(df, [*group_cols, *order_by])
    segment_keys = ["_range", *group_cols]
    partial_aggs = partitioned_df.groupBy(*segment_keys).agg(
        *(
            agg.summarize(agg.value, agg.along("_place")).alias(name)
            for name, agg in columns.items()
        )
    )
    # These windows see only one partial aggregate per partition, even when ``group_cols`` is empty.
    carry_cols = {
        f"_carried_{name}": agg.accumulate(F.col(name)).over(
            _cumulative_window(group_cols, agg.along("_range"), False)
        )
        for name, agg in columns.items()
    }
    # Only groups that cross a partition boundary have a carry-over, leaving at most two rows per partition.
    carry_df = (
        partial_aggs.withColumns(carry_cols)
        .select(*segment_keys, *carry_cols)
        .dropna("all", subset=list(carry_cols))
    )
    result_cols = {
        name: agg.combine(
            agg.accumulate(agg.value).over(
                _cumulative_window(segment_keys, agg.along("_place"), agg.inclusive)
            ),
            F.col(f"_carried_{name}"),
        )
        for name, agg in columns.items()
    }
    joined_df = null_safe_join(
        partitioned_df, F.broadcast(carry_df), segment_keys, "left"
    )
    return joined_df.withColumns(result_cols).drop("_range", "_place", *carry_cols)


def as_of_join(
    df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    at: str,
    since: str,
    row_id: str,
) -> DataFrame:
    """Join each row to the latest history entry for its key with ``since`` <= ``at``.

    ``history_df`` must be unique and non-null on ``keys`` and ``since``. Unmatched rows get nulls.
    Both sides are unioned into one timeline, so the work is linear even for a key that is hot on both sides.
    """
    entry = F.struct(*(name for name in history_df.columns if name not in keys))
    entries = history_df.select(
        *keys, F.col(since).alias("_time"), entry.alias("_entry")
    )
    timeline = df.withColumn("_time", F.col(at)).unionByName(
        entries, allowMissingColumns=True
    )
    is_left_row = F.col("_entry").isNull()
    filled_df = add_running_aggregates(
        timeline, keys, ["_time", is_left_row, row_id], _latest=previous_value("_entry")
    )
    return filled_df.filter(is_left_row).select(*df.columns, "_latest.*")


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName], codec: str | None = None
) -> DataFrame:
    # Range bounds come from a random sample, so materialize the result to give every reader the same partitioning.
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        ),
        codec=codec,
    )


def _cumulative_window(
    partition_by: Sequence[str], sort_key: Column, inclusive: bool
) -> WindowSpec:
    frame_end = Window.currentRow if inclusive else -1
    return (
        Window.partitionBy(*partition_by)
        .orderBy(sort_key)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _running_sum(
    value: ColumnOrName, backward: bool, inclusive: bool
) -> RunningAggregate:
    return RunningAggregate(
        as_column(value),
        accumulate=F.sum,
        summarize=lambda values, _: F.sum(values),
        combine=lambda local_sum, carry: zero_if_null(local_sum) + zero_if_null(carry),
        backward=backward,
        inclusive=inclusive,
    )


def _nearest_non_null(value: ColumnOrName, backward: bool) -> RunningAggregate:
    return RunningAggregate(
        as_column(value),
        accumulate=lambda values: F.last(values, ignorenulls=True),
        summarize=lambda values, sort_key: F.max_by(
            values, F.when(values.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
        backward=backward,
        inclusive=False,
    )

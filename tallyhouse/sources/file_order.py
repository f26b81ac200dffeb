"""Recover record order in text files, which Spark does not preserve but keep-first deduplication requires."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.runtime.scratch import BULK_CODEC, materialize


def number_in_file_order(df: DataFrame, output_col: str) -> DataFrame:
    """Replace ``_metadata`` with ``output_col``, a zero-based row number ordered by file name and position in file.

    ``df`` must come directly from file readers. The text is parsed once, and only the row counts per file split
    are sorted; the records themselves are not shuffled.
    """
    # Decode the URI so that files sort by their real names. Escape "+" first so it is not decoded as a space.
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    split_cols = {"_file": path, "_offset": F.col("_metadata.file_block_start")}
    position_cols = {
        "_source": F.lit(output_col),
        **split_cols,
        "_record": F.monotonically_increasing_id(),
    }
    indexed_df = materialize(
        df.withColumns(position_cols).drop("_metadata"), codec=BULK_CODEC
    )
    split_sizes = indexed_df.groupBy("_source", *split_cols).agg(
        F.min("_record").alias("first"), F.count("*").alias("size")
    )
    # There is one row per file split, so the window and the broadcast are no larger than Spark's own split list.
    # The single-partition window is intentional; the constant key only suppresses Spark's warning about it.
    cumulative_size = F.sum("size").over(
        Window.partitionBy("_source").orderBy(*split_cols)
    )
    row_offsets = split_sizes.select(
        *split_cols, (cumulative_size - F.col("size") - F.col("first")).alias("_shift")
    )
    # Materialize the offsets, or every action on the result would rescan and recount all records.
    joined_df = indexed_df.join(F.broadcast(materialize(row_offsets)), list(split_cols))
    return joined_df.select(
        (F.col("_record") + F.col("_shift")).alias(output_col),
        *df.drop("_metadata").columns
    )

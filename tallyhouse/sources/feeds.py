"""Read UTF-8 CSV feeds with headers as string columns, preserving row order.

Files whose quoted fields may contain line breaks are not splittable, so large feeds should be delivered as
a directory of many files. Feeds known to have no multiline fields can be read with ``multi_line=False``, which
lets Spark split even a single large file across tasks.
"""

import re
from collections.abc import Sequence
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.columns import nullify_missing_values
from tallyhouse.runtime import files
from tallyhouse.runtime.parallel import run_concurrently
from tallyhouse.schemas import Table, ddl, text_columns
from tallyhouse.sources.file_order import number_in_file_order
from tallyhouse.sources.tables import RAW_TABLES, Feeds

CSV_OPTIONS = {
    "escape": '"',
    "encoding": "UTF-8",
    "unescapedQuoteHandling": "RAISE_ERROR",
}

_LINE_ENDS = ("\r", "\r\n", "\n")
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"[ \t]*+|[^",\r][^,\r]*+)?'
_UNFINISHED_FIELDS = rf'(?:{_FIELD}[,\r])*+"{_QUOTED_TEXT}'
# Match lines that end inside a quoted field, assuming they start outside or inside one, respectively.
_OPENS_QUOTE_PATTERN = rf"^{_UNFINISHED_FIELDS}\z"
_STAYS_IN_QUOTE_PATTERN = rf'^{_QUOTED_TEXT}(?:"[ \t]*+[,\r]{_UNFINISHED_FIELDS})?\z'


def read_feed(
    spark: SparkSession, path: str, fields: Sequence[str], multi_line: bool = True
) -> DataFrame:
    """Read ``fields`` from a CSV file or directory, adding each record's position in the feed as ``row_index``.

    Fields are matched by name. Missing-value tokens and missing trailing fields become null; all other values
    are unchanged. Raise an error if the feed does not exist, the header is missing a field, headers differ
    between files, a record has more fields than the header, or a quote is unclosed.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"The feed {path} is absent.")
    reader = spark.read.options(**CSV_OPTIONS, header=True, multiLine=multi_line)
    header, paths_by_sep = run_concurrently(
        spark,
        lambda: reader.csv(path).columns,
        lambda: _validate_and_group_files(spark, path),
    )
    missing_fields = [name for name in fields if name not in header]
    if missing_fields:
        raise ValueError(f"The header of {path} lacks {', '.join(missing_fields)}.")
    schema = ddl(text_columns(*header, "_irregular"))
    reader = reader.options(
        enforceSchema=False, columnNameOfCorruptRecord="_irregular"
    ).schema(schema)
    # Set lineSep explicitly: with auto-detection, the parser also normalizes line endings inside quoted fields.
    dfs = [
        reader.option("lineSep", line_sep)
        .csv(paths if len(paths_by_sep) > 1 else path)
        .select("*", "_metadata")
        for line_sep, paths in paths_by_sep.items()
    ]
    records = reduce(DataFrame.union, dfs)
    # When reparsed with the same schema, a corrupt record populates the last column only if it has too many fields.
    extra_field = F.from_csv("_irregular", schema, CSV_OPTIONS)["_irregular"]
    error_message = F.concat(
        F.lit(f"A record of {path} has too many fields: "), "_irregular"
    )
    validated = records.filter(
        F.assert_true(extra_field.isNull(), error_message).isNull()
    )
    return nullify_missing_values(
        number_in_file_order(validated.select(*fields, "_metadata"), "row_index"),
        fields,
    )


def read_csv_feeds(
    spark: SparkSession, feed_dir: str, multi_line: bool = True
) -> Feeds:
    """Read ``customers_raw.csv``, ``products_raw.csv`` and ``sales_raw.csv``, each a file or a folder.

    Nothing is read unless all three are there.
    """
    paths = {table.name: f"{feed_dir}/{table.name}.csv" for table in RAW_TABLES}
    missing_paths = [path for path in paths.values() if not files.exists(spark, path)]
    if missing_paths:
        raise FileNotFoundError(f"Absent feeds: {', '.join(missing_paths)}")

    def read_raw_table(table: Table) -> DataFrame:
        fields = [name for name in table.columns if name != "row_no"]
        return read_feed(spark, paths[table.name], fields, multi_line).withColumn(
            "row_no", F.col("row_index")
        )

    return Feeds(
        *run_concurrently(
            spark, *(partial(read_raw_table, table) for table in RAW_TABLES)
        )
    )


def _validate_and_group_files(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group file paths by their header's line separator. Raise ``ValueError`` if a file has an unclosed quote."""
    line = F.col("value")
    position = F.struct(
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
    )
    lines = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path",
        F.when(~line.contains("\r"), 2)
        .when(line.rlike(r"\r(?!\z)"), 0)
        .otherwise(1)
        .alias("line_end"),
        position.alias("place"),
        (line.contains('"') & line.rlike(_OPENS_QUOTE_PATTERN)).alias("opens"),
        (line.contains('"') & ~line.rlike(_STAYS_IN_QUOTE_PATTERN)).alias("closes"),
    )
    # Aggregate only numbers and booleans per split. Strings or structs would force a sort aggregate over all lines.
    per_split = lines.groupBy("file_path", F.col("place.split").alias("split")).agg(
        F.min_by("line_end", "place.line").alias("line_end"),
        F.max_by(
            "opens", F.when(F.col("opens") | F.col("closes"), F.col("place.line"))
        ).alias("opens"),
    )
    per_file = per_split.groupBy("file_path").agg(
        F.min_by("line_end", "split"),
        F.max_by("opens", F.when(F.col("opens").isNotNull(), F.col("split"))).alias(
            "may_end_open"
        ),
    )
    # Safe to collect: one row per file, comparable to the file listing Spark already holds to plan the scan.
    file_stats = per_file.collect()
    if any(row.may_end_open for row in file_stats) and (
        invalid_file := _find_files_with_unclosed_quotes(lines).first()
    ):
        raise ValueError(f"A quote in {invalid_file.file_path} is never closed.")
    paths_by_sep = {}
    for uri, sep_index, _ in file_stats:
        paths_by_sep.setdefault(_LINE_ENDS[sep_index], []).append(
            re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri))
        )
    return paths_by_sep


def _find_files_with_unclosed_quotes(lines: DataFrame) -> DataFrame:
    """Find the files that end inside a quoted field.

    A line with exactly one of ``opens`` and ``closes`` is an anchor: it sets the quote state regardless of earlier
    lines. A line with both, such as a lone quote, toggles the state. A quote is therefore unclosed if the number of
    ``opens`` lines from the last anchor onward is odd.
    """
    last_anchors = (
        lines.filter("opens != closes")
        .groupBy("file_path")
        .agg(F.max("place").alias("since"))
    )
    # Safe to broadcast: at most one row per file.
    opening_lines = lines.filter("opens").join(
        F.broadcast(last_anchors), "file_path", "left"
    )
    return (
        opening_lines.filter("since IS NULL OR place >= since")
        .groupBy("file_path")
        .count()
        .filter("count % 2 = 1")
    )

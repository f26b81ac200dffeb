"""Input and output conventions shared by all corpus operators.

A document is a row with an integer ``doc_id`` and a ``text``. Rows with the same id and text are treated as one
document and get the same result. Documents are ordered by id, nulls last, and then by a hash of their text.

Operators pass all other columns through unchanged, regardless of name. A column added by an operator
replaces an input column of the same name.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName
from tallyhouse.operators.joins import sparse_left_join
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.session import temporary_defaults

WORD = r"[^\x20\x09-\x0D]+"

_PASSTHROUGH_PREFIX = "_carried_"
_MAX_DOC_ID = (1 << 63) - 1
_MATERIALIZE_CONF = {
    # Upstream shuffle files are not needed once the table is written, so delete them without waiting for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # A row can be several megabytes, so the writer must not wait for 100 rows before checking its buffer size.
    "parquet.page.size.row.check.min": "1",
}


def materialize_intermediate(df: DataFrame) -> DataFrame:
    """Write an intermediate table to the shared scratch directory and clean up its shuffle files."""
    with temporary_defaults(df.sparkSession, _MATERIALIZE_CONF):
        return materialize(df)


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Null returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def document_key() -> Column:
    """Return the non-null key column ``doc``, which identifies and orders documents."""
    rank = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_DOC_ID))
    return F.struct(rank.alias("rank"), F.xxhash64("text").alias("text_hash")).alias(
        "doc"
    )


def encode_utf8(text: Column) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key ``doc`` and the UTF-8 encoded ``text``."""
    return docs.select(document_key(), encode_utf8(F.col("text")).alias("text"))


def prefix_columns(df: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Rename all columns to avoid collisions with temporary columns, then append ``extra_cols``."""
    prefixed_cols = (
        F.col(f"`{name.replace('`', '``')}`").alias(prefixed_name(name))
        for name in df.columns
    )
    return df.select(*prefixed_cols, *extra_cols)


def prefixed_name(name: str) -> str:
    """Return the name that ``prefix_columns`` assigns to a column."""
    return _PASSTHROUGH_PREFIX + name.encode().hex()


def restore_columns(df: DataFrame, **new_cols: Column) -> DataFrame:
    """Undo ``prefix_columns``, dropping the temporary columns and adding or replacing ``new_cols``."""
    hex_names = (
        name.removeprefix(_PASSTHROUGH_PREFIX)
        for name in df.columns
        if name.startswith(_PASSTHROUGH_PREFIX)
    )
    names = [bytes.fromhex(hex_name).decode() for hex_name in hex_names]
    original_cols = {
        name.lower() if name.lower() in new_cols else name: F.col(prefixed_name(name))
        for name in names
    }
    return df.select(
        *(column.alias(name) for name, column in (original_cols | new_cols).items())
    )


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Prefix the columns and left join ``results`` (at most one row per ``doc``), shuffling only matched documents."""
    return sparse_left_join(
        prefix_columns(docs, document_key()), materialize_intermediate(results), ["doc"]
    )


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct into columns. Unlike ``.*``, later filters and projections don't re-evaluate it."""
    return F.inline(F.array(struct))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``, including those inside higher-order array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]

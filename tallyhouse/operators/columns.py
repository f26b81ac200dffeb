"""Column-level cleaning transformations. They need no shuffle and chain with ``DataFrame.transform``."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyhouse.functions.contacts import COUNTRY_CODE, standard_phone
from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.numbers import parse_number
from tallyhouse.functions.text import missing_as_null, standard_category, trimmed
from tallyhouse.operators.free_form_dates import recover_dates


def nullify_missing_values(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace missing-value tokens such as ``N/A`` with null."""
    return _transform_columns(rows, columns, missing_as_null)


def trim_text(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim leading and trailing Unicode whitespace. Nulls are preserved and blank strings become empty."""
    return _transform_columns(rows, columns, trimmed)


def coerce_numbers(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse strings as decimals. Unparseable values become null."""
    return _transform_columns(rows, columns, parse_number)


def standardize_phones(
    rows: DataFrame, column: str, country_code: str = COUNTRY_CODE
) -> DataFrame:
    """Normalize phone numbers to a single format. Invalid numbers become null."""
    return rows.withColumn(column, standard_phone(column, country_code))


def standardize_dates(
    rows: DataFrame, column: str, free_form: bool = False
) -> DataFrame:
    """Parse strings as dates, month first. ``free_form`` also accepts month names, times of day and other formats."""
    if free_form:
        return (
            recover_dates(rows, column)
            .withColumn(column, F.col("parsed_date"))
            .select(*rows.columns)
        )
    return rows.withColumn(column, parse_date(column))


def standardize_categories(
    rows: DataFrame, column: str, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Map categories through ``aliases``, ignoring case, and title-case the rest. Missing values become ``Unknown``."""
    normalized = F.lower(trimmed(column))
    alias_matches = (
        F.when(normalized == alias.lower(), name)
        for alias, name in (aliases or {}).items()
    )
    return rows.withColumn(
        column, F.coalesce(*alias_matches, standard_category(column))
    )


def fill_defaults(rows: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill nulls with a per-column default, preserving the column's type."""
    return _transform_columns(
        rows,
        defaults,
        lambda name: F.coalesce(
            name, F.lit(defaults[name]).cast(rows.schema[name].dataType)
        ),
    )


def drop_null_rows(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, the filter is pushed down to the Parquet scan."""
    return rows.filter(all_not_null(columns))


def drop_null_rows_without_pushdown(
    rows: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """Drop the same rows as ``drop_null_rows`` without predicate pushdown, for columns that are expensive to compute.

    The optimizer inlines a column's whole expression into a filter on it, which parses every field twice.
    Exploding a single-element or null array drops the same rows and is not pushed down.
    """
    return rows.withColumn(
        "_kept", F.explode(F.when(all_not_null(columns), F.array(F.lit(True))))
    ).drop("_kept")


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all of ``columns`` are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def cast_decimals_to_double(rows: DataFrame) -> DataFrame:
    """Cast decimal columns to double, the type that notebooks and charts expect. Use it as the last step."""
    decimal_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, DecimalType)
    ]
    return _transform_columns(
        rows, decimal_columns, lambda name: F.col(name).cast("double")
    )


def _transform_columns(
    rows: DataFrame, columns: Iterable[str], transform: Callable[[str], Column]
) -> DataFrame:
    return rows.withColumns({name: transform(name) for name in columns})

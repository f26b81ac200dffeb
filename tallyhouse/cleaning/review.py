"""Audit reports that compare raw and cleaned values so a data steward can verify the cleaning rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.contacts import COUNTRY_CODE, standard_phone
from tallyhouse.functions.dates import detect_date_format, parse_date
from tallyhouse.functions.text import missing_as_null, present, standard_category

_MONTH_FIRST_FORMAT_IDS = (2, 4)


def audit_phones(raw: DataFrame, country_code: str = COUNTRY_CODE) -> DataFrame:
    """Return each row's standardized phone and an ``outcome`` of valid, missing or invalid."""
    phones = raw.select(
        "row_no",
        F.col("phone").alias("raw_phone"),
        standard_phone("phone", country_code).alias("phone"),
    )
    outcome = F.when(F.col("phone").isNotNull(), "valid").when(
        present("raw_phone").isNull(), "missing"
    )
    return phones.withColumn("outcome", outcome.otherwise("invalid"))


def audit_dates(raw: DataFrame, column: str) -> DataFrame:
    """Return each row's parsed date, its detected format, and whether the day/month order is ambiguous."""
    parsed_date = F.col("parsed_date")
    is_swappable = (F.dayofmonth(parsed_date) <= 12) & (
        F.dayofmonth(parsed_date) != F.month(parsed_date)
    )
    is_ambiguous = (
        F.col("shape_no").isin(*_MONTH_FIRST_FORMAT_IDS) & is_swappable
    ).eqNullSafe(True)
    return (
        raw.withColumn("parsed_date", parse_date(column))
        .select(
            "row_no",
            parsed_date,
            F.when(parsed_date.isNotNull(), detect_date_format(column)).alias(
                "shape_no"
            ),
        )
        .withColumn("ambiguous", is_ambiguous)
    )


def count_category_variants(raw: DataFrame) -> DataFrame:
    """Return each raw category variant with its standardized value and row count."""
    variant_counts = raw.groupBy(F.col("category").alias("raw_category")).count()
    category = standard_category(missing_as_null("raw_category"))
    return variant_counts.select(
        "raw_category", category.alias("category"), F.col("count").alias("feed_rows")
    )

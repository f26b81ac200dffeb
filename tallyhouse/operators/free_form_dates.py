"""Parsing of free-form and spreadsheet dates that don't match the five standard formats."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.numbers import integer_divide
from tallyhouse.functions.text import normalize_text

MONTHS = "january february march april may june july august september october november december".split()
# As in POSIX, two-digit years at or above the pivot map to the 1900s, and lower ones to the 2000s.
CENTURY_PIVOT = 69
SPREADSHEET_EPOCH = "1899-12-30"

_TIME_ZONE = r"(?: ?(?:z|[a-z]{2,3}t|utc))?(?: ?[+-]\d\d(?::?\d\d)?)?"
_CLOCK = r"\d{1,2}(?::\d\d(?::\d\d(?:[.,]\d+)?)?(?: ?[ap]\.?m\.?)?| ?[ap]\.?m\.?)"
_TIME_OF_DAY = rf"(?:^|(?<=\d)t| at | ){_CLOCK}{_TIME_ZONE}"
_FILLER = r"\b(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?\b|\b(?:of|the)\b"
_ORDINAL = r"(?<=\d)(?:st|nd|rd|th)\b"
_SEPARATOR = r"[ ,./'-]+|(?<=\d)(?=[a-z])|(?<=[a-z])(?=\d)"

# Each entry is (format name, regex over space-separated tokens, replacement in year-month-day order).
_DATE_FORMATS = (
    ("year_first", r"^(\d{4}) (\d\d?) (\d\d?)$", "$1 $2 $3"),
    ("compact", r"^((?:19|20)\d\d)(\d\d)(\d\d)(?:(?: t )?\d{6}(?: z)?)?$", "$1 $2 $3"),
    ("month_first", r"^(0?[1-9]|1[0-2]) (\d\d?) (\d{4}|\d\d)$", "$3 $1 $2"),
    ("day_first", r"^(\d\d?) (\d\d?) (\d{4}|\d\d)$", "$3 $2 $1"),
    ("month_name", r"^(\d\d?) ([a-z]{3,9}) (\d{4}|\d\d)$", "$3 $2 $1"),
    ("month_name", r"^([a-z]{3,9}) (\d\d?) (\d{4}|\d\d)$", "$3 $1 $2"),
    ("month_name", r"^(\d{4}) ([a-z]{3,9}) (\d\d?)$", "$1 $2 $3"),
)
# Five-digit serial dates from 1954 to 2064, and Unix timestamps in seconds or milliseconds from 2001 to 2033.
_SPREADSHEET_SERIAL = r"^([2-5]\d{4})(?:\.\d+)?$"
_UNIX_TIME = r"^(1\d{9})(?:\d{3})?$"


def recover_dates(df: DataFrame, column: str) -> DataFrame:
    """Add ``parsed_date`` and its detected format (``shape``), both null if the text is not a valid date.

    ``parse_date`` is tried first, and its results get the format ``standard``. Otherwise times of day, time zones,
    weekdays and ordinal suffixes are stripped, so the date is kept as written, with no time zone conversion.
    Ambiguous numeric dates are parsed month first.
    """
    normalized = F.col("_loose")
    tokens = F.col("_parts")
    date_only = F.regexp_replace(
        normalized, "|".join((_TIME_OF_DAY, _FILLER, _ORDINAL)), " "
    )
    format_matches = (
        F.when(
            tokens.rlike(pattern),
            F.regexp_replace(tokens, pattern, f"{format_name} {replacement}"),
        )
        for format_name, pattern, replacement in _DATE_FORMATS
    )
    format_name, year, month, day = (F.get("_reading", index) for index in range(4))
    candidates = (
        (F.col("_standard"), F.lit("standard")),
        (_build_date(year, month, day), format_name),
        (
            _parse_epoch_offset(SPREADSHEET_EPOCH, normalized, _SPREADSHEET_SERIAL, 1),
            F.lit("spreadsheet_serial"),
        ),
        (
            _parse_epoch_offset("1970-01-01", normalized, _UNIX_TIME, 86_400),
            F.lit("unix_time"),
        ),
    )
    first_valid = F.coalesce(
        *(
            F.when(
                date.isNotNull(),
                F.struct(date.alias("parsed_date"), name.alias("shape")),
            )
            for date, name in candidates
        )
    )
    return (
        df.withColumn("_standard", parse_date(column))
        .withColumn(
            "_loose", F.when(F.col("_standard").isNull(), normalize_text(column))
        )
        .withColumn("_parts", F.trim(F.regexp_replace(date_only, _SEPARATOR, " ")))
        .withColumn("_reading", F.split(F.coalesce(*format_matches), " "))
        .withColumn("_found", first_valid)
        .select(*df.columns, "_found.*")
    )


def _build_date(year: Column, month: Column, day: Column) -> Column:
    parsed_year = year.try_cast("int")
    century = (
        F.when(F.length(year) > 2, 0)
        .when(parsed_year >= CENTURY_PIVOT, 1900)
        .otherwise(2000)
    )
    full_year = F.lpad(F.nullif(parsed_year + century, F.lit(0)).cast("string"), 4, "0")
    month_from_name = F.array_position(
        F.array(*(F.lit(name).startswith(month) for name in MONTHS)), True
    )
    month_no = F.coalesce(F.nullif(month_from_name, F.lit(0)).cast("string"), month)
    return F.concat(full_year, F.lit("-"), month_no, F.lit("-"), day).try_cast("date")


def _parse_epoch_offset(
    epoch: str, text: Column, pattern: str, units_per_day: int
) -> Column:
    offset = F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1)).try_cast(
        "bigint"
    )
    return F.date_add(
        F.lit(epoch).cast("date"), integer_divide(offset, units_per_day).cast("int")
    )

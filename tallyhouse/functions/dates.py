"""Parse feed dates in five numeric formats, treating ambiguous dates as month-first.

The formats, in order of precedence, are year-month-day (1), month/day/year (2), day/month/year (3),
month-day-year (4) and day-month-year (5). Strings are reordered and cast instead of being tried against each
format, so they are parsed only once and the result does not depend on the session's time parser policy.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column

_YEAR = "((?!0000)[0-9]{4})"
_YEAR_FIRST = rf"(?U)^\s*{_YEAR}-([0-9][0-9]?)-([0-9][0-9]?)\s*\z"
# A leading number up to 12 is always the month: if that date is invalid, the day-first one is invalid too.
_MONTH_FIRST = rf"(?U)^\s*(0?[1-9]|1[0-2])([/-])([0-9][0-9]?)\2{_YEAR}\s*\z"
_DAY_FIRST = rf"(?U)^\s*(1[3-9]|2[0-9]|3[01])([/-])(0?[1-9]|1[0-2])\2{_YEAR}\s*\z"
_ISO_DATE_PATTERN = r"^[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}\z"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in any supported format, with or without padding. Other strings and invalid dates become null."""
    raw_date = as_column(text)
    year_first = F.when(raw_date.rlike(_ISO_DATE_PATTERN), raw_date)
    for pattern, replacement in (
        (_MONTH_FIRST, "$4-$1-$3"),
        (_DAY_FIRST, "$4-$3-$1"),
        (_YEAR_FIRST, "$1-$2-$3"),
    ):
        year_first = year_first.when(
            raw_date.rlike(pattern), F.regexp_replace(raw_date, pattern, replacement)
        )
    return year_first.try_cast("date")


def detect_date_format(text: ColumnOrName) -> Column:
    """Return the number (1 to 5) of the format that ``parse_date`` would try for the string."""
    raw_date = as_column(text)
    dash_offset = F.when(raw_date.contains("-"), 2).otherwise(0)
    return (
        F.when(raw_date.rlike(_YEAR_FIRST), 1)
        .when(raw_date.rlike(_MONTH_FIRST), 2 + dash_offset)
        .when(raw_date.rlike(_DAY_FIRST), 3 + dash_offset)
    )


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_name(day: ColumnOrName) -> Column:
    """Return the full English name of the date's month."""
    return F.date_format(day, "MMMM")

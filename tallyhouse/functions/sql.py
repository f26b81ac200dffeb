"""DuckDB reference SQL for parsing and normalizing feed values.

Each package has a module like this one that reimplements its queries, favoring simplicity over
scalability. Tests run both implementations on the same tables and compare the results.
"""

from tallyhouse.functions.text import MISSING_TOKENS

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
DATE_FORMATS = (
    (r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d"),
    (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
    (r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y"),
    (r"\d\d?-\d\d?-\d{4}", "%m-%d-%Y"),
    (r"\d\d?-\d\d?-\d{4}", "%d-%m-%Y"),
)
FULL_NAME = "trim(coalesce(first_name, '') || ' ' || coalesce(last_name, ''), ' ')"


def value(field: str) -> str:
    """Return SQL that replaces missing-value tokens with null."""
    return f"(CASE WHEN {field} NOT IN {MISSING_TOKENS} THEN {field} END)"


def trim_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def present(field: str) -> str:
    """Return SQL that trims the field and converts missing or blank values to null."""
    return f"nullif({trim_sql(value(field))}, '')"


def number(field: str) -> str:
    """Return SQL that parses the field as a decimal with scale 4, or null if it is invalid."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    text = trim_sql(field)
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS DECIMAL(18, 4)) END)"


def date_parse_exprs(field: str) -> list[str]:
    """Return one SQL parsing expression for each of the five date formats."""
    text = trim_sql(field)
    return [
        f"(CASE WHEN regexp_full_match({text}, '{pattern}') AND NOT contains({field}, '0000') "
        f"THEN try_strptime({text}, '{date_format}')::DATE END)"
        for pattern, date_format in DATE_FORMATS
    ]


def date(field: str) -> str:
    """Return SQL that parses the field as a date, or null if it is invalid."""
    return f"coalesce({', '.join(date_parse_exprs(field))})"


def phone(field: str) -> str:
    """Return SQL for the normalized phone number, or null if it is invalid."""
    digits = f"regexp_replace({field}, '[^0-9]', '', 'g')"
    national_number = (
        rf"regexp_replace(regexp_replace({digits}, '^91(\d{{10}})$', '\1'), '^0', '')"
    )
    return f"(CASE WHEN length({national_number}) = 10 THEN '+91-' || {national_number} END)"


def category(field: str) -> str:
    """Return SQL that trims and title-cases a category, defaulting to ``Unknown``."""
    segments = rf"regexp_extract_all({present(field)}, '\p{{L}}+|\P{{L}}+')"
    return f"coalesce(array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {segments}], ''), 'Unknown')"


def exact_product(left: str, right: str) -> str:
    """Return SQL that multiplies two decimals with scale 4 without overflow."""
    return f"(({left})::DECIMAL(19, 4) * ({right})::DECIMAL(19, 4))"


def round_half_even(amount: str) -> str:
    """Return SQL that rounds an exact amount half to even to two decimal places."""
    return f"(round({amount}, 2) - CASE WHEN abs({amount}) % 0.02 = 0.005 THEN sign({amount}) * 0.01 ELSE 0 END)"


def median(expr: str) -> str:
    """Return SQL for the exact median of a group's non-null values, to five decimal places."""
    sorted_values = f"list_sort(list({expr}) FILTER ({expr} IS NOT NULL))"
    middle_values = (
        f"{sorted_values}[(count({expr}) + {offset}) // 2]::DECIMAL(20, 4)"
        for offset in (1, 2)
    )
    return f"(({' + '.join(middle_values)}) * 0.5)"

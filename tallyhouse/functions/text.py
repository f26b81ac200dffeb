"""Column expressions for normalizing missing values, whitespace and case."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName

# Missing-value tokens written by spreadsheets and export tools. Matches the pandas default NA values.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The code points with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

UNKNOWN_CATEGORY = "Unknown"


def missing_as_null(field: str) -> Column:
    """Replace missing-value tokens with null. Apply before trimming, since padded tokens count as regular text."""
    # Use a SQL expression, since ``isin`` makes several JVM calls per token for every field of every feed.
    return F.expr(f"CASE WHEN `{field}` NOT IN {MISSING_TOKENS} THEN `{field}` END")


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace, including tabs, line breaks and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim the text, returning null if the result is empty."""
    return F.nullif(trimmed(text), F.lit(""))


def present(field: str) -> Column:
    """Trim a raw feed field, returning null if it is missing or blank."""
    return trim_to_null(missing_as_null(field))


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase the text, collapse whitespace and trim it, so that comparisons ignore case and spacing."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def words(text: ColumnOrName) -> Column:
    """Tokenize the text into lowercase words. Symbols such as emoji count as words; null yields an empty array."""
    pattern = r"[\p{L}\p{M}\p{N}]+(?:['’]\p{L}+)?|\p{So}"
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(pattern), 0)


def title_case(text: ColumnOrName) -> Column:
    """Title-case the text. Unlike ``initcap``, this also capitalizes after a hyphen, digit or apostrophe."""
    segments = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)

    def capitalize_segment(segment: Column) -> Column:
        word = F.concat(
            F.upper(F.left(segment, F.lit(1))), F.lower(F.substr(segment, F.lit(2)))
        )
        return F.when(segment.rlike(r"^\p{L}"), word).otherwise(segment)

    return F.array_join(F.transform(segments, capitalize_segment), "")


def standard_category(text: ColumnOrName) -> Column:
    """Trim and title-case a category, defaulting to ``Unknown`` if it is null or blank."""
    return F.coalesce(title_case(trim_to_null(text)), F.lit(UNKNOWN_CATEGORY))

"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import re
from collections import Counter
from random import Random

from pyspark.sql import functions as F

from tests.helpers import create_df

SCHEMA = "doc_id long, text string"
# Names that collide with the operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "hash",
    "words",
    "spans",
    "original",
    "count",
    "size",
    "visit",
    "_salt",
    "a.b",
)
COMMON_WORDS = (
    "the of and to a in is that it for was on with as be by this are at from".split()
)


def words(seed, num_words):
    """Generate random words that are very unlikely to repeat."""
    rng = Random(seed)
    return [
        "".join(rng.choices("bcdfgklmnprstaeiou", k=rng.randint(7, 9)))
        for _ in range(num_words)
    ]


def generate_text(seed, num_words):
    """Generate random sentences in which about a third of the words are stop words."""
    rng = Random(seed)
    tokens = [
        rng.choice(COMMON_WORDS) if rng.random() < 0.35 else word
        for word in words(seed, num_words)
    ]
    return " ".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def split(text):
    """Split text on ASCII whitespace only."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows(first_id=9000):
    """Return rows covering nulls, blanks, non-ASCII text, very long text, a duplicate row and a duplicate ID."""
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "naïve\u00a0日本語 🙂 Привет\x00\x0bx",
        "z" * 40_000,
        generate_text("long", 30_000),
    ]
    duplicate = (first_id + 50, generate_text("repeated", 70))
    same_id_rows = [(first_id + 51, generate_text(f"tied {n}", 60)) for n in range(2)]
    return [
        *enumerate(texts, first_id),
        duplicate,
        duplicate,
        *same_id_rows,
        (None, generate_text("no id", 60)),
        (None, None),
    ]


def with_conflicting_columns(df):
    """Add passthrough columns that operators must preserve. Each column's value is its own name."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def corpus(spark, rows, schema=SCHEMA):
    """Build a DataFrame of at most three partitions that includes the conflicting columns."""
    return with_conflicting_columns(create_df(spark, schema, rows).coalesce(3))


def collect_and_check_passthrough(df):
    """Collect and return the rows, asserting that the conflicting columns are unchanged."""
    rows = df.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def rows_match(actual_rows, expected_rows):
    """Assert that two collections contain the same rows, ignoring order."""
    actual = Counter(map(tuple, actual_rows))
    expected = Counter(map(tuple, expected_rows))
    assert not actual - expected and not expected - actual, str(
        (list(actual - expected)[:3], list(expected - actual)[:3])
    )[:2000]

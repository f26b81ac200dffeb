"""Tests for functional dependency profiling on high-cardinality fields."""

from tallyhouse.quality.profile import field_dependencies
from tests.helpers import count_shuffled_rows, collect_sorted_tuples

NUM_ROWS = 20_000


def test_unique_value_pairs_are_shuffled_once(spark):
    fields = ["a", "b", "c", "d", "e"]
    unique_df = spark.range(NUM_ROWS).selectExpr(
        *(f"concat('{name}', id) AS {name}" for name in fields)
    )
    raw_df = unique_df.union(
        spark.range(2).selectExpr("'a0'", "'other'", "NULL", "' '", "'N/A'")
    )
    actual = []
    shuffled_rows = count_shuffled_rows(
        spark,
        lambda: actual.extend(
            collect_sorted_tuples(field_dependencies(raw_df, fields))
        ),
    )
    expected = {
        (lhs, rhs): (NUM_ROWS, NUM_ROWS, 0, 0)
        for lhs in fields
        for rhs in fields
        if lhs != rhs
    }
    expected |= {
        ("a", "b"): (NUM_ROWS + 2, NUM_ROWS, 1, 1),
        ("b", "a"): (NUM_ROWS + 2, NUM_ROWS + 1, 0, 0),
    }
    assert actual == [(*pair, *metrics) for pair, metrics in expected.items()]
    # Each input row contributes ten value pairs and five single values to the shuffle.
    assert shuffled_rows < 16 * NUM_ROWS

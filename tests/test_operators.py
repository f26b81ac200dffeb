"""Test table operators against brute-force results on skewed data, where one key has about half the rows."""

import random
import statistics
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import joins, similarity
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.constraints import (
    audit_constraints,
    foreign_key,
    not_null,
    unique,
)
from tallyhouse.operators.dedupe import (
    dedupe_exact,
    keep_first,
    keep_last,
    top_per_group,
)
from tallyhouse.operators.medians import compute_exact_medians, impute_median
from tallyhouse.operators.ordering import (
    as_of_join,
    next_value,
    number_rows,
    previous_value,
    add_running_aggregates,
    sum_so_far,
    sum_to_come,
)
from tallyhouse.operators.upsert import collapse_batch, merge
from tallyhouse.schemas import Table
from tests.helpers import (
    create_df,
    find_connected_components,
    get_physical_plan,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

_rng = random.Random(7)
ROWS = [
    (
        row_id,
        _rng.choice(["hot"] * 4 + ["a", "b", "c", None]),
        _rng.choice([None, _rng.randint(-50, 50)]),
    )
    for row_id in _rng.sample(range(-500, 500), 400)
]
GROUPS = defaultdict(list)
for _row in sorted(ROWS):
    GROUPS[_row[1]].append(_row)


@pytest.fixture
def rows(spark):
    return create_df(spark, "id long, key string, value long", ROWS)


def test_keep_first_and_keep_last_preserve_nulls(rows):
    assert set(collect_sorted_tuples(keep_first(rows, ["key"], "id"))) == {
        group[0] for group in GROUPS.values()
    }
    assert set(collect_sorted_tuples(keep_last(rows, ["key"], "id"))) == {
        group[-1] for group in GROUPS.values()
    }


def test_dedupe_exact_keeps_lowest_id(rows):
    assert set(collect_sorted_tuples(dedupe_exact(rows, "id"))) == set(
        {row[1:]: row for row in sorted(ROWS, reverse=True)}.values()
    )


def test_top_per_group_applies_limit_before_shuffle(rows):
    top_df = top_per_group(rows, ["key"], ["id"], 2)
    assert set(collect_sorted_tuples(top_df)) == {
        (*row, rank)
        for group in GROUPS.values()
        for rank, row in enumerate(group[:2], 1)
    }
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_row_numbers_have_no_gaps(rows):
    numbered = number_rows(rows, [F.desc("id")], "number", start=2**40)
    assert collect_sorted_tuples(numbered, "number", "id") == list(
        enumerate(sorted((row[0] for row in ROWS), reverse=True), 2**40)
    )


def test_running_aggregates_carry_across_range_partitions(rows):
    expected = []
    for group in GROUPS.values():
        for index, (row_id, _, value) in enumerate(group):
            before = [row[2] for row in group[:index] if row[2] is not None]
            after = [row[2] for row in group[index + 1 :] if row[2] is not None]
            expected.append(
                (
                    row_id,
                    sum(before) + (value or 0),
                    sum(after),
                    [None, *before][-1],
                    [*after, None][0],
                )
            )
    aggregates = {
        "a": sum_so_far,
        "b": sum_to_come,
        "c": previous_value,
        "d": next_value,
    }
    result = add_running_aggregates(
        rows,
        ["key"],
        ["id"],
        **{name: build("value") for name, build in aggregates.items()},
    )
    assert collect_sorted_tuples(result, "id", *aggregates) == sorted(expected)


def test_as_of_join_matches_latest_entry_at_or_before_each_row(spark, rows):
    history = [
        ("hot", -20, "x"),
        ("hot", 0, None),
        ("hot", 31, "z"),
        ("a", 10, "y"),
        ("other", 0, "w"),
    ]
    history_df = create_df(spark, "key string, since long, note string", history)
    expected = [
        (
            row_id,
            *max(
                (
                    e[1:]
                    for e in history
                    if e[0] == key and as_of is not None and e[1] <= as_of
                ),
                default=(None, None),
            ),
        )
        for row_id, key, as_of in sorted(ROWS)
    ]
    assert (
        collect_sorted_tuples(
            as_of_join(rows, history_df, ["key"], "value", "since", "id"),
            "id",
            "since",
            "note",
        )
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(spark, rows, how):
    lookup_df = create_df(
        spark,
        "key string, label int",
        [("hot", 1), ("a", 2), ("a", 3), ("unused", 4), (None, 5)],
    )
    salted = joins.lookup_join(rows, lookup_df, ["key"], how, spread_by="id")
    assert "_salt" in get_physical_plan(salted)
    assert collect_sorted_tuples(salted) == collect_sorted_tuples(
        rows.join(lookup_df, ["key"], how)
    )


def test_salting_distributes_hot_key_across_partitions(spark, rows):
    joined = joins.lookup_join(
        rows, create_df(spark, "key string", [("hot",)]), ["key"], spread_by="id"
    )
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < len(GROUPS["hot"]) / 2


def test_salted_join_matches_int_and_long_keys(spark, rows):
    int_key_df = rows.withColumn("key", F.lit(1).cast("int"))
    long_key_df = create_df(spark, "key long", [(1,), (2**40,)])
    assert joins.lookup_join(
        int_key_df, long_key_df, ["key"], spread_by="id"
    ).count() == len(ROWS)


@pytest.mark.parametrize(
    ("words", "most_kept"), [(joins.FILTER_WORDS, 1010), (256, 3000), (1, 100_000)]
)
def test_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_kept
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    retained_ids = {
        row.id
        for row in joins.prefilter_by_keys(
            spark.range(100_000), spark.range(0, 100_000, 100), ["id"]
        ).collect()
    }
    assert (
        retained_ids >= set(range(0, 100_000, 100)) and len(retained_ids) <= most_kept
    )


def test_grid_join_matches_plain_join(rows):
    left = rows.select("key", "id")
    right = rows.filter("id > 400 AND key != 'a'").selectExpr("key", "id AS other")
    assert collect_sorted_tuples(
        joins.grid_join(left, right, ["key"], "id", "other")
    ) == collect_sorted_tuples(left.join(right, "key"))


def test_medians_are_exact(rows):
    values = {
        key: [row[2] for row in group if row[2] is not None]
        for key, group in GROUPS.items()
    }
    expected = {
        (key, statistics.median(group), len(group)) for key, group in values.items()
    }
    assert (
        set(collect_sorted_tuples(compute_exact_medians(rows, ["key"], "value")))
        == expected
    )


def test_imputation_falls_back_to_global_median_then_null(spark):
    prices = [
        (1, "a", Decimal("0.0001")),
        (2, "a", Decimal("0.0002")),
        (3, "a", None),
        (4, "b", None),
    ]
    df = create_df(
        spark,
        "id int, shelf string, price decimal(18,4)",
        [*prices, (5, "c", Decimal(-9))],
    )
    imputed = collect_sorted_tuples(
        impute_median(df, "price", "shelf", "id"), "id", "price", "price_source"
    )
    assert imputed[2:] == [
        (3, Decimal("0.0002"), "shelf"),
        (4, Decimal("0.0001"), "global"),
        (5, -9, "feed"),
    ]
    unpriced = impute_median(df.filter("price IS NULL"), "price", "shelf", "id")
    assert (
        collect_sorted_tuples(unpriced, "price", "price_source") == [(None, "none")] * 2
    )


def test_connected_components_on_chain_star_and_small_graphs(spark):
    chain = _rng.sample(range(1000), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1900, 1999)),
        (-1, -2),
        (-2, -1),
        (-7, -7),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        create_df(spark, "a long, b long", edges)
    ).collect():
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == find_connected_components(edges) - {frozenset({-7})}


@pytest.mark.parametrize(
    ("threshold", "few_items"), [("1/2", 100), ("4/5", 100), ("4/5", 1), ("1", 10)]
)
def test_similarity_join_finds_all_pairs_with_short_or_long_join_keys(
    spark, monkeypatch, threshold, few_items
):
    monkeypatch.setattr(similarity, "ITEMS_FOR_TWO_TOKENS", few_items)
    threshold = Fraction(threshold)
    rng, sets = random.Random(3), {}
    for size in (1, 2, 3, 5, 10, 30, 60, 66, 125, 140):
        base_tokens = rng.sample(range(300), size)
        for variant in range(7):
            sampled_tokens = rng.sample(base_tokens, size - rng.randint(0, size // 6))
            sets[f"{size}-{variant}"] = {
                *sampled_tokens,
                *rng.sample(range(300), rng.randint(0, 1 + size // 12)),
            }
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    }
    expected = sorted(
        (*sorted(pair), float(value))
        for pair, value in similarities.items()
        if value >= threshold
    )
    items = create_df(
        spark,
        "name string, tokens array<int>",
        [(name, list(tokens)) for name, tokens in sets.items()],
    )
    assert (
        expected
        and collect_sorted_tuples(
            similarity.find_similar_sets(items, "name", "tokens", threshold)
        )
        == expected
    )


def test_merging_collapsed_batch_matches_sequential_upserts(spark):
    table = Table(
        "t",
        {"id": "bigint", "key": "string", "name": "string", "city": "string"},
        ("key",),
        "id",
    )
    target_df = create_df(
        spark,
        table,
        [(3, "a", "old", "Pune"), (9, "b", "old", "Agra"), (4, "idle", "old", None)],
    )
    source_rows = [
        (1, "z", "first", "x"),
        (2, "a", "new", None),
        (3, "c", "only", "y"),
        (4, "z", "last", None),
    ]
    batch = create_df(
        spark,
        "seq int, key string, name string, city string",
        [*source_rows, (5, "b", "new", "Agra")],
    )
    merged = merge(
        table,
        target_df,
        collapse_batch(batch, ["key"], ["city"], "seq"),
        ["seq"],
        keep=["name"],
    )
    assert collect_sorted_tuples(merged, *table.columns, "action") == [
        (3, "a", "old", None, "update"),
        (9, "b", "old", "Agra", "unchanged"),
        (10, "z", "first", None, "insert"),
        (11, "c", "only", "y", "insert"),
    ]


def test_audit_counts_violations_per_constraint(spark):
    tables = {
        "child": create_df(
            spark,
            "a int, b int",
            [(1, 1), (1, 1), (1, None), (1, None), (2, 1), (None, 1)],
        ),
        "parent": create_df(spark, "a int", [(2,), (2,), (None,)]),
    }
    audit_df = audit_constraints(
        tables,
        {
            "child": [
                not_null("b"),
                unique("a"),
                unique("a", "b"),
                foreign_key("a", "parent"),
            ]
        },
    )
    assert collect_sorted_tuples(
        audit_df, "rule", "column_name", "checked_rows", "violations"
    ) == [
        ("foreign_key", "a", 6, 4),
        ("not_null", "b", 6, 2),
        ("unique", "a", 6, 3),
        ("unique", "a,b", 6, 1),
    ]

"""Test near-duplicate grouping against an all-pairs comparison, and the statistical properties of MinHash."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from tallyhouse.llm import near_duplicates, queries, sql
from tallyhouse.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from tallyhouse.llm.similarity_sketch import compute_minhash
from tests.comparison import assert_matches_sql
from tests.helpers import find_connected_components
from tests.llm.corpora import corpus, make_edge_case_rows, rows_match, split, words


def apply_random_edits(tokens, seed, num_edits):
    rng, edited = Random(seed), list(tokens)
    for _ in range(num_edits):
        index = rng.randrange(len(edited))
        edited[index : index + 1] = rng.choice(
            [[], ["other"], ["other", edited[index]], [f"new{seed}"]]
        )
    return edited


def compute_expected_groups(rows, threshold_percent):
    def get_shingles(text):
        tokens = split((text or "").encode().lower().decode())
        return {
            tuple(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        }

    shingles = {row: get_shingles(row[1]) for row in rows}
    edges = [
        (left, right)
        for (left, a), (right, b) in combinations(shingles.items(), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_percent * (len(a) + len(b) - overlap)
    ]
    canonical = {
        row: min(group, key=lambda doc: (doc[0] is None, doc[0]))
        for group in find_connected_components(edges)
        for row in group
    }
    return [
        (
            row[0],
            len(shingles[row]),
            canonical.get(row, row)[0],
            canonical.get(row, row) == row,
        )
        for row in rows
    ]


@pytest.mark.parametrize("size", [1, 3, 40, 3000])
def test_minhash_fills_all_bins_and_estimates_jaccard_similarity(size):
    rng, estimates = np.random.default_rng(size), []
    for _ in range(200):
        elements = rng.integers(0, 1 << 64, 4 * size, np.uint64)
        left_sketch = compute_minhash(elements[: 3 * size], 64)
        right_sketch = compute_minhash(elements[size:], 64)
        assert np.array_equal(
            np.minimum(left_sketch, right_sketch), compute_minhash(elements, 64)
        )
        assert (compute_minhash(elements[:1], 64) >> 48 < 128).all()
        estimates.append((left_sketch == right_sketch).mean())
    assert (
        np.mean(estimates) == pytest.approx(0.5, abs=0.015)
        and np.var(estimates) < 1.3 * 0.25 / 64
    )


def test_matches_brute_force_for_chains_borderline_pairs_and_edge_cases(
    spark, as_if_large
):
    base = words("base", 24)
    long_chain = words("chain", 400)
    texts = [
        base,
        base[:21],
        words("apart", 23),
        words("apart", 20),
        ["One", "TWO"],
        ["one\ntwo"],
        ["É"],
        ["é"],
    ]
    texts += [long_chain[start : start + 100] for start in range(0, 150, 6)]
    texts += [
        apply_random_edits(words(group, 120), n, n % 5)
        for group in range(3)
        for n in range(1, 40)
    ]
    rows = (
        [(n * 53 % 499, " ".join(text)) for n, text in enumerate(texts)]
        + make_edge_case_rows()
        + [(None, " ".join(base))]
    )
    rows_match(
        group_near_duplicates(corpus(spark, rows), SimilarityConfig(85)).collect(),
        compute_expected_groups(rows, 85),
    )


def test_candidate_pair_count_is_linear_when_large_groups_share_buckets(
    spark, monkeypatch
):
    original_verify = near_duplicates._verified
    pair_counts = []

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    templates = [words("shared", 170) + words(suffix_seed, 30) for suffix_seed in "ab"]
    rows = [
        (n, " ".join(apply_random_edits(templates[n % 2], n, int(n < 1198))))
        for n in range(1200)
    ]
    grouped_df = group_near_duplicates(
        corpus(spark, rows), SimilarityConfig(85)
    ).select("doc_id", "component_id")
    rows_match(grouped_df.collect(), [(n, n % 2) for n in range(1200)])
    assert sum(pair_counts) < 2 * len(rows)


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, medium_dir),
        sql.NEAR_DUPLICATE_GROUPS,
        medium_dir,
    )

"""Tests for customer entity resolution. All personal data is synthetic."""

import random
from collections import defaultdict
from datetime import date

import pytest

from tallyhouse.functions.sql import phone, present
from tallyhouse.matching import queries
from tallyhouse.matching.customers import match_customers
from tallyhouse.matching.identities import cluster_identities
from tallyhouse.schemas import CUSTOMERS_RAW, SHOP_CUSTOMERS
from tallyhouse.sources.tables import read_table
from tests.comparison import connect_duckdb
from tests.helpers import (
    feed,
    create_df,
    find_connected_components,
    collect_sorted_tuples,
)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_identity_clusters_match_brute_force(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    select_list = (
        f"row_no, {present('customer_id')}, lower({present('email')}), {phone('phone')}"
    )
    row_nos_by_key = defaultdict(list)
    for row in (
        connect_duckdb(data_dir)
        .execute(f"SELECT {select_list} FROM customers_raw")
        .fetchall()
    ):
        for column_index, value in enumerate(row):
            if value is not None:
                row_nos_by_key[column_index, value].append(row[0])
    expected = sorted(
        (row_no, min(cluster), len(cluster))
        for cluster in find_connected_components(row_nos_by_key.values())
        for row_no in cluster
    )
    assert (
        collect_sorted_tuples(queries.customer_identity_clusters(spark, data_dir))
        == expected
    )


def test_clusters_link_transitively_but_not_on_nulls_or_across_identifier_types(spark):
    rows = [
        ("C1", "a@example.com", None),
        ("C2", " A@EXAMPLE.COM", "9000000001"),
        ("C3", "NA", "+91 90000 00001"),
        (" C3", None, "123"),
        ("c3", "NA", "123"),
        ("a@example.com", " ", None),
    ]
    raw_df = feed(
        spark,
        CUSTOMERS_RAW,
        [
            (customer_id, "A", "B", email, phone_number, None, None)
            for customer_id, email, phone_number in rows
        ],
    )
    assert [row[1:] for row in collect_sorted_tuples(cluster_identities(raw_df))] == [
        (5, 4)
    ] * 4 + [(45, 1), (55, 1)]


@pytest.mark.usefixtures("as_if_large")
def test_matching_scores_candidates_and_merges_records(spark):
    placeholder_phone = "+91-9999999999"
    signup_date = date(2022, 5, 3)
    existing_rows = [
        (1, "Asha", "Raman", "asha@example.com", "+91-9000000001", "Pune", signup_date),
        (
            2,
            "Devan",
            "",
            "unknown+C2@example.com",
            "+91-9000000002",
            "Agra",
            signup_date,
        ),
        (3, "Mira", "Sethi", "mira@example.com", placeholder_phone, "Goa", signup_date),
        (4, "Noor", "Vohra", "noor@example.com", placeholder_phone, "Goa", None),
        (5, "Tara", "Menon", "tara5@example.com", "+91-9000000005", None, signup_date),
        (6, "Tara", "Menon", "tara6@example.com", "+91-9000000006", None, signup_date),
    ]
    incoming_rows = [
        ("A", "ASHA", "Ramn", "asha.r@example.org", "9000000001", "Delhi", None),
        ("B", "Asha", "Raman", "ASHA@example.com", None, None, None),
        (
            "C",
            "Devan",
            "Iyer",
            "devan@example.com",
            "09000000002",
            "Agra",
            "3 May 2022",
        ),
        ("D", "Mira", "Zethi", "m.s@example.org", None, "goa", "2022-05-03"),
        ("E", "Omar", "Khan", "omar@example.com", placeholder_phone, "Goa", None),
        ("F", "Ravi", "Raman", "ravi@example.com", "9000000001", "Pune", None),
        (None, None, None, None, None, None, None),
    ]
    matched_df = match_customers(
        feed(spark, CUSTOMERS_RAW, incoming_rows),
        create_df(spark, SHOP_CUSTOMERS, existing_rows),
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            matched_df,
            "row_no",
            "decision",
            "customer_id",
            "last_name",
            "email",
            "city",
        )
    ] == [
        ("match", 1, "Raman", "asha@example.com", "Delhi"),
        ("match", 1, "Raman", "asha@example.com", "Delhi"),
        ("match", 2, "Iyer", "devan@example.com", "Agra"),
        ("match", 3, "Sethi", "m.s@example.org", "goa"),
        ("new", None, "Khan", "omar@example.com", "Goa"),
        ("new", None, "Raman", "ravi@example.com", "Pune"),
        ("new", None, None, None, None),
    ]


def test_tied_candidates_are_flagged_for_review(spark):
    existing_rows = [
        (customer_id, "Tara", "Menon", f"{local_part}@example.com", None, None, None)
        for customer_id, local_part in enumerate("tT")
    ]
    incoming_df = feed(
        spark,
        CUSTOMERS_RAW,
        [("A", "Tara", "Menon", "t@example.com", None, None, None)],
    )
    matched_df = match_customers(
        incoming_df, create_df(spark, SHOP_CUSTOMERS, existing_rows)
    )
    assert collect_sorted_tuples(matched_df, "decision", "customer_id") == [
        ("review", None)
    ]


@pytest.mark.parametrize("namesakes", [1, 200])
def test_fuzzy_matches_email_and_phone_despite_name_collisions(spark, namesakes):
    existing_rows = [
        (n, "Tara", "Menon", f"other{n}@example.com", f"+91-8{n:09d}", "Pune", None)
        for n in range(namesakes)
    ]
    existing_rows.append(
        (999, "Tara", "Menon", "tara.menon@example.com", "+91-9000012345", "Pune", None)
    )
    incoming_df = feed(
        spark,
        CUSTOMERS_RAW,
        [("A", "Tara", "Menon", "tra.menon@example.com", "9000012845", "Pune", None)],
    )
    matched_df = match_customers(
        incoming_df, create_df(spark, SHOP_CUSTOMERS, existing_rows)
    )
    assert collect_sorted_tuples(
        matched_df, "decision", "customer_id", "match_score"
    ) == [("match", 999, 12)]


def test_matching_precision_and_recall_on_noisy_and_held_out_customers(
    spark, medium_dir
):
    existing_df = read_table(spark, medium_dir, SHOP_CUSTOMERS)
    customers = existing_df.orderBy("customer_id").collect()
    rng = random.Random(5)
    noisy_rows = []
    for customer in customers:
        typo_index = rng.randrange(len(customer.last_name) or 1)
        last_name = (
            customer.last_name[:typo_index] + customer.last_name[typo_index + 1 :]
        )
        email, phone_number = rng.choice(
            [
                (customer.email, None),
                (f"new{customer.customer_id}@example.org", customer.phone),
            ]
        )
        attributes = (
            customer.first_name,
            last_name,
            email,
            phone_number,
            customer.city,
            str(customer.registration_date),
        )
        noisy_rows.append((customer.customer_id, None, *attributes))
    max_known_id = customers[len(customers) * 3 // 4].customer_id

    matched_df = match_customers(
        create_df(spark, CUSTOMERS_RAW, noisy_rows),
        existing_df.filter(f"customer_id <= {max_known_id}"),
    )
    results = collect_sorted_tuples(matched_df, "row_no", "customer_id")
    true_positives = [
        true_id == matched_id
        for true_id, matched_id in results
        if true_id <= max_known_id
    ]
    false_positives = [
        true_id != matched_id
        for true_id, matched_id in results
        if matched_id is not None
    ]
    assert len(results) == len(customers)
    assert sum(true_positives) >= 0.97 * len(true_positives) and sum(
        false_positives
    ) <= 0.005 * len(false_positives)

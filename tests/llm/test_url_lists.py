"""Captures are evaluated against the URL list entries active at fetch time."""

from datetime import UTC, datetime, timedelta
from random import Random

from tallyhouse.llm.url_lists import (
    ACTIONS,
    flag_blocked_captures,
    build_validity_intervals,
)
from tests.llm.corpora import collect_and_check_passthrough, corpus, rows_match

ENTRY_SCHEMA = "list_name string, pattern string, action string, listed_at timestamp, expires_at timestamp"
CAPTURE_SCHEMA = "url string, fetched_at timestamp, day int"


def at(day):
    return (
        None if day is None else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=day)
    )


def evaluate_captures(spark, entries, captures):
    entries_df = corpus(
        spark,
        [(*entry[:3], at(entry[3]), at(entry[4])) for entry in entries],
        ENTRY_SCHEMA,
    )
    captures_df = corpus(
        spark, [(url, at(day), day) for url, day in captures], CAPTURE_SCHEMA
    )
    flagged_rows = collect_and_check_passthrough(
        flag_blocked_captures(captures_df, build_validity_intervals(entries_df))
    )
    return [(row.url, row.day, row.blocked, row.n_active) for row in flagged_rows]


def test_handles_interval_boundaries_pattern_edge_cases_and_malformed_rows(spark):
    entries = [
        ("a", "Bad.example", "block", 10, None),
        ("a", "bad.example", "block", 10, 12),
        ("a", "bad.example", "remove", 20, None),
        ("a", "bad.example", "block", 30, 40),
        ("a", "bad.example", "remove", 30, None),
        (None, "https://bad.example/docs/", "ALLOW", 15, None),
        ("a", "192.0.2.1", "block", 0, None),
        *[
            ("a", None, "block", 0, None),
            ("a", "ok.example", None, 0, None),
            ("a", "ok.example", "block", None, None),
        ],
    ]
    expected = [
        *(("http://bad.example/", day, True, 1) for day in (10, 19, 30)),
        *(("http://bad.example/", day, False, 0) for day in (9, 20, 40)),
        *[(" HTTPS://user@WWW.bad.example.:8080?q=/docs", 16, True, 1)] * 2,
        ("bad.example/docs/a#top", 14, True, 1),
        ("bad.example//docs/a", 16, False, 2),
        ("http://bad.example/docsx", 16, True, 1),
        ("http://" + "x." * 20_000 + "bad.example" + "/y" * 20_000, 16, True, 1),
        ("http://192.0.2.1/x", 1, True, 1),
        *(
            (url, 16, False, 0)
            for url in (
                "http://notbad.example",
                "http://bad.example@ok.example",
                "",
                "//",
                None,
            )
        ),
        ("http://bad.example/", None, False, 0),
    ]
    rows_match(
        evaluate_captures(spark, entries, [row[:2] for row in expected]), expected
    )


def test_random_histories_match_log_replay(spark, as_if_large):
    rng = Random(3)
    hosts = ["a.example", "x.a.example", "b.example"]
    paths = ["", "/p", "/p/q"]
    entries = [
        (
            rng.choice("kl"),
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(ACTIONS),
            day,
            expiry,
        )
        for day in rng.choices(range(60), k=120)
        for expiry in [rng.choice([None, day, day + 5])]
    ]
    captures = [
        (rng.choice(hosts) + rng.choice(paths), rng.randrange(65)) for _ in range(300)
    ]

    def replay_log(url, day):
        state = {}
        for list_name, pattern, action, listed_day, expiry in sorted(
            entries,
            key=lambda entry: (
                entry[3],
                ACTIONS.index(entry[2]),
                99 if entry[4] is None else entry[4],
            ),
        ):
            if listed_day <= day and f".{pattern}/" in f".{url}/":
                state[list_name, pattern] = (
                    action if expiry is None or day < expiry else "remove"
                )
        active_rules = [
            (pattern.count("."), pattern.count("/"), action == "block")
            for (_, pattern), action in state.items()
            if action != "remove"
        ]
        return url, day, max(active_rules, default=[False])[-1], len(active_rules)

    rows_match(
        evaluate_captures(spark, entries, captures),
        [replay_log(*capture) for capture in captures],
    )


def test_handles_empty_lists_and_empty_captures(spark):
    assert evaluate_captures(spark, [], [("http://a.example", 1)]) == [
        ("http://a.example", 1, False, 0)
    ]
    assert evaluate_captures(spark, [("a", "a.example", "block", 0, None)], []) == []

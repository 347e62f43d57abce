"""Test point-in-time URL filtering on synthetic data against known results and a replay of the blocklist entries."""

import datetime as dt
import random

from quartermill.llm.url_filter import (
    ACTIONS,
    flag_blocked_captures,
    validity_intervals,
)
from tests.support import assert_same, at, day, create_df

ENTRIES_SCHEMA = "list_name string, pattern string, action string, effective_on date"
CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz"
MARCH = day("2024-03-01")
APRIL = day("2024-04-01")
MAY = day("2024-05-01")


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("spam", "A.example", "block", MARCH),
        ("spam", "https://a.example./", "block", day("2024-03-15")),
        ("spam", "a.example", "remove", APRIL),
        ("spam", "a.example", "remove", MAY),
        ("spam", "a.example", "block", MAY),
        ("spam", "a.example", "unheard of", day("2024-06-01")),
        ("spam", "a.example", "remove", None),
        ("spam", "/only/a/path", "block", MAY),
        (None, "b.example", "block", MAY),
        ("spam", None, None, MAY),
    ]
    intervals_df = validity_intervals(create_df(spark, entries, ENTRIES_SCHEMA)).select(
        "pattern", "valid_from", "valid_until"
    )
    assert_same(
        intervals_df,
        [
            ("a.example", at("2024-03-01"), at("2024-04-01")),
            ("a.example", at("2024-05-01"), None),
        ],
    )


def test_flag_blocked_captures_boundary_cases(spark):
    entries = [
        ("spam", "a.example", "block", MARCH),
        ("spam", "a.example", "remove", APRIL),
        ("appeals", "a.example/news", "allow", MARCH),
    ]
    cases = [
        ("http://a.example/", "2024-02-29 23:59:59.999999", False, None),
        ("http://a.example/", "2024-03-01", True, "a.example"),
        ("http://a.example/", "2024-03-01", True, "a.example"),
        (
            " HTTPS://me@WWW.A.Example.:8080?x=/news",
            "2024-03-31 23:59:59.999999",
            True,
            "a.example",
        ),
        ("http://a.example/", "2024-04-01", False, None),
        (
            "http://m.a.example/news/a b#top",
            "2024-03-10 02:30",
            False,
            "a.example/news",
        ),
        ("http://a.example/newsletter", "2024-03-10", True, "a.example"),
        ("http://nota.example/a.example", "2024-03-10", False, None),
        ("http://a.example@b.example/", "2024-03-10", False, None),
        (
            f"http://{'x.' * 20_000}a.example{'/y' * 20_000}",
            "2024-03-10",
            True,
            "a.example",
        ),
        ("", "2024-03-10", False, None),
        (None, "2024-03-10", False, None),
        ("http://a.example/", None, False, None),
    ]
    rows = [
        (url, fetched_at and at(fetched_at), i, "clash")
        for i, (url, fetched_at, _, _) in enumerate(cases)
    ]
    captures_df = create_df(spark, rows, f"{CAPTURES_SCHEMA}, day int, blocked string")
    entries_df = create_df(spark, entries, ENTRIES_SCHEMA)
    flagged_df = flag_blocked_captures(captures_df, entries_df).select(
        "day", "blocked", "matched_pattern"
    )
    assert_same(flagged_df, [(i, *case[2:]) for i, case in enumerate(cases)])
    assert_same(
        flag_blocked_captures(captures_df, entries_df.limit(0)).select("blocked"),
        [(False,)] * len(cases),
    )
    assert flag_blocked_captures(captures_df.limit(0), entries_df).isEmpty()


def test_point_in_time_join_matches_entry_replay(spark):
    rng = random.Random(0)
    patterns = ["example", "a.example", "a.example/x", "a.example/x/y", "b.a.example"]
    patterns_by_url = {
        "a.example/x/y/z": patterns[:4],
        "b.a.example/x": patterns[:3] + patterns[4:],
        "c.example": patterns[:1],
    }
    timestamps = [at("2024-03-08") + dt.timedelta(hours=3 * i) for i in range(40)]
    entries = [
        tuple(map(rng.choice, ("pq", patterns, [*ACTIONS, "remove"], timestamps)))
        for _ in range(150)
    ]

    def is_blocked(url, as_of):
        state = {}
        for name, pattern, action, effective_on in sorted(
            entries, key=lambda entry: (entry[3], ACTIONS.index(entry[2]))
        ):
            if effective_on <= as_of and pattern in patterns_by_url[url]:
                state[name, pattern] = action
        active = [
            (patterns.index(key[1]), action == "block")
            for key, action in state.items()
            if action != "remove"
        ]
        return max(active, default=(0, False))[1]

    fetch_times = [
        timestamp - dt.timedelta(microseconds=offset)
        for timestamp in timestamps
        for offset in (0, 1)
    ]
    rows = [
        (url, fetched_at, is_blocked(url, fetched_at))
        for url in patterns_by_url
        for fetched_at in fetch_times
    ]
    entries_df = create_df(
        spark, entries, ENTRIES_SCHEMA.replace("date", "timestamp_ntz")
    )
    flagged_df = flag_blocked_captures(
        create_df(spark, rows, CAPTURES_SCHEMA), entries_df
    )
    assert_same(flagged_df.select("url", "fetched_at", "blocked"), rows)

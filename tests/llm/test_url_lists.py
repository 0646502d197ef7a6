"""Tests for point-in-time URL list matching, checked against brute force. Hosts and lists are synthetic."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from functools import cache
from random import Random

from pyspark.sql import functions as F

from tallymart.llm.frames import create_local_dataframe
from tallymart.llm.url_lists import classify_captures, build_validity_intervals
from tallymart.llm.urls import host_labels, path_segments, scope_key
from tests.support.frames import row_multiset

ENTRIES_SCHEMA = "list_name string, pattern string, action string, listed_at timestamp"
CAPTURES_SCHEMA = "url string, fetched_at timestamp"
ACTIONS = ["remove", "allow", "block"]


def day(offset):
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(offset)


def test_urls_are_normalised(spark):
    cases = {
        " HTTPS://ann:pw@WWW.Shop.example.:8080/A//b/?q=/c#d": "example.shop.www/A/b",
        "shop.example/%61ds/./a+b": "example.shop/ads/a+b",
        "http://good.example@bad.example\\x/100%": "example.bad/x/100%",
        "shop.example/../a/b/%2E%2e/c/...": "example.shop/a/c/...",
        "//10.0.0.1:80": "10.0.0.1/",
        "http://[2001:DB8::1]/x": "[2001:db8::1]/x",
        "http://": "/",
        "not a url": "/",
        "/path/only": "/",
        None: "/",
    }
    key_col = scope_key(host_labels(F.col("url")), path_segments(F.col("url")))
    urls_df = create_local_dataframe(spark, "url string", [(url,) for url in cases])
    assert dict(urls_df.select("url", key_col).collect()) == cases


def test_builds_validity_intervals_from_entries(spark):
    changes = [
        ("block", None),
        ("remove", day(2)),
        ("allow", day(5)),
        ("remove", day(5)),
    ]
    entries_df = create_local_dataframe(
        spark, ENTRIES_SCHEMA, [("l", "a.example", *change) for change in changes * 2]
    )
    assert row_multiset(
        build_validity_intervals(entries_df), "action", "valid_from", "valid_to"
    ) == {
        ("block", None, day(2)): 1,
        ("allow", day(5), None): 1,
    }


def test_verdicts_match_brute_force_with_host_skew(large_table_session):
    rng = Random(0)
    hosts = ["a.example", "m.a.example", "x.m.a.example", "ba.example"]
    paths = ["", "/ads", "/ads/big", "/adsense"]
    entries = [
        (rng.choice("pq"), rng.choice(hosts[:2]), rng.choice(paths[:3]), action, day(n))
        for action in ACTIONS
        for n in rng.choices(range(0, 4000, 200), k=25)
    ]
    captures = [
        (rng.choice(hosts), rng.choice(paths), day(rng.randrange(0, 4000, 4)))
        for _ in range(9000)
    ]

    @cache
    def get_expected_verdict(host, path, fetched_at):
        latest_entries = {
            entry[:3]: entry
            for entry in sorted(
                entries, key=lambda entry: (entry[4], ACTIONS.index(entry[3]))
            )
            if entry[4] <= fetched_at
        }
        matching_rules = [
            (
                -len(domain),
                -len(path_prefix),
                action != "block",
                list_name,
                action,
                listed_at,
            )
            for list_name, domain, path_prefix, action, listed_at in latest_entries.values()
            if action != "remove"
            and f".{host}".endswith(f".{domain}")
            and f"{path}/".startswith(f"{path_prefix}/")
        ]
        return min(matching_rules)[3:] if matching_rules else (None, "unlisted", None)

    classified_df = classify_captures(
        create_local_dataframe(
            large_table_session,
            CAPTURES_SCHEMA,
            [(f"//{h}{p}", t) for h, p, t in captures],
        ),
        create_local_dataframe(
            large_table_session,
            ENTRIES_SCHEMA,
            [(n, h + p, a, t) for n, h, p, a, t in entries],
        ),
    )
    assert row_multiset(
        classified_df, "url", "fetched_at", "list_name", "verdict", "listed_at"
    ) == Counter(
        (f"//{host}{path}", fetched_at, *get_expected_verdict(host, path, fetched_at))
        for host, path, fetched_at in captures
    )


def test_resolves_dot_segments_before_matching(spark):
    cases = {
        "a.example/news/../ads": "block",
        "a.example/ads/big/../x": "block",
        "a.example/ads/../news": "unlisted",
        "a.example" + "/x" * 50_000 + "/.." * 50_000 + "/ads": "block",
    }
    entries_df = create_local_dataframe(
        spark, ENTRIES_SCHEMA, [("l", "a.example/ads", "block", None)]
    )
    captures_df = create_local_dataframe(
        spark, CAPTURES_SCHEMA, [(url, day(0)) for url in cases]
    )
    assert (
        dict(
            classify_captures(captures_df, entries_df)
            .select("url", "verdict")
            .collect()
        )
        == cases
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    entries = [
        (None, "bad.example", " Block", None),
        ("l", None, "block", day(0)),
        ("l", "", "block", day(0)),
        ("l", "fine.example", None, day(0)),
    ]
    cases = [
        (None, day(1), "bad_url"),
        ("", day(1), "bad_url"),
        ("http://bad.example", None, "undated"),
        ("http://fine.example", day(1), "unlisted"),
        ("http://bad.example", day(1), "block"),
        ("http://bad.example", day(1), "block"),
        ("http://" + "a." * 50_000 + "bad.example" + "/b" * 50_000, day(1), "block"),
    ]
    schema = f"{CAPTURES_SCHEMA}, expected string, visit int, rule int, verdict int"
    captures_df = create_local_dataframe(
        spark, schema, [(*case, 1, 2, 3) for case in cases]
    )
    classified_df = classify_captures(
        captures_df, create_local_dataframe(spark, ENTRIES_SCHEMA, entries)
    )
    assert row_multiset(
        classified_df, "expected", "verdict", "visit", "rule"
    ) == Counter((expected, expected, 1, 2) for _, _, expected in cases)


def test_handles_empty_input(spark):
    empty_entries_df = create_local_dataframe(spark, ENTRIES_SCHEMA, [])
    assert (
        classify_captures(
            create_local_dataframe(spark, CAPTURES_SCHEMA, []), empty_entries_df
        ).collect()
        == []
    )
    captures_df = create_local_dataframe(
        spark, CAPTURES_SCHEMA, [("a.example", day(0))]
    )
    assert (
        classify_captures(captures_df, empty_entries_df).first().verdict == "unlisted"
    )

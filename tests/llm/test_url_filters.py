"""Tests for URL filtering. All hosts and filter lists are synthetic."""

import posixpath
import random
from itertools import product

from pyspark.sql import functions as F

from studytide.llm.url_filters import (
    ACTIONS,
    classify_captures,
    build_validity_intervals,
)
from studytide.session import create_small_df
from tests.llm.texts import sort_rows, collect_sorted_tuples, with_conflicting_columns

SECONDS_PER_DAY = 86_400


def make_entries_df(spark, rows):
    df = create_small_df(
        spark, rows, "list_name string, pattern string, action string, day bigint"
    )
    return with_conflicting_columns(
        df.withColumn("dated_at", F.timestamp_seconds(F.col("day") * SECONDS_PER_DAY))
    )


def make_captures_df(spark, rows):
    df = create_small_df(spark, rows, "page_id bigint, url string, day bigint")
    return with_conflicting_columns(
        df.withColumn("fetched_at", F.timestamp_seconds(F.col("day") * SECONDS_PER_DAY))
    )


def replay_history(history: list[tuple], host: str, path: str, day: int) -> str:
    """Return the expected verdict by applying list entries in date order, up to and including ``day``."""
    state = {}
    for list_name, pattern, action, entry_day in sorted(
        history, key=lambda entry: (entry[3], ACTIONS.index(entry[2]))
    ):
        if entry_day <= day:
            state[list_name, pattern] = action
    matches = []
    for (_, pattern), action in state.items():
        domain, slash, prefix = pattern.partition("/")
        if (
            action != "remove"
            and f".{host}".endswith(f".{domain}")
            and f"{path}/".startswith(f"{slash}{prefix}/")
        ):
            matches.append((pattern.count("/"), domain.count("."), action))
    return max(matches)[2] if matches else "unlisted"


def test_builds_validity_intervals_from_entries(spark):
    history = [
        ("spam", "HTTP://A.test:80/", "block", None),
        *(("spam", "a.test", "remove", 10), ("spam", "a.test", "remove", 10)),
        *(("spam", "*.a.test", "allow", 12), ("spam", "a.test.", "Block", 12)),
        ("spam", "a.test", "remove", 400),
        (None, "a.test/x//y/", "allow", 5),
        *(("spam", None, "block", 1), ("spam", "", "block", 1)),
        *(("spam", "a.test", None, 11), ("spam", "a.test", "?", 11)),
    ]
    day_columns = [
        F.unix_seconds(bound) / SECONDS_PER_DAY for bound in ("valid_from", "valid_to")
    ]
    assert collect_sorted_tuples(
        build_validity_intervals(make_entries_df(spark, history)).select(
            "list_name", "pattern", "action", *day_columns
        )
    ) == [
        ("", "a.test/x/y", "allow", 5, None),
        ("spam", "a.test", "block", 12, 400),
        ("spam", "a.test", "block", None, 10),
        ("spam", "a.test", "remove", 10, 12),
        ("spam", "a.test", "remove", 400, None),
    ]


def test_verdicts_match_history_replay(spark, many_partitions):
    rng = random.Random(0)
    hosts = [
        "a.test",
        "a.test",
        "a.test",
        "www.a.test",
        "x.www.a.test",
        "aa.test",
        "b.test",
    ]
    paths = ["", "/news", "/news/2024", "/newsletter"]
    history = [
        (
            rng.choice("pq"),
            rng.choice(hosts) + rng.choice(paths),
            rng.choice([*ACTIONS, "remove"]),
            rng.randrange(300),
        )
        for _ in range(400)
    ]
    captures = [
        (rng.choice(hosts), rng.choice(paths), rng.randrange(-5, 305))
        for _ in range(2000)
    ]
    rows = [
        (page_id, f"https://{host}{path}?q=1", day)
        for page_id, (host, path, day) in enumerate(captures)
    ]
    classified_df = classify_captures(
        make_captures_df(spark, rows), make_entries_df(spark, history)
    ).select("page_id", "verdict")
    assert collect_sorted_tuples(classified_df) == sort_rows(
        (page_id, replay_history(history, *capture))
        for page_id, capture in enumerate(captures)
    )


def test_classifies_edge_case_captures(spark):
    patterns = ("bad.test", "good.test/a b+c", "10.0.0.1", "0.2", "[::1]")
    history = [
        *(("spam", pattern, "block", 10) for pattern in patterns),
        ("old", "gone.test", "block", None),
    ]
    history.append(("old", "gone.test", "remove", 20))
    cases = [
        (" HTTPS://user:word@Sub.BAD.test.:8443#top", 10, "block"),
        ("https://bad.test@good.test/", 10, "unlisted"),
        ("https://bad.test\\@good.test/", 10, "block"),
        ("https://good.test/?next=//bad.test", 10, "unlisted"),
        ("good.test//a%20b+c/d", 10, "block"),
        ("good.test/100%", 10, "unlisted"),
        *(
            ("http://10.0.0.1/", 10, "block"),
            ("http://10.0.0.2/", 10, "unlisted"),
            ("http://[::1]:80/", 10, "block"),
        ),
        (f"http://{'a.' * 50_000}bad.test{'/b' * 50_000}", 10, "block"),
        *(
            ("bad.test", 9, "unlisted"),
            ("bad.test", None, "block"),
            ("bad.test", None, "block"),
        ),
        *(
            ("gone.test", -9999, "block"),
            ("gone.test", 20, "unlisted"),
            ("gone.test", None, "unlisted"),
        ),
        *(
            (None, 10, "invalid"),
            ("", None, "invalid"),
            ("not a url", 10, "invalid"),
            ("http:///x", 10, "invalid"),
        ),
    ]
    captures_df = make_captures_df(spark, [(None, url, day) for url, day, _ in cases])
    entries_df = make_entries_df(spark, history)
    expected = [(url, verdict, verdict == "unlisted") for url, _, verdict in cases]
    assert collect_sorted_tuples(
        classify_captures(captures_df, entries_df).select("url", "verdict", "kept")
    ) == sort_rows(expected)
    assert (
        classify_captures(captures_df, entries_df.limit(0)).filter("kept").count()
        == len(cases) - 4
    )
    assert classify_captures(captures_df.limit(0), entries_df).collect() == []


def test_urls_are_normalised_before_matching(spark):
    history = [
        *(
            ("spam", pattern, "block", 0)
            for pattern in ("bücher.test", "xn--caf-dma.test", "bad.test", "a.test/x")
        ),
        ("spam", "bad.test/open", "allow", 0),
    ]
    expected_verdicts = {
        "http://xn--bcher-kva.test/": "block",
        "http://www.CAFÉ.test/": "block",
        "http://cafe.test/": "unlisted",
        "http://ｂａｄ。test/": "block",
        f"http://{'é' * 300}.bad.test/": "block",
        "http://a.test/y/../x/z": "block",
        "http://a.test/../.././x": "block",
        "http://a.test/x/..": "unlisted",
        "http://bad.test/open/%2e%2E/closed": "block",
        "http://bad.test/open/.../page": "allow",
    }
    classified_df = classify_captures(
        make_captures_df(spark, [(1, url, 1) for url in expected_verdicts]),
        make_entries_df(spark, history),
    )
    assert dict(classified_df.select("url", "verdict").collect()) == expected_verdicts


def test_path_normalisation_matches_posix_normpath(spark):
    paths = [
        "/".join(segments) for segments in product(["a", "b", "", ".", ".."], repeat=4)
    ]
    intervals_df = build_validity_intervals(
        make_entries_df(spark, [(path, f"a.test/{path}", "block", 0) for path in paths])
    )
    expected = {
        path: f"a.test{posixpath.normpath(f'/./{path}')}".rstrip("/") for path in paths
    }
    assert dict(intervals_df.select("list_name", "pattern").collect()) == expected

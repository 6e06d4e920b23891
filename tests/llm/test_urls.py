"""Tests for canonical URLs, the as-of join and dated block/allow lists. All hosts are fake."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from playmart.llm.as_of import join_as_of
from playmart.llm.url_lists import (
    drop_blocked,
    judge_captures,
    build_validity_intervals,
)
from playmart.llm.urls import canonicalize_url
from playmart.session import settings
from tests.llm.support import (
    preserves_conflicting_columns,
    disable_broadcast,
    has_python_udf,
    with_conflicting_columns,
)
from tests.support import parse_timestamp, to_multiset, make_df, holds

ENTRIES_SCHEMA = "list_name string, pattern string, action string, dated timestamp_ntz, expires timestamp_ntz"
CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz"

MANY_PARTITIONS_SETTINGS = {
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

CANONICAL_URL_CASES = {
    "HTTP://User:pw@WWW.Example.COM.:80": "http://www.example.com/",
    " <https://example.com:443/a/./b/../C%2fd%7E?z=1&utm_source=x&a=%41#top>\n": (
        "https://example.com/a/C%2Fd~?a=A&z=1"
    ),
    "https://example.com:80/../a/..": "https://example.com:80/",
    "example.com" + "/a/./b/.." * 30_000: "http://example.com" + "/a" * 30_000 + "/",
    "example.com:8080/100%?": "http://example.com:8080/100%",
    "//example.com/a//b/": "http://example.com/a//b/",
    "http://[2001:DB8::1]/x@y": "http://[2001:db8::1]/x@y",
    **dict.fromkeys(
        [None, "", "http://", "/only/a/path", "two words", "http://host:port/"]
    ),
}


def hour(number):
    return (
        None
        if number is None
        else parse_timestamp("2018-11-03 20:00") + timedelta(hours=number)
    )


def entries(spark, *rows):
    return make_df(
        spark, ENTRIES_SCHEMA, [(*row[:3], *map(hour, row[3:])) for row in rows]
    )


def test_canonicalizes_url_variants(spark):
    urls_df = make_df(spark, "url string", [(url,) for url in CANONICAL_URL_CASES])
    assert (
        dict(urls_df.select("url", canonicalize_url(col("url"))).collect())
        == CANONICAL_URL_CASES
    )


def test_decodes_percent_encoded_host(spark):
    urls_df = make_df(spark, "url string", [("http://%41%2eexample/",)])
    assert holds(urls_df.select(canonicalize_url(col("url"))), ("http://a.example/",))


@pytest.mark.parametrize("strictly_earlier", [False, True])
def test_as_of_join_selects_latest_version_across_blocks_and_ties(
    spark, pick, strictly_earlier
):
    def make_rows(count):
        keys = [*"aabcdef", None]
        hour_offsets = [None, -9000, 0, 0.25, 0.5, 1, 1.5, 4, 4.5, 300]
        return [
            (pick.choice(keys), hour(pick.choice(hour_offsets)), n)
            for n in range(count)
        ]

    def get_latest_version(key, ts):
        candidates = [
            row[1:] for row in versions if key and ts and row[0] == key and row[1]
        ]
        eligible = [
            row
            for row in candidates
            if row[0] < ts or row[0] == ts and not strictly_earlier
        ]
        return max(eligible, default=None)

    probes = make_rows(200)
    versions = make_rows(30)
    schema = "key string, ts timestamp_ntz, n int"
    input_dfs = (make_df(spark, schema, rows) for rows in (probes, versions))
    with settings(spark, MANY_PARTITIONS_SETTINGS):
        result_df = join_as_of(*input_dfs, ["key"], "ts", strictly_earlier)
    assert holds(
        result_df, *((*probe, get_latest_version(*probe[:2])) for probe in probes)
    )


def test_as_of_join_spreads_skewed_key_and_timestamp_across_partitions(spark):
    probes_df = spark.range(20_000, numPartitions=20).selectExpr(
        "0L AS key", "5L AS ts"
    )
    versions_df = spark.range(9).selectExpr("0L AS key", "id AS ts")
    with settings(spark, MANY_PARTITIONS_SETTINGS):
        row_counts = to_multiset(
            join_as_of(probes_df, versions_df, ["key"], "ts"),
            "version.ts",
            spark_partition_id(),
        )
    assert (
        {ts for ts, _ in row_counts} == {5}
        and row_counts.total() == 20_000
        and max(row_counts.values()) < 6000
    )


def test_entries_are_valid_until_expired_or_superseded(spark):
    entries_df = entries(
        spark,
        *[("spam", "*.A.example", "block", 0, None)] * 2,
        ("spam", "a.example", "allow", 0, None),
        ("spam", "http://a.example/", "remove", 5, None),
        ("spam", "a.example", "BLOCK", 9, 12),
        (None, "a.example/x/", "allow", 2, None),
        ("spam", "b.example", "block", 3, 3),
        ("spam", None, "block", 1, None),
        ("spam", "c.example", None, 1, None),
        ("spam", "c.example", "block", None, None),
    )
    assert holds(
        build_validity_intervals(with_conflicting_columns(entries_df)),
        ("spam", "a.example", "block", hour(0), hour(5)),
        ("spam", "a.example", "block", hour(9), hour(12)),
        ("", "a.example/x", "allow", hour(2), None),
    )


def reference_verdict(host, path, fetch_hour, list_entries):
    active_rules = []
    for name, pattern in {entry[:2] for entry in list_entries}:
        domain, slash, prefix = pattern.partition("/")
        matches_url = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
            f"{slash}{prefix}/"
        )
        history = [
            (start, ["remove", "allow", "block"].index(action), end or 999, action)
            for *rule, action, start, end in list_entries
            if rule == [name, pattern] and start <= fetch_hour
        ]
        *_, end, action = max(history, default=(0, "remove"))
        if matches_url and action != "remove" and fetch_hour < end:
            active_rules.append(
                (domain.count("."), pattern.count("/"), action, name, pattern)
            )
    return max(active_rules, default=("unlisted", None, None))[-3:]


def test_verdicts_match_brute_force_reference(spark, pick):
    hosts = [
        "a.example",
        "www.a.example",
        "x.www.a.example",
        "nota.example",
        "b.example",
    ]
    paths = ["", "", "/forum", "/forum/7", "/forums"]
    list_entries = [
        (
            pick.choice(["spam", "malware"]),
            pick.choice(hosts[:2] + hosts[4:]) + pick.choice(paths[:4]),
            pick.choice(["block", "allow", "remove", "remove"]),
            pick.randrange(1, 20) / 2,
            pick.choice([None, pick.randrange(1, 24) / 2]),
        )
        for _ in range(60)
    ]
    captures = [
        (pick.choice(hosts), pick.choice(paths), pick.randrange(24) / 2)
        for _ in range(400)
    ]
    rows = [
        (f"HTTPS://{host.upper()}{path}?q=1", hour(fetch_hour))
        for host, path, fetch_hour in captures
    ]
    expected = [
        (*row, *reference_verdict(*capture, list_entries))
        for row, capture in zip(rows, captures)
    ]
    with disable_broadcast(spark):
        result_df = judge_captures(
            make_df(spark, CAPTURES_SCHEMA, rows), entries(spark, *list_entries)
        )
        assert holds(
            result_df.drop("valid_from", "valid_to"), *expected
        ) and not has_python_udf(result_df)
    assert {row[2] for row in expected} == {"block", "allow", "unlisted"}


def test_entry_with_query_string_matches_only_that_page(spark):
    entries_df = entries(
        spark,
        ("spam", "a.example/watch?v=7&from=x/y/z", "block", 0, None),
        ("spam", "b.example/watch", "block", 0, None),
        ("spam", "b.example/watch?v=7", "allow", 0, None),
    )
    expected = {
        "http://www.a.example/watch?from=x/y/z&utm_source=mail&v=7": "block",
        "http://a.example/watch?v=8&from=x/y/z": "unlisted",
        "http://a.example/watch/more?v=7&from=x/y/z": "unlisted",
        "http://a.example/watch": "unlisted",
        "http://b.example/watch?v=7": "allow",
        "http://b.example/watch?v=8": "block",
        "http://b.example/watch": "block",
    }
    captures_df = make_df(spark, CAPTURES_SCHEMA, [(url, hour(1)) for url in expected])
    assert holds(
        judge_captures(captures_df, entries_df).select("url", "verdict"),
        *expected.items(),
    )


def test_handles_edge_case_captures_and_empty_inputs(spark):
    long_url = f"http://{'x.' * 20_000}a.example{'/y' * 20_000}"
    rows = [
        (None, hour(1)),
        ("", hour(1)),
        ("a.example", None),
        *[(long_url, hour(1))] * 2,
    ]
    captures_df = with_conflicting_columns(
        make_df(spark, CAPTURES_SCHEMA, rows)
    ).withColumn("pattern", lit(0))
    entries_df = entries(spark, ("spam", "a.example", "block", 1, None))
    result_df = judge_captures(captures_df, entries_df)
    expected = [("invalid", None)] * 3 + [("block", "a.example")] * 2
    assert holds(
        result_df.select("verdict", "pattern"), *expected
    ) and preserves_conflicting_columns(result_df)
    assert holds(
        drop_blocked(captures_df, entries_df).select("url", "fetched_at"), *rows[:3]
    )
    assert drop_blocked(captures_df, entries_df.limit(0)).count() == 5
    assert judge_captures(captures_df.limit(0), entries_df).isEmpty()

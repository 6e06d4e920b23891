"""Tests for WARC parsing and revisit resolution, using synthetic records (some malformed)."""

from pyspark.sql.functions import lit, when

from playmart.llm.warc import parse_records, resolve_revisits
from tests.llm.support import disable_broadcast, with_conflicting_columns
from tests.support import parse_timestamp, make_df, holds

REVISIT_PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit"
URL = "http://example.com/"


def make_warc_record(warc_type, record_id, url, day, block, *more):
    header_lines = [
        "WARC/1.1",
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: 2018-11-{day:02d}T00:30:00Z",
        f"content-length: {len(block)}",
        *more,
    ]
    return "\r\n".join([*header_lines, "", ""]).encode() + block + b"\r\n\r\n"


def make_http_response(status, headers, payload=b""):
    return "\r\n".join([f"HTTP/1.1 {status}", *headers, "", ""]).encode() + payload


def response(record_id, day, *headers, url=URL, status=200, payload=None, more=()):
    block = make_http_response(
        status, headers, record_id.encode() if payload is None else payload
    )
    return make_warc_record("response", record_id, url, day, block, *more)


def revisit(record_id, day, *headers, url=URL, profile="server-not-modified"):
    block = make_http_response(304, headers) if headers else b""
    return make_warc_record(
        "revisit",
        record_id,
        url,
        day,
        block,
        f"WARC-Profile: {REVISIT_PROFILE_PREFIX}/{profile}",
    )


def parse_test_records(spark, *records):
    return parse_records(
        with_conflicting_columns(
            make_df(spark, "record binary", [(record,) for record in records])
        )
    )


def resolved(spark, *records):
    return resolve_revisits(
        with_conflicting_columns(parse_test_records(spark, *records))
    )


def test_parses_record_and_preserves_payload(spark):
    payload = bytes(range(256)) * 8000 + b"\r\n\r\nWARC/1.1\r\n"
    record = response(
        "a", 4, "X-Note: one\r\n\t two", "Location:http://x", payload=payload
    )
    row, truncated_row = (
        parse_test_records(spark, record, record[:-100]).orderBy("truncated").collect()
    )
    assert (row.captured_at, row.status, row.payload) == (
        parse_timestamp("2018-11-04 00:30"),
        200,
        payload,
    )
    assert row.headers == [("X-Note", "one two"), ("Location", "http://x")]
    assert truncated_row.truncated and not row.truncated


def test_revisit_resolves_to_latest_prior_full_response_for_canonical_url(spark):
    result_df = resolved(
        spark,
        response("old", 2),
        response("tied", 4),
        *[response("wanted", 4, url="<HTTP://Example.com:80>")] * 2,
        response("error", 5, status=500),
        response("partial", 5, status=206),
        response("cut", 5, more=["WARC-Truncated: length"]),
        response("elsewhere", 5, url="https://example.com/"),
        response("simultaneous", 7),
        revisit("too early", 2),
        *[revisit("first", 6, url=f"{URL}#top")] * 2,
        revisit("second", 7),
        revisit("other profile", 7, profile="identical-payload-digest"),
    )
    assert holds(
        result_df.select("record_id", "outcome", "response_id", "status", "payload"),
        ("too early", "no_earlier_response", None, None, None),
        *(
            (record_id, "unvalidated", "wanted", 200, b"wanted")
            for record_id in ("first", "first", "second")
        ),
    )


def test_cache_validators_must_match(spark):
    monday, friday = (f"Last-Modified: {day}" for day in ("Mon", "Fri"))
    cases = [
        (['ETag: "1"'], ['etag: "1"'], "resolved", "etag"),
        (['ETag: "1"'], ['ETag: W/"1"'], "resolved", "etag"),
        (['ETag: W/"1"'], ['ETag: "1"'], "validator_mismatch", "etag"),
        (['ETag: "1"', monday], ['ETag: "2"', monday], "validator_mismatch", "etag"),
        ([monday], ['ETag: "1"'], "validator_mismatch", "etag"),
        ([monday], ['ETag: "1"', monday], "resolved", "last-modified"),
        ([monday], [friday], "validator_mismatch", "last-modified"),
        ([], [monday], "validator_mismatch", "last-modified"),
        (['ETag: "1"'], ["Date: now"], "unvalidated", None),
    ]
    records, expected = [], []
    for i, (stored_headers, revisit_headers, outcome, validator) in enumerate(cases):
        url = f"{URL}{i}"
        records += [
            response("page", 1, *stored_headers, url=url),
            revisit("again", 2, *revisit_headers, url=url),
        ]
        expected.append(
            (url, outcome, validator, None if "mismatch" in outcome else b"page")
        )
    result_df = resolved(spark, *records)
    assert holds(result_df.select("url", "outcome", "validator", "payload"), *expected)


def test_only_permitted_headers_are_merged(spark):
    stored_headers = (
        "Content-Length: 4",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "Keep-Alive: 5",
        "Server: old",
    )
    revisit_headers = (
        "content-length: 0",
        "set-cookie: c",
        "Connection: close, X-Hop",
        "X-Hop: 1",
        "Age: 9",
    )
    (row,) = resolved(
        spark,
        response("page", 1, *stored_headers),
        revisit("again", 2, *revisit_headers),
    ).collect()
    assert row.headers == [
        ("Content-Length", "4"),
        ("Server", "old"),
        ("set-cookie", "c"),
        ("Age", "9"),
    ]


def test_excludes_hop_by_hop_headers_listed_in_any_connection_header(spark):
    revisit_headers = (
        "Connection: close",
        "connection: X-Hop , X-Other",
        "X-Hop: 1",
        "x-other: 2",
        "Age: 9",
    )
    (row,) = resolved(
        spark, response("page", 1), revisit("again", 2, *revisit_headers)
    ).collect()
    assert row.headers == [("Age", "9")]


def test_resolves_revisits_with_skewed_urls(spark, pick):
    def make_captures(count):
        return [
            (f"{URL}{pick.choice('aaaabcd')}", pick.randrange(1, 29))
            for _ in range(count)
        ]

    responses = sorted(set(make_captures(30)))
    revisits = make_captures(600)
    records = [response(f"{url} {day}", day, url=url) for url, day in responses]
    records += [revisit(str(i), day, url=url) for i, (url, day) in enumerate(revisits)]
    expected = []
    for i, (url, day) in enumerate(revisits):
        prior_days = [
            stored_day
            for stored_url, stored_day in responses
            if stored_url == url and stored_day < day
        ]
        expected.append(
            (str(i), f"{url} {max(prior_days)}".encode() if prior_days else None)
        )
    with disable_broadcast(spark):
        assert holds(
            resolved(spark, *records).select("record_id", "payload"), *expected
        )


def test_handles_malformed_records_nulls_and_empty_input(spark):
    malformed = (
        None,
        b"",
        b"\xff\xfe junk",
        revisit("no url", 2, url=""),
        revisit("no date", 99),
    )
    result_df = resolved(spark, response("page", 1), *malformed).select(
        "record_id", "outcome"
    )
    assert holds(result_df, ("no url", "malformed"), ("no date", "malformed"))

    records_df = parse_test_records(spark, response("page", 1), revisit("again", 2))
    nullable_columns = "record_id", "truncated", "headers", "payload"
    nulled_df = records_df.withColumns(
        {name: when(lit(False), records_df[name]) for name in nullable_columns}
    )
    (row,) = resolve_revisits(nulled_df).collect()
    assert (row.outcome, row.headers, row.payload) == ("unvalidated", [], b"")
    assert resolved(spark).isEmpty()

"""Tests for JSON record type coercion and validation. All invalid records here are synthetic."""

import gzip
import json
from pathlib import Path

import pytest

from playmart.plans import staging
from playmart.session import settings
from playmart.sources import drift, json_records, path_mapping
from playmart.sources.json_records import SONG_FEED, event_feed
from playmart.warehouse.tables import LOAD_ERRORS, STAGING_EVENTS, STAGING_SONGS
from tests.support import (
    LOG_PATHS,
    parse_timestamp,
    to_multiset,
    day,
    make_df,
    holds,
    write_file,
)

EVENT_FEED = event_feed(LOG_PATHS)

ACCEPTED_CASES = {
    '{"userId": 39}': ("userid", 39),
    '{"userId": "39"}': ("userid", 39),
    '{"userId": ""}': ("userid", None),
    '{"userId": null}': ("userid", None),
    '{"userid": 39}': ("userid", None),
    '{"userId": 9223372036854775807}': ("userid", 2**63 - 1),
    '{"status": 200.0}': ("status", 200),
    '{"status": "2e2"}': ("status", 200),
    '{"length": "-1.5e1"}': ("length", -15.0),
    '{"length": 0.1234567890123456789}': ("length", 0.1234567890123456789),
    '{"ts": 1541291400123}': ("ts", parse_timestamp("2018-11-04 00:30:00.123")),
    '{"ts": "-1"}': ("ts", parse_timestamp("1969-12-31 23:59:59.999")),
    '{"registration": 1540919166796}': ("registration", "1540919166796"),
    '{"registration": 1540919166796.0}': ("registration", "1540919166796"),
    '{"sessionId": 9007199254740993.0}': ("sessionid", 2**53 + 1),
    '{"sessionId": 1e16}': ("sessionid", 10**16),
    '{"sessionId": "-0.0e99999999999"}': ("sessionid", 0),
    '{"sessionId": -1500e-2}': ("sessionid", -15),
    '{"registration": 1e16}': ("registration", "10000000000000000"),
    '{"registration": 1.50}': ("registration", "1.50"),
    '{"registration": 5.0, "song": "5.0"}': ("registration", "5"),
    '{"song": "5.0", "registration": 5.0}': ("song", "5.0"),
    '{"song": "\\u0035.0"}': ("song", "5.0"),
    r'{"song": "\": 5.0,", "status": 2.0}': ("song", '": 5.0,'),
    '{"song": "2.0"}': ("song", "2.0"),
    '{"song": ""}': ("song", ""),
    r'{"song": " \"é😀\n "}': ("song", ' "é😀\n '),
    json.dumps({"song": "x" * 5000}): ("song", "x" * 5000),
    ' {"extra": {"song": "inner"}} \r': ("song", None),
    "{}": ("artist", None),
}
REJECTED_CASES = {
    '{"userId": "n/a"}': "userid",
    '{"userId": 9223372036854775808}': "userid",
    '{"userId": true}': "userid",
    '{"userId": [1]}': "userid",
    '{"sessionId": 1.5}': "sessionid",
    '{"sessionId": 1e-30}': "sessionid",
    '{"ts": 1541105830796.0001}': "ts",
    '{"status": "200.00000000000000001"}': "status",
    '{"userId": 1e-400}': "userid",
    '{"userId": 1e99999999999}': "userid",
    '{"status": 32768}': "status",
    '{"length": "NaN"}': "length",
    '{"length": "1d"}': "length",
    '{"length": 1e999}': "length",
    '{"ts": "2018-11-04"}': "ts",
    '{"ts": 9223372036854775807}': "ts",
    '{"userId": "x", "itemInSession": "y"}': "iteminsession",
}
MALFORMED_LINES = [
    '{"artist": "cut o',
    "timed out",
    "503",
    "null",
    '""',
    '[{"userId": 1}]',
    "{'userId': 1}",
    '{"length": NaN}',
    '{"userId": 1,}',
    '{"userId": 1} trailing',
    '{"userId": 1}{"userId": 2}',
    '{"userId": 1},{"userId": 2}',
    '{"userId": 1}]',
    '{"song": "x"},{"playmart end of record": ""}] junk',
    '{"length": 01.5}',
    '{"length": 1.}',
    "{1.5: 2}",
]
BLANK_LINES = ["", " \t\r", "  "]


def check(spark, bodies, feed=EVENT_FEED) -> dict:
    records_df = make_df(
        spark, "original string, body string", [(body, body) for body in bodies]
    )
    return {row.original: row for row in json_records.check(records_df, feed).collect()}


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "legacy"])
def checked(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        return check(
            spark, [*ACCEPTED_CASES, *REJECTED_CASES, *MALFORMED_LINES, *BLANK_LINES]
        )


def test_values_are_coerced_to_column_types(checked):
    for body, (column, value) in ACCEPTED_CASES.items():
        assert (checked[body].outcome, checked[body][column]) == ("good", value), body


def test_bad_value_reports_first_invalid_column(checked):
    for body, column in REJECTED_CASES.items():
        assert (checked[body].outcome, checked[body].column_name) == (
            "bad_value",
            column,
        ), body


def test_record_is_malformed_unless_single_json_object(checked):
    for body in MALFORMED_LINES:
        assert (checked[body].outcome, checked[body].column_name) == (
            "malformed",
            None,
        ), body


def test_song_feed_rejects_lossy_numeric_casts(spark):
    cases = {
        '{"year":\n 2.001e3\n}': ("good", 2001),
        '{"year": 2001.0000000000000001}': ("bad_value", None),
        '{"year": "1e-400"}': ("bad_value", None),
    }
    result = check(spark, cases, SONG_FEED)
    assert {body: (row.outcome, row.year) for body, row in result.items()} == cases


def test_schema_drift_counts_each_top_level_key_once_by_type(spark):
    bodies = [
        '{"year": 1, "year": 2, "YEAR": "1", "a\\u0062": {"title": "x"}}',
        '{"year": "\\": 5", "title": null, "ab": true, "duration": -1e999}',
        "{}",
        '{"cut": ',
    ]
    rows = [(day("2019-02-01"), body) for body in bodies]
    report_df = drift.report_schema_drift(
        make_df(spark, "delivery_date date, body string", rows), SONG_FEED
    )
    assert report_df.count() == 12 and holds(
        report_df.filter("present > 0").drop("source", "delivery_date"),
        ("year", "expected", 3, 2, 0, 1, 1, 0),
        ("title", "expected", 3, 1, 1, 0, 0, 0),
        ("duration", "expected", 3, 1, 0, 0, 1, 0),
        ("YEAR", "wrong_case", 3, 1, 0, 1, 0, 0),
        ("ab", "unknown", 3, 2, 0, 0, 0, 2),
    )


def test_blank_lines_are_skipped(checked):
    assert {checked[body].outcome for body in BLANK_LINES} == {"blank"}


def test_paths_can_be_nested_missing_repeated_or_differ_in_case(spark):
    paths = ["$.who.names[1]", None, "$['a.b']", '$["k"]', None, "$.K", None, "$.k"]
    body = '{"who": {"names": ["x", "y"]}, "auth": "z", "a.b": "dotted", "k": "low", "K": "up"}'
    row = check(spark, [body], event_feed(paths + [None] * 10))[body]
    result = (row.artist, row.auth, row.firstname, row.gender, row.lastname, row.level)
    assert result == ("y", None, "dotted", "low", "up", "low")


def test_invalid_path_mapping_raises():
    with pytest.raises(ValueError, match="needs 18 paths"):
        event_feed(LOG_PATHS[:-1])
    with pytest.raises(ValueError, match="not a JSON path"):
        path_mapping.split_path("artist")


def test_path_mapping_allows_unmapped_columns(spark):
    mapping_df = make_df(
        spark, "column_no bigint, json_path string", [(2, "$.b"), (19, "$.z")]
    )
    assert path_mapping.from_rows(mapping_df) == [None, "$.b"] + [None] * 16


def test_log_load_appends_from_nested_and_compressed_files(warehouse, tmp_path):
    write_file(tmp_path / "logs/2018/11/a.json", {"userId": "1"}, "", {"userId": "1"})
    (tmp_path / "logs/b.json.gz").write_bytes(gzip.compress(b'{"userId": 2}\r\n'))
    for _ in range(2):
        staging.load_folder(warehouse, EVENT_FEED, str(tmp_path / "logs"))
    assert to_multiset(warehouse.read(STAGING_EVENTS), "userid") == {(1,): 4, (2,): 2}
    assert warehouse.read(LOAD_ERRORS).isEmpty()


def test_song_load_parses_multiline_json_and_truncates_long_text(warehouse, tmp_path):
    long_text = "😀" * 1001
    song = {
        "song_id": "S1",
        "title": long_text,
        "artist_name": long_text,
        "artist_location": long_text,
    }
    write_file(tmp_path / "songs/A/B/1.json", json.dumps(song, indent=2))
    write_file(
        tmp_path / "songs/A/2.json", {"song_id": "S2", "TITLE": "ignored", "year": ""}
    )
    write_file(tmp_path / "songs/empty.json", "")
    staging.load_folder(warehouse, SONG_FEED, str(tmp_path / "songs"))
    assert holds(
        warehouse.read(STAGING_SONGS).select(*song),
        ("S1", long_text[:1000], long_text[:1000], long_text),
        ("S2", None, None, None),
    )


def test_load_exceeding_max_errors_stages_nothing_and_reports_errors(
    warehouse, tmp_path
):
    write_file(tmp_path / "logs/a.json", {"userId": 1}, "broken", {"userId": "n/a"})
    for load_kwargs in ({}, {"max_errors": 1}):
        with pytest.raises(staging.LoadError, match="2 bad records"):
            staging.load_folder(
                warehouse, EVENT_FEED, str(tmp_path / "logs"), **load_kwargs
            )
    assert warehouse.read(STAGING_EVENTS).isEmpty()
    assert not list(Path(warehouse.path(STAGING_EVENTS)).rglob("*.parquet"))
    assert holds(
        warehouse.read(LOAD_ERRORS).drop("file_path"),
        ("log_lines", 2, "malformed", None, "broken"),
        ("log_lines", 3, "bad_value", "userid", '{"userId": "n/a"}'),
    )

    staging.load_folder(warehouse, EVENT_FEED, str(tmp_path / "logs"), max_errors=2)
    assert holds(warehouse.read(STAGING_EVENTS).select("userid"), (1,))


@pytest.mark.parametrize("feed", [EVENT_FEED, SONG_FEED], ids=lambda feed: feed.source)
def test_load_fails_when_all_records_are_invalid(warehouse, tmp_path, feed):
    write_file(tmp_path / "in/a.json", "broken")
    with pytest.raises(staging.LoadError, match="1 bad records"):
        staging.load_folder(warehouse, feed, str(tmp_path / "in"))
    assert holds(warehouse.read(LOAD_ERRORS).select("body"), ("broken",))


@pytest.mark.parametrize("feed", [EVENT_FEED, SONG_FEED], ids=lambda feed: feed.source)
def test_load_of_blank_files_succeeds_with_no_rows(warehouse, tmp_path, feed):
    write_file(tmp_path / "in/a.json", " ")
    staging.load_folder(warehouse, feed, str(tmp_path / "in"))
    assert (
        warehouse.read(feed.table).isEmpty() and warehouse.read(LOAD_ERRORS).isEmpty()
    )


def test_line_numbers_are_correct_across_input_splits(spark, warehouse, tmp_path):
    lines = [f"line {n}" if n % 97 == 0 else {"userId": n} for n in range(1, 1001)]
    for name in "ab":
        write_file(tmp_path / f"logs/100% odd é/{name}.json", *lines)
    write_file(tmp_path / "logs/clean.json", {"userId": 0})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        staging.load_folder(
            warehouse, EVENT_FEED, str(tmp_path / "logs"), max_errors=None
        )
    errors = {
        (Path(row.file_path).stem, row.line_no, row.body)
        for row in warehouse.read(LOAD_ERRORS).collect()
    }
    assert errors == {
        (name, n, f"line {n}") for name in "ab" for n in range(97, 1001, 97)
    }


def test_invalid_delivery_is_rejected_without_affecting_others(spark, warehouse):
    day1 = day("2019-02-01")
    day2 = day("2019-02-02")
    day3 = day("2019-02-03")
    lines = [
        ("a", 1, day1, '{"userId": 1}'),
        ("b", 1, day1, "broken"),
        ("c", 1, day2, '{"userId": 2}'),
        ("c", 2, day2, '{"userId": 2}'),
        ("d", 1, day3, " "),
    ]
    records_df = make_df(
        spark, "file_path string, line_no long, delivery_date date, body string", lines
    )
    assert holds(
        staging.load_clean_deliveries(warehouse, EVENT_FEED, records_df).drop("source"),
        (day1, 2, 2, 1, False, 0),
        (day2, 1, 2, 0, True, 2),
        (day3, 1, 0, 0, True, 0),
    )
    assert holds(warehouse.read(STAGING_EVENTS).select("userid"), (2,), (2,))

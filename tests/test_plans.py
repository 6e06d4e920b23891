"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from playmart.analytics import queries as analytics
from playmart.operators.calendar import is_on_dates
from playmart.plans import etl, stage_queries
from playmart.plans.star import StoredStar
from playmart.session import settings
from playmart.sources.archive import Archive
from playmart.sources.json_records import errors, good_rows
from tests.support import parse_timestamp, day, events, make_play, record, song_records


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        capsys.readouterr()
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def log_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "log_events" in line
    ]


def test_song_titles_on_day_pushes_down_filters_and_prunes_columns(
    spark, medium_archive, plan_of
):
    (scan,) = log_scans(plan_of(analytics.song_titles_on_day(spark, medium_archive)))
    for pushed_filter in (
        "EqualTo(page,NextSong)",
        "GreaterThanOrEqual(ts",
        "LessThan(ts",
    ):
        assert pushed_filter in scan
    columns = re.findall(r"(\w+):", scan.partition("ReadSchema:")[2])
    assert columns == ["artist", "length", "page", "song", "ts", "userid"]


def test_small_catalog_uses_broadcast_joins(spark, medium_archive, plan_of):
    plan = plan_of(stage_queries.fact_candidates(spark, medium_archive))
    assert re.findall(r"\w+Join", plan) == ["BroadcastHashJoin"] * 2


def test_latest_plays_use_single_scan_without_join(spark, small_archive, plan_of):
    plan = plan_of(stage_queries.latest_user_sightings(spark, small_archive))
    assert len(log_scans(plan)) == 1 and "Join" not in plan
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize("pick", [good_rows, errors])
def test_each_record_is_parsed_once(spark, small_archive, plan_of, pick):
    archive = Archive(spark, small_archive)
    feed = archive.event_feed()
    assert plan_of(pick(archive.checked(feed), feed)).count("from_json(") == 1


def test_date_range_filters_are_pushed_down(spark, small_archive, plan_of):
    date_filter = is_on_dates(
        "ts", [day("2018-11-03"), day("2018-11-04"), day("2018-12-24")]
    )
    (scan,) = log_scans(
        plan_of(Archive(spark, small_archive).log_events.filter(date_filter))
    )
    assert scan.partition("PushedFilters")[2].count("GreaterThanOrEqual(ts") == 2


def test_stored_star_prunes_date_partitions(spark, warehouse):
    events_df = events(
        spark,
        make_play(),
        make_play(ts=parse_timestamp("2018-11-21")),
        make_play(ts=parse_timestamp("2018-11-23")),
    )
    etl.start_run(warehouse).fill_star(events_df, song_records(spark, record()))
    (file,) = StoredStar(
        warehouse, day("2018-11-22"), day("2018-11-22")
    ).songplays.inputFiles()
    assert "play_date=2018-11-22" in file

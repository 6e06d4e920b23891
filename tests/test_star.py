"""Tests for the star schema rules, using a small dataset in which each row covers an edge case."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from playmart.analytics.charts import get_played_song_titles
from playmart.plans import etl
from playmart.plans.star import DerivedStar, StoredStar
from playmart.quality import audits
from playmart.session import in_even_tasks
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import REJECTED_SONGPLAYS, STAR_TABLES, USERS
from tests.support import (
    parse_timestamp,
    to_multiset,
    events,
    holds,
    make_play,
    record,
    song_records,
)

SONG_COLUMNS = (
    "song_id title artist_id artist_name artist_location year duration".split()
)
SONG_ROWS = [
    ("S1", "Alpha", "A1", "Ann", "Oslo", 2001, 200.5),
    ("S1", "Alpha (Live)", "A1", "Ann", "Oslo", 2001, 200.5),
    ("S2", "Beta", "A1", "Ann", "Bergen", 2005, 180.25),
    ("S3", "Gamma", "A1", "Ann feat. Bo", None, 2005, 210.0),
    ("S4", "Delta", "A2", "Ann", "Lyon", 0, 100.0),
    ("S4", "Delta", "A2", "Ann", "Lyon", 0, 100.0),
    ("S5", "Eps", "A3", "Cid", "Rome", 2010, 150.0),
    ("S6", "Zeta", "A3", "Cid", "Milan", 2010, 150.0),
    ("S7", "Eta", "A4", "Dee", "Rome", None, 120.0),
    ("S8", "Theta", "A5", "Eli", "Rome", 2012, None),
    ("S9", "Iota", "A5", "Eli", "Rome", 2011, 90.0),
    (None, "Kappa", None, "Fay", "Rome", 2013, 80.0),
]
EVENT_COLUMNS = "page userid firstname level artist song length ts sessionid".split()
EVENT_ROWS = [
    (
        "NextSong",
        10,
        "Eve",
        "free",
        "Ann",
        "Delta",
        100.0,
        parse_timestamp("2018-11-11 02:33:56.796"),
        1,
    ),
    (
        "NextSong",
        10,
        "Eve",
        "paid",
        "Ann feat. Bo",
        "Gamma",
        210.0,
        parse_timestamp("2018-11-12 05:20"),
        2,
    ),
    (
        "Home",
        10,
        "Eve",
        "free",
        None,
        None,
        None,
        parse_timestamp("2018-11-23 19:06:40"),
        2,
    ),
    (
        "NextSong",
        11,
        "Gus",
        "free",
        "Cid",
        "Eps",
        150.0,
        parse_timestamp("2018-11-22"),
        3,
    ),
    (
        "NextSong",
        None,
        None,
        "free",
        "Cid",
        "Zeta",
        150.0,
        parse_timestamp("2018-12-31"),
        4,
    ),
    (
        "NextSong",
        12,
        "Hal",
        "free",
        "Ann",
        "Alpha",
        200.5,
        parse_timestamp("2018-11-22 23:59:59.999"),
        5,
    ),
    (
        "NextSong",
        12,
        "Hal",
        "paid",
        "Nobody",
        "None",
        1.0,
        parse_timestamp("2018-11-22 23:59:59.999"),
        6,
    ),
    (
        "NextSong",
        11,
        "Gus",
        "free",
        "Cid",
        "Eps",
        150.01,
        parse_timestamp("2018-11-22"),
        3,
    ),
    (
        "NextSong",
        11,
        "Gus",
        "free",
        "Ann",
        "Delta",
        100.0,
        parse_timestamp("2018-11-23"),
        7,
    ),
    ("NextSong", 13, "Ida", "free", "Ann", "Delta", 100.0, None, 8),
    (
        "NextSong",
        11,
        "Gus",
        "free",
        "Ann",
        "Kappa",
        80.0,
        parse_timestamp("2018-11-22"),
        3,
    ),
]


@pytest.fixture(scope="module")
def staged(spark):
    return (
        events(
            spark, *(make_play(**dict(zip(EVENT_COLUMNS, row))) for row in EVENT_ROWS)
        ),
        song_records(
            spark, *(record(**dict(zip(SONG_COLUMNS, row))) for row in SONG_ROWS)
        ),
    )


@pytest.fixture(scope="module")
def filled(spark, staged):
    warehouse = Warehouse.scratch(spark)
    etl.start_run(warehouse).fill_star(*staged)
    return warehouse


@pytest.fixture(scope="module")
def built(filled):
    return StoredStar(filled)


def test_users_use_latest_play_and_keep_ties(built):
    assert holds(
        built.users.select("user_id", "first_name", "level"),
        ("10", "Eve", "paid"),
        ("11", "Gus", "free"),
        ("12", "Hal", "free"),
        ("12", "Hal", "paid"),
    )


def test_songs_drop_only_exact_duplicates(built):
    assert holds(built.songs, *{(*row[:3], *row[5:]) for row in SONG_ROWS})


def test_artists_use_longest_song_of_latest_year(built):
    assert holds(
        built.artists.select("artist_id", "name", "location"),
        ("A1", "Ann feat. Bo", None),
        ("A2", "Ann", "Lyon"),
        ("A3", "Cid", "Milan"),
        ("A3", "Cid", "Rome"),
    )


def test_times_cover_every_play_with_iso_week_and_sunday_as_zero(built):
    assert holds(
        built.times,
        (parse_timestamp("2018-11-11 02:33:56.796"), 2, 11, 45, 11, 2018, 0),
        (parse_timestamp("2018-11-12 05:20"), 5, 12, 46, 11, 2018, 1),
        (parse_timestamp("2018-11-22"), 0, 22, 47, 11, 2018, 4),
        (parse_timestamp("2018-11-22 23:59:59.999"), 23, 22, 47, 11, 2018, 4),
        (parse_timestamp("2018-11-23"), 0, 23, 47, 11, 2018, 5),
        (parse_timestamp("2018-12-31"), 0, 31, 1, 12, 2018, 1),
        (None,) * 7,
    )


def test_plays_match_artist_and_song_independently_and_exactly(built):
    assert holds(
        built.songplays.select(
            "user_id", "user_level", "song_id", "artist_id", "session_id"
        ),
        ("10", "free", "S4", "A2", 1),
        ("10", "paid", "S3", "A1", 2),
        ("11", "free", "S5", "A3", 3),
        ("11", "free", "S5", "A3", 3),
        ("12", "free", "S1", "A2", 5),
        ("11", "free", "S4", "A2", 7),
    )
    assert holds(built.songplays.select("songplay_id"), *((n,) for n in range(6)))


def test_not_null_violations_are_recorded_as_rejected(filled):
    rejected_df = filled.read(REJECTED_SONGPLAYS).select(
        "songplay_timestamp", "user_id", "song_id"
    )
    assert holds(
        rejected_df, (None, "13", "S4"), (parse_timestamp("2018-11-22"), "11", None)
    )


def test_derived_star_matches_stored_star(staged, built):
    derived = DerivedStar(*staged)
    for table in STAR_TABLES:
        assert to_multiset(derived[table]) == to_multiset(
            built[table].drop("songplay_id")
        )
    assert to_multiset(derived.joined()) == to_multiset(built.joined())


def test_played_song_titles_include_range_start_and_exclude_end(built):
    titles_df = get_played_song_titles(built, "2018-11-22", "2018-11-23")
    assert holds(titles_df, ("Eps",), ("Eps",), ("Alpha",), ("Alpha (Live)",))


def test_registered_views_can_be_queried_with_sql(spark, filled):
    filled.register_views()
    plays_by_artist_df = spark.sql(
        "SELECT name, count(*) FROM songplays JOIN artists USING (artist_id) GROUP BY name"
    )
    assert holds(plays_by_artist_df, ("Ann", 3), ("Ann feat. Bo", 1), ("Cid", 4))


def test_key_audit_lists_most_duplicated_key_first_and_counts_null_as_zero(built):
    counts = audits.count_rows_per_key(built.songs, "song_id").collect()
    assert (tuple(counts[0]), tuple(counts[-1])) == (("S1", 2), (None, 0))


def test_only_songs_have_orphan_rows(built):
    orphans_df = audits.foreign_keys(built).filter("orphan_rows > 0")
    assert holds(orphans_df, ("songs", "artists", 10, 3, 2, 2))


def test_foreign_key_audit_detects_plays_with_missing_users(warehouse, staged):
    etl.start_run(warehouse).fill_star(*staged)
    warehouse.reset([USERS])
    star_without_users = StoredStar(warehouse)
    audit_df = audits.foreign_keys(star_without_users).filter("parent_table = 'users'")
    assert holds(audit_df, ("songplays", "users", 6, 6, 3, 0))
    orphans_df = audits.orphans(star_without_users).filter("parent_table = 'users'")
    assert holds(
        orphans_df.select("key_value", "child_rows"), ("10", 2), ("11", 3), ("12", 1)
    )


def test_orphan_audit_bounds_partition_size(spark, monkeypatch, capsys):
    monkeypatch.setattr(audits, "VALUES_PER_TASK", 100)
    catalog_df = song_records(
        spark, record(), record(song_id="S2", artist_id="A2", year=None)
    )
    orphans_df = audits.orphans(
        DerivedStar(events(spark, *[make_play()] * 150), catalog_df)
    )
    orphans_df.explain()
    assert ", 12), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert holds(orphans_df, ("songs", "artists", "A2", 1))


def test_identical_rows_are_repartitioned_evenly(spark):
    skewed_df = spark.range(10_000, numPartitions=1).select(lit("S1"))
    sizes = to_multiset(in_even_tasks(skewed_df, 1000), spark_partition_id())
    assert sizes.total() == 10_000 and len(sizes) == 10 and max(sizes.values()) < 1200


def test_foreign_key_counts_are_unchanged_by_bounded_partitions(
    built, monkeypatch, capsys
):
    expected_rows = to_multiset(audits.foreign_keys(built))
    monkeypatch.setattr(audits, "VALUES_PER_TASK", 4)
    audit_df = audits.foreign_keys(built)
    audit_df.explain()
    assert ", 6), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert (
        to_multiset(audit_df) == expected_rows
        and ("songs", "artists", 10, 3, 2, 2) in expected_rows
    )


def test_foreign_key_audit_does_not_broadcast_large_catalog(spark, monkeypatch):
    broadcast_dfs, broadcast = [], F.broadcast
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or broadcast(df)
    )
    title = expr("rpad(id, 1000, '.')")
    catalog_df = spark.range(70_000).crossJoin(song_records(spark, record()))
    catalog_df = catalog_df.withColumns({"song_id": expr("'S' || id"), "title": title})
    events_df = (
        spark.range(300).crossJoin(events(spark, make_play())).withColumn("song", title)
    )
    assert holds(
        audits.foreign_keys(DerivedStar(events_df, catalog_df)),
        *(
            ("songplays", name, 300, 0, 0, 0)
            for name in ("users", "songs", "artists", "times")
        ),
        ("songs", "artists", 70_000, 0, 0, 0),
    )
    assert max(df.count() for df in broadcast_dfs) <= 300

"""Tests that merges, appends and backfills match a full rebuild and are idempotent."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from playmart.plans import etl, history, incremental, star, upkeep_queries
from playmart.plans.backfill import backfill
from playmart.plans.star import DerivedStar
from playmart.sources.archive import Archive, split_deliveries
from playmart.warehouse.tables import (
    ARTISTS,
    DATED_SONGS,
    FACT_COLUMNS,
    SONGPLAYS,
    STAR_TABLES,
    USERS,
)
from tests.support import (
    Crash,
    parse_timestamp,
    to_multiset,
    crash_on,
    day,
    events,
    expected,
    holds,
    make_play,
    record,
    song_records,
)

LATER_DELIVERY_DATE = day("2019-01-05")


def test_merge_users_ignores_stale_plays_and_keeps_ties(spark, warehouse):
    incremental.merge_users(
        warehouse, events(spark, *(make_play(userid=n) for n in (1, 2, 3)))
    )
    late_df = events(
        spark,
        make_play(userid=1, level="paid", ts=parse_timestamp("2018-11-01")),
        make_play(userid=2, level="paid"),
        make_play(userid=3, level="paid", ts=parse_timestamp("2018-12-01")),
    )
    for _ in range(2):
        incremental.merge_users(warehouse, late_df)
        levels_df = warehouse.read(USERS).select("user_id", "level")
        assert holds(
            levels_df, ("1", "free"), ("2", "free"), ("2", "paid"), ("3", "paid")
        )


def test_merge_artists_excludes_artist_with_null_duration_in_latest_year(
    spark, warehouse
):
    deliveries = [
        (record(), [("Ann",)]),
        (record(year=2010, duration=None), []),
        (record(year=2005, artist_name="Older"), []),
        (record(year=2010, duration=1.0, artist_name="Back"), [("Back",)]),
    ]
    for song_record, expected_names in deliveries:
        incremental.merge_artists(warehouse, song_records(spark, song_record))
        assert holds(warehouse.read(ARTISTS).select("name"), *expected_names)


def test_reset_clears_artist_merge_state(spark, warehouse):
    incremental.merge_artists(warehouse, song_records(spark, record()))
    warehouse.reset()
    incremental.merge_artists(warehouse, song_records(spark, record(artist_id="A2")))
    assert holds(warehouse.read(ARTISTS).select("artist_id"), ("A2",))


def test_change_type_is_assigned_per_key(spark):
    def make_artists(**names):
        rows = (record(artist_id=key, artist_name=name) for key, name in names.items())
        return star.artists(song_records(spark, *rows))

    changes_df = incremental.with_change_type(
        ARTISTS,
        make_artists(A=None, B="old", C="gone"),
        make_artists(A=None, B="new", D="fresh"),
    )
    assert holds(
        changes_df.select("artist_id", "name", "change"),
        ("A", None, "unchanged"),
        ("B", "new", "updated"),
        ("C", None, "deleted"),
        ("D", "fresh", "inserted"),
    )


def test_merge_songs_deduplicates_rows_with_nulls(spark, warehouse):
    null_record = record(song_id=None, year=None)
    for song_record in (
        null_record,
        null_record | {"delivery_date": LATER_DELIVERY_DATE},
    ):
        incremental.merge_songs(warehouse, song_records(spark, song_record))
    assert holds(
        warehouse.read(DATED_SONGS),
        (None, "Alpha", "A1", None, 200.5, day("2018-11-01")),
    )


def test_incremental_load_after_full_load(spark, warehouse, odd_archive):
    archive = Archive(spark, odd_archive)
    full_dfs = archive.log_events, archive.song_records
    initial_dfs, incremental_dfs = zip(
        *(split_deliveries(df, "2018-12-10") for df in full_dfs)
    )
    etl.start_run(warehouse, reset=True).fill_star(*initial_dfs)
    incremental.apply_deliveries(warehouse, *incremental_dfs)

    for table in STAR_TABLES[:-1]:
        assert to_multiset(warehouse.read(table)) == to_multiset(
            DerivedStar(*full_dfs)[table]
        ), table.name
    first_star = DerivedStar(*initial_dfs)
    second_star = DerivedStar(incremental_dfs[0], archive.song_records)
    fact_df = warehouse.read(SONGPLAYS)
    assert to_multiset(fact_df, *FACT_COLUMNS) == to_multiset(
        first_star.songplays
    ) + to_multiset(second_star.songplays)
    assert holds(fact_df.select("songplay_id"), *((n,) for n in range(fact_df.count())))


def test_dimensions_match_full_rebuild_after_overlapping_deliveries(
    spark, warehouse, odd_archive
):
    archive = Archive(spark, odd_archive)
    full_dfs = archive.log_events, archive.song_records
    initial_dfs = [split_deliveries(df, "2018-12-10")[0] for df in full_dfs]
    warehouse.reset()
    incremental.apply_deliveries(warehouse, *initial_dfs)
    initial_fact_rows = to_multiset(warehouse.read(SONGPLAYS))
    incremental.apply_deliveries(warehouse, *full_dfs)
    fact_rows = to_multiset(warehouse.read(SONGPLAYS))
    incremental.apply_deliveries(warehouse, *full_dfs)

    assert initial_fact_rows < fact_rows == to_multiset(warehouse.read(SONGPLAYS))
    for table in STAR_TABLES[:-1]:
        assert to_multiset(warehouse.read(table)) == to_multiset(
            DerivedStar(*full_dfs)[table]
        ), table.name


def test_incremental_append_resolves_plays_per_run_with_contiguous_ids(
    spark, odd_archive
):
    archive = Archive(spark, odd_archive)
    old_events_df, new_events_df = split_deliveries(
        archive.log_events, upkeep_queries.CUTOFF
    )
    old_songs_df, _ = split_deliveries(archive.song_records, upkeep_queries.CUTOFF)
    fact_df = upkeep_queries.songplays_incremental_append(spark, odd_archive)

    runs = [(old_events_df, old_songs_df), (new_events_df, archive.song_records)]
    for run_no, staged_dfs in enumerate(runs, 1):
        appended_df = fact_df.filter(col("run_no") == run_no)
        assert to_multiset(appended_df, *FACT_COLUMNS) == to_multiset(
            DerivedStar(*staged_dfs).songplays
        )
    keys = sorted(to_multiset(fact_df, "run_no", "songplay_id").elements())
    assert [songplay_id for _, songplay_id in keys] == list(range(len(keys)))


def test_late_plays_do_not_rewrite_other_partitions(spark, warehouse):
    def get_file_mtimes(play_date: str) -> dict:
        partition_dir = Path(warehouse.path(SONGPLAYS), f"play_date={play_date}")
        return {
            path: path.stat().st_mtime_ns for path in partition_dir.rglob("*.parquet")
        }

    incremental.merge_catalog(warehouse, song_records(spark, record()))
    incremental.append_plays(
        warehouse,
        events(spark, make_play(), make_play(ts=parse_timestamp("2018-11-21"))),
    )
    mtimes_before = get_file_mtimes("2018-11-21")
    late_df = events(
        spark,
        make_play(delivery_date=LATER_DELIVERY_DATE),
        make_play(delivery_date=LATER_DELIVERY_DATE, ts=parse_timestamp("1970-01-01")),
    )
    load = incremental.append_plays(warehouse, late_df)
    assert incremental.append_plays(warehouse, late_df) is None

    assert mtimes_before and get_file_mtimes("2018-11-21") == mtimes_before
    assert warehouse.read(SONGPLAYS).count() == 4
    assert holds(
        incremental.summarize_affected_days(warehouse, load),
        (day("1970-01-01"), 0, 1, "created"),
        (day("2018-11-21"), 1, 1, "untouched"),
        (day("2018-11-22"), 1, 2, "restated"),
    )


def test_compaction_preserves_rows_and_ids_and_skips_unfragmented_partitions(
    spark, warehouse
):
    incremental.merge_catalog(warehouse, song_records(spark, record()))
    incremental.append_plays(
        warehouse,
        events(spark, make_play(), make_play(ts=parse_timestamp("2018-11-21"))),
    )
    late_df = events(spark, make_play(delivery_date=LATER_DELIVERY_DATE))
    incremental.append_plays(warehouse, late_df)
    rows_before = to_multiset(warehouse.read(SONGPLAYS))

    assert warehouse.compact(SONGPLAYS) == ["2018-11-22"]
    assert warehouse.compact(SONGPLAYS) == []
    assert incremental.append_plays(warehouse, late_df) is None
    assert to_multiset(warehouse.read(SONGPLAYS)) == rows_before
    assert (len(warehouse.folders(SONGPLAYS)), etl.next_songplay_id(warehouse)) == (
        2,
        3,
    )


@pytest.mark.parametrize(
    "stop_at", [None, "songplays", "songs", "artists/_leaders", "artists"]
)
def test_backfill_preserves_ids_and_recovers_from_crash(
    spark, warehouse, monkeypatch, stop_at
):
    bo = {"artist_id": "A2", "artist_name": "Bo", "song_id": "S2", "title": "Beta"}
    cid = {"artist_id": "A3", "artist_name": "Cid", "song_id": "S3", "title": "Gamma"}
    existing_records = [
        record(),
        record(artist_location="Oslo"),
        record(**bo),
        record(**cid),
    ]
    new_records = [
        record(song_id="S4", title="Tie breaker", year=2002),
        record(**bo | {"artist_name": "Bo Renamed", "year": 2002}),
        record(**cid | {"song_id": "S5", "title": "New"}),
    ]
    events_df = events(
        spark,
        make_play(),
        make_play(artist="Bo", song="Beta", ts=parse_timestamp("2018-11-20")),
        make_play(artist="Cid", song="Gamma"),
        *[make_play(artist="Cid", song="New")] * 2,
    )
    incremental.merge_catalog(warehouse, song_records(spark, *existing_records))
    incremental.append_plays(warehouse, events_df)
    ids_before = dict(
        to_multiset(warehouse.read(SONGPLAYS), "songplay_id", "song_id").keys()
    )

    if stop_at:
        injected_crash = crash_on(
            monkeypatch,
            warehouse,
            "commit",
            lambda table, load, **metadata: table.name == stop_at,
        )
        with injected_crash, pytest.raises(Crash):
            backfill(warehouse, events_df, song_records(spark, *new_records))
    else:
        changes_df = backfill(warehouse, events_df, song_records(spark, *new_records))
        counts_df = changes_df.select("song_id", "rows_before", "rows_after")
        assert holds(counts_df, ("S1", 2, 1), ("S2", 1, 0), ("S5", 0, 2))
    rerun_changes_df = backfill(warehouse, events_df, song_records(spark, *new_records))
    assert stop_at or rerun_changes_df.isEmpty()

    fact_df = warehouse.read(SONGPLAYS)
    rebuilt_star = DerivedStar(
        events_df, song_records(spark, *existing_records, *new_records)
    )
    assert to_multiset(fact_df, *FACT_COLUMNS) == to_multiset(rebuilt_star.songplays)
    assert to_multiset(warehouse.read(ARTISTS)) == to_multiset(rebuilt_star.artists)
    retained_ids = [
        min(pair for pair in ids_before.items() if pair[1] == song_id)
        for song_id in ("S1", "S3")
    ]
    assert holds(
        fact_df.select("songplay_id", "song_id"), *retained_ids, (4, "S5"), (5, "S5")
    )


def test_artist_history_matches_daily_snapshots(spark, odd_archive):
    snapshot_rows = {
        tuple(row.values())
        for row in expected(odd_archive, "daily_artists").to_pylist()
    }
    versions = history.build_artist_history(
        Archive(spark, odd_archive).song_records
    ).collect()
    rebuilt_rows = [
        (snapshot_date, *artist)
        for *artist, valid_from, valid_to in versions
        for snapshot_date in {row[0] for row in snapshot_rows}
        if valid_from <= snapshot_date
        and (valid_to is None or snapshot_date < valid_to)
    ]
    assert (
        len(rebuilt_rows) == len(snapshot_rows) and set(rebuilt_rows) == snapshot_rows
    )

"""Tests for publishing the star schema to the Spark catalog, account erasure and key repair."""

import uuid
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playmart import cli
from playmart.plans import (
    erasure,
    etl,
    incremental,
    publishing,
    repair,
    staging,
    upkeep_queries,
)
from playmart.plans.star import DerivedStar, StoredStar
from playmart.sources.archive import Archive
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import (
    DIMENSIONS,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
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
    make_df,
    holds,
    make_play,
    record,
    song_records,
)


def test_another_session_sees_only_current_rows_and_declared_columns(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/Ann's star")
    database = f"test_{uuid.uuid4().hex}"
    other_session = spark.newSession()
    catalog_df = song_records(spark, record())

    def publish_and_verify():
        publishing.publish(warehouse, database)
        for table in STAR_TABLES:
            published_df = other_session.table(f"{database}.{table.name}")
            assert (published_df.schema, to_multiset(published_df)) == (
                table.schema,
                to_multiset(warehouse.read(table)),
            )
            for file in Path(warehouse.path(table)).glob("load=*/*.parquet"):
                assert pq.read_schema(file).names == table.columns

    etl.start_run(warehouse).fill_star(
        events(spark, make_play(), make_play(ts=parse_timestamp("2018-11-21"))),
        catalog_df,
    )
    publish_and_verify()
    upgrade = make_play(
        level="paid",
        ts=parse_timestamp("2018-11-22 13:00"),
        delivery_date=day("2018-11-23"),
    )
    incremental.apply_deliveries(warehouse, events(spark, upgrade), catalog_df)
    warehouse.compact(SONGPLAYS)
    warehouse.write(USERS, warehouse.read(USERS), "never-committed")
    publish_and_verify()
    assert holds(
        other_session.sql(f"SELECT user_id, level FROM {database}.users"), ("1", "paid")
    )
    warehouse.reset()
    publish_and_verify()
    assert other_session.sql(f"SHOW TABLES IN {database}").count() == 2 * len(
        STAR_TABLES
    )


def test_sql_on_published_tables_matches_audit_results(spark, odd_archive):
    actual_rows = to_multiset(upkeep_queries.star_sql_by_name(spark, odd_archive))
    fact_rows = upkeep_queries.songplays_incremental_append(
        spark, odd_archive
    ).collect()
    expected_rows = [("row_counts", "songplays", None, len(fact_rows))]
    for table in DIMENSIONS:
        expected_rows.append(
            ("row_counts", table.name, None, expected(odd_archive, table.name).num_rows)
        )
        for row in expected(odd_archive, f"{table.name[:-1]}_key_counts").to_pylist():
            key, count = row.values()
            key_values = (None, key) if table.key == "start_time" else (key, None)
            expected_rows.append((f"audit_{table.key}s", *key_values, count))
    title_counts = Counter(
        song["title"]
        for song in expected(odd_archive, "songs").to_pylist()
        for row in fact_rows
        if (row.song_id, row.songplay_timestamp.date())
        == (song["song_id"], day("2018-11-22"))
    )
    expected_rows += [
        ("song_titles_on_day", title, None, count)
        for title, count in title_counts.items()
    ]
    assert title_counts and actual_rows == Counter(expected_rows)


def test_erasure_removes_only_requested_accounts(
    spark, warehouse, odd_archive, monkeypatch
):
    staging.load_archive(warehouse, Archive(spark, odd_archive))
    etl.start_run(warehouse).transform()
    erased_ids = {2, 10, "2", "10"}
    retained_filter = "userid IS NULL OR userid NOT IN (2, 10)"
    expected_events = to_multiset(
        warehouse.read(STAGING_EVENTS).filter(retained_filter)
    )
    expected_songplays = to_multiset(
        warehouse.read(SONGPLAYS).filter("user_id NOT IN ('2', '10')")
    )
    accounts_df = make_df(spark, "userid long", [(2,), (2,), (10,), (None,), (404,)])

    def is_staging_events_commit(table, load, **metadata):
        return table == STAGING_EVENTS

    with crash_on(
        monkeypatch, warehouse, "commit", is_staging_events_commit
    ), pytest.raises(Crash):
        erasure.erase(warehouse, accounts_df)
    erasure.erase(warehouse, accounts_df)

    assert to_multiset(warehouse.read(STAGING_EVENTS)) == expected_events
    assert to_multiset(warehouse.read(SONGPLAYS)) == expected_songplays
    rebuilt = DerivedStar(warehouse.read(STAGING_EVENTS), warehouse.read(STAGING_SONGS))
    assert all(
        to_multiset(warehouse.read(table)) == to_multiset(rebuilt[table])
        for table in DIMENSIONS
    )
    files = set(Path(warehouse.location).rglob("*.parquet"))
    for file in files:
        columns = pq.ParquetFile(file).read().to_pydict()
        assert erased_ids.isdisjoint(
            columns.get("userid", []) + columns.get("user_id", [])
        )
    erasure.erase(warehouse, accounts_df)
    assert set(Path(warehouse.location).rglob("*.parquet")) == files


def test_erasure_reports_files_written_by_earlier_jobs(
    spark, warehouse, tmp_path, capsys
):
    warehouse.append(STAGING_EVENTS, events(spark, make_play(), make_play(userid=2)))
    (old_folder,) = warehouse.folders(STAGING_EVENTS)
    make_df(spark, "userid long", [(1,)]).write.parquet(f"{tmp_path}/accounts")
    assert (
        cli.main(["erase", f"{tmp_path}/accounts", f"--warehouse={warehouse.location}"])
        == 0
    )
    assert old_folder.name in capsys.readouterr().out
    assert holds(warehouse.read(STAGING_EVENTS).select("userid"), (2,))


def test_joining_repaired_dimensions_preserves_fact_row_count(
    spark, warehouse, odd_archive
):
    archive = Archive(spark, odd_archive)
    star = StoredStar(warehouse)
    etl.start_run(warehouse).fill_star(archive.log_events, archive.song_records)
    assert star.joined().count() > star.songplays.count()
    report_df = repair.repair_keys(warehouse, archive.log_events, archive.song_records)
    assert star.joined().count() == star.songplays.count()
    assert to_multiset(warehouse.read(repair.QUARANTINE)) == to_multiset(
        report_df.filter("outcome != 'kept'")
    )

"""Tests that streaming results are unaffected by batch order and mid-batch failures."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, spark_partition_id, timestamp_seconds, xxhash64

from playmart.plans import incremental
from playmart.session import run_in_parallel
from playmart.sources.archive import Archive, split_deliveries
from playmart.sources.json_records import event_feed
from playmart.streaming import (
    awaiting,
    dedupe,
    hourly,
    ingest,
    queries,
    runner,
    spells,
    trending,
)
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import (
    DATED_USERS,
    LOAD_ERRORS,
    SONGPLAYS,
    STAGING_EVENTS,
    USERS,
)
from tests.support import (
    LOG_PATHS,
    Crash,
    assert_same_table,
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
    write_file,
)

JOBS = {
    "songplays": (ingest.append_songplays, SONGPLAYS),
    "dated_users": (ingest.keep_users, DATED_USERS),
    "unique_plays": (dedupe.pass_on_once, dedupe.UNIQUE_PLAYS),
    "hourly_plays": (hourly.keep_counts, hourly.HOURLY_PLAYS),
    "trending_songs": (trending.keep_lists, trending.TRENDING_SONGS),
    "listening_spells": (spells.keep_spells, spells.SPELLS),
}


@pytest.fixture(autouse=True)
def compaction_in_every_batch(monkeypatch):
    monkeypatch.setattr(runner, "MAX_STATE_FOLDERS", 0)


def write_and_read_stream(df, input_dir):
    """Append ``df`` to ``input_dir`` and return a streaming DataFrame over that directory."""
    df.write.mode("append").parquet(str(input_dir))
    return df.sparkSession.readStream.schema(df.schema).parquet(str(input_dir))


def run_with_injected_failures(monkeypatch, job, warehouse, *args):
    """Run ``job`` three times: fail before the first commit, fail after the last, then succeed."""
    original_start = runner.start

    def start_with_failure(stream, warehouse, table, step, every):
        def failing_step(*batch_args):
            step(*batch_args)
            raise Crash("after the batch")

        return original_start(stream, warehouse, table, failing_step, every)

    with crash_on(monkeypatch, warehouse, "commit"):
        with pytest.raises(StreamingQueryException, match="Crash"):
            job(warehouse, *args).awaitTermination()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        patch.setattr(runner, "start", start_with_failure)
        job(warehouse, *args).awaitTermination()
    job(warehouse, *args).awaitTermination()


@pytest.mark.parametrize("form", JOBS)
def test_out_of_order_batches_and_failures_do_not_change_results(
    spark, warehouse, odd_archive, tmp_path, monkeypatch, form
):
    job, table = JOBS[form]
    events_df = Archive(spark, odd_archive).log_events
    if table == SONGPLAYS:
        incremental.merge_catalog(warehouse, Archive(spark, odd_archive).song_records)
    in_first_batch = xxhash64(*events_df.columns) > 0
    job(
        warehouse,
        write_and_read_stream(events_df.filter(in_first_batch), tmp_path / "in"),
    ).awaitTermination()
    run_with_injected_failures(
        monkeypatch,
        job,
        warehouse,
        write_and_read_stream(events_df.filter(~in_first_batch), tmp_path / "in"),
    )

    actual_df = warehouse.read(table)
    assert_same_table(actual_df.drop("songplay_id"), expected(odd_archive, form))
    if table == SONGPLAYS:
        assert max(to_multiset(actual_df, "songplay_id").values()) == 1


@pytest.mark.parametrize("form", ["dated_users", "trending_songs", "listening_spells"])
def test_small_batch_write_volume_does_not_grow_with_history(
    spark, tmp_path, monkeypatch, form
):
    def count_rows_written(weeks: int) -> int:
        warehouse = Warehouse(spark, f"{tmp_path}/{weeks}")
        input_dir = tmp_path / f"in-{weeks}"
        history = (
            make_play(
                userid=n,
                song=str(n % 30),
                ts=parse_timestamp("2018-11-25") - timedelta(hours=n),
            )
            for n in range(weeks * 7 * 24)
        )
        row_counts = []
        for batch in (history, [make_play(userid=60), make_play(userid=-1)]):
            JOBS[form][0](
                warehouse, write_and_read_stream(events(spark, *batch), input_dir)
            ).awaitTermination()
            files = Path(warehouse.location).rglob("*.parquet")
            row_counts.append(sum(pq.read_metadata(file).num_rows for file in files))
        return row_counts[1] - row_counts[0]

    monkeypatch.undo()
    assert count_rows_written(weeks=2) == count_rows_written(weeks=20) > 0


def test_trending_partition_count_scales_with_slot_count(spark, warehouse, monkeypatch):
    sizes_per_call = []
    original_ranked = trending._ranked

    def ranked_spy(gains_df):
        sizes_per_call.append(to_multiset(gains_df, spark_partition_id()))
        return original_ranked(gains_df)

    monkeypatch.setattr(trending, "_ranked", ranked_spy)
    monkeypatch.setattr(trending, "SLOTS_PER_TASK", 50)
    plays_df = events(spark, *(make_play(song=f"{n:03}") for n in range(600)))
    trending.rank_batch(warehouse, plays_df, "batch-0")
    (sizes,) = sizes_per_call
    assert (
        sizes.total() == 4 * 600 and len(sizes) == 12 and max(sizes.values()) < 4 * 100
    )
    rankings = to_multiset(warehouse.read(trending.TRENDING_SONGS), "position", "song")
    assert rankings == {(n + 1, f"{n:03}"): 4 for n in range(10)}


def test_users_dimension_reflects_stream_updates_and_later_batch_merge(
    spark, warehouse, tmp_path
):
    def read_user_levels():
        return warehouse.read(USERS).select("user_id", "level")

    incremental.merge_users(warehouse, events(spark, make_play()))
    upgrade_df = events(
        spark, make_play(level="paid", ts=parse_timestamp("2018-12-01"))
    )
    ingest.keep_users(
        warehouse, write_and_read_stream(upgrade_df, tmp_path / "in")
    ).awaitTermination()
    assert holds(read_user_levels(), ("1", "paid"))
    incremental.merge_users(warehouse, events(spark, make_play(userid=2)))
    assert holds(
        read_user_levels(), ("1", "paid"), ("2", "free")
    ) and not warehouse.is_behind(USERS)


def test_unranked_song_is_promoted_when_ranked_song_loses_gain(
    spark, warehouse, tmp_path
):
    current_plays = [
        make_play(song=f"{n:02d}", ts=parse_timestamp("2018-11-26 03:00"))
        for n in range(11)
    ]
    for batch in (
        current_plays,
        [make_play(song="00", ts=parse_timestamp("2018-11-25 03:00"))],
    ):
        plays_stream = write_and_read_stream(events(spark, *batch), tmp_path / "in")
        trending.keep_lists(warehouse, plays_stream).awaitTermination()
    trending_df = warehouse.read(trending.TRENDING_SONGS).filter(
        "window_start = '2018-11-26'"
    )
    assert holds(
        trending_df.select("position", "song"), *((n, f"{n:02d}") for n in range(1, 11))
    )


def test_deduplicates_across_batches_with_same_processing_time(spark, warehouse):
    for batch_id, user_ids in enumerate([[1], [1, 2]]):
        candidates_df = events(
            spark, *(make_play(userid=user_id) for user_id in user_ids)
        )
        timestamped_df = candidates_df.withColumn(
            "first_seen", timestamp_seconds(lit(5))
        )
        dedupe.append_new(warehouse, timestamped_df, f"batch-{batch_id}")
    assert holds(warehouse.read(dedupe.UNIQUE_PLAYS).select("userid"), (1,), (2,))


def test_streamed_fact_table_matches_batch_build(spark, small_archive):
    fact_df = queries.stream_songplays(spark, small_archive)
    assert_same_table(fact_df.drop("songplay_id"), expected(small_archive, "songplays"))
    assert holds(fact_df.select("songplay_id"), *((n,) for n in range(fact_df.count())))


def test_concurrent_streams_preserve_session_config(spark, odd_archive):
    original_conf = spark.conf.getAll
    run_in_parallel(
        spark, *[lambda: queries.stream_dedupe_plays(spark, odd_archive)] * 2
    )
    assert spark.conf.getAll == original_conf


def test_files_are_staged_exactly_once_despite_malformed_lines(
    warehouse, tmp_path, monkeypatch
):
    feed = event_feed(LOG_PATHS)
    input_dir = tmp_path / "logs"
    write_file(input_dir / "01/a.json", {"userId": 1}, {"userId": 1})
    ingest.load_files(warehouse, feed, str(input_dir)).awaitTermination()
    # The first line is intentionally malformed.
    write_file(input_dir / "02/deeper/b.json", "broken", {"userId": 2})
    run_with_injected_failures(
        monkeypatch, ingest.load_files, warehouse, feed, str(input_dir)
    )

    assert holds(warehouse.read(STAGING_EVENTS).select("userid"), (1,), (1,), (2,))
    assert holds(warehouse.read(LOAD_ERRORS).select("line_no", "body"), (1, "broken"))


def test_plays_over_three_days_late_are_routed_to_late_plays_table(
    spark, warehouse, tmp_path
):
    plays_df = events(
        spark,
        *(make_play(userid=n, delivery_date=day(f"2018-11-{n}")) for n in (22, 25, 26)),
    )
    hourly.keep_counts(
        warehouse, write_and_read_stream(plays_df, tmp_path / "in")
    ).awaitTermination()
    assert holds(
        warehouse.read(hourly.HOURLY_PLAYS).select("plays", "listeners"), (2, 2)
    )
    assert holds(warehouse.read(hourly.LATE_PLAYS).select("userid"), (26,))
    warehouse.reset([hourly.HOURLY_PLAYS])
    assert warehouse.read(hourly.LATE_PLAYS).isEmpty()


def test_late_play_merges_sessions_across_week_boundary(spark, warehouse, tmp_path):
    sunday = parse_timestamp("2018-11-25 23:30")
    midnight = parse_timestamp("2018-11-26")
    monday = parse_timestamp("2018-11-26 00:30")
    for timestamps in ([sunday, monday], [midnight]):
        plays_df = events(spark, *(make_play(ts=ts) for ts in timestamps))
        spells.keep_spells(
            warehouse, write_and_read_stream(plays_df, tmp_path / "in")
        ).awaitTermination()
    assert holds(warehouse.read(spells.SPELLS), (1, sunday, monday, 3))


def test_late_play_can_remove_song_from_trending_list(spark, warehouse, tmp_path):
    for ts in (
        parse_timestamp("2018-11-26 03:00"),
        parse_timestamp("2018-11-25 03:00"),
    ):
        plays_stream = write_and_read_stream(
            events(spark, make_play(ts=ts)), tmp_path / "in"
        )
        trending.keep_lists(warehouse, plays_stream).awaitTermination()
    window_starts = [
        "2018-11-24 06:00",
        "2018-11-24 12:00",
        "2018-11-24 18:00",
        "2018-11-25 00:00",
    ]
    trending_df = warehouse.read(trending.TRENDING_SONGS).select("window_start", "gain")
    assert holds(trending_df, *((parse_timestamp(start), 1) for start in window_starts))


def test_pending_plays_expire_after_full_week(spark, warehouse, tmp_path):
    sunday_plays_df = events(spark, make_play(delivery_date=day("2018-11-25")))
    plays_stream = write_and_read_stream(sunday_plays_df, tmp_path / "plays")
    pending_counts = []
    for song_id, delivery_date in {
        "S1": "2018-12-02",
        "S2": "2018-12-02",
        "S3": "2018-12-03",
    }.items():
        songs_df = song_records(
            spark, record(song_id=song_id, delivery_date=day(delivery_date))
        )
        songs_stream = write_and_read_stream(songs_df, tmp_path / "songs")
        awaiting.resolve_plays(warehouse, plays_stream, songs_stream).awaitTermination()
        pending_counts.append(warehouse.read(awaiting.PENDING_PLAYS).count())
    assert pending_counts == [1, 1, 0]
    resolved_df = warehouse.read(awaiting.RESOLVED_PLAYS).select(
        "song_id", "days_waited"
    )
    assert holds(resolved_df, ("S1", 7), ("S2", 7))


@pytest.mark.parametrize(
    "cuts", [("2018-11-25", "2019-01-05"), ("2019-01-05", "2018-11-25")]
)
def test_stream_join_tolerates_lag_on_either_side(
    spark, warehouse, odd_archive, tmp_path, monkeypatch, cuts
):
    archive = Archive(spark, odd_archive)
    old_plays_df, new_plays_df = split_deliveries(archive.log_events, cuts[0])
    old_songs_df, new_songs_df = split_deliveries(archive.song_records, cuts[1])
    first_streams = write_and_read_stream(
        old_plays_df, tmp_path / "plays"
    ), write_and_read_stream(old_songs_df, tmp_path / "songs")
    awaiting.resolve_plays(warehouse, *first_streams).awaitTermination()
    second_streams = write_and_read_stream(
        new_plays_df, tmp_path / "plays"
    ), write_and_read_stream(new_songs_df, tmp_path / "songs")
    run_with_injected_failures(
        monkeypatch, awaiting.resolve_plays, warehouse, *second_streams
    )

    resolved_df = warehouse.read(awaiting.RESOLVED_PLAYS)
    assert_same_table(resolved_df, expected(odd_archive, "resolved_plays"))

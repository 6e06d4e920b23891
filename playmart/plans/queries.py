"""Run the load and transform jobs on an archive folder, writing to a scratch warehouse.

Each function runs its job end to end and returns the resulting warehouse data.
"""

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.joins import union_all
from playmart.plans import etl, staging, star
from playmart.session import run_in_parallel
from playmart.sources import json_records
from playmart.sources.archive import Archive
from playmart.sources.json_records import SONG_FEED, Feed
from playmart.warehouse import inventory
from playmart.warehouse.store import Warehouse, write_and_read_back
from playmart.warehouse.tables import (
    ARTISTS,
    CORE_TABLES,
    LOAD_ERRORS,
    SONGPLAYS,
    SONGS,
    STAR_TABLES,
    TIMES,
    USERS,
)


def _restore_sources(archive: Archive, by_day: bool = True) -> etl.Sources:
    feed = archive.event_feed()
    restore = archive.restore if by_day else archive.unpack
    log_folder, song_folder = run_in_parallel(
        archive.spark, lambda: restore(feed), lambda: restore(SONG_FEED)
    )
    return etl.Sources(log_folder, feed.paths, song_folder, max_errors=None)


def _load_feed(archive: Archive, feed: Feed) -> DataFrame:
    warehouse = Warehouse.scratch(archive.spark)
    staging.load_folder(warehouse, feed, archive.restore(feed), max_errors=None)
    return warehouse.read(feed.table)


def load_event_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Load the activity logs from JSON files, quarantining any number of bad lines."""
    archive = Archive(spark, folder)
    return _load_feed(archive, archive.event_feed())


def load_song_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the song metadata from JSON files, quarantining any number of bad records."""
    return _load_feed(Archive(spark, folder), SONG_FEED)


def load_all_or_nothing(spark: SparkSession, folder: str) -> DataFrame:
    """Stage only the error-free daily deliveries and report on every delivery."""
    archive = Archive(spark, folder)
    warehouse = Warehouse.scratch(spark)
    load_tasks = (
        partial(
            staging.load_clean_deliveries, warehouse, feed, archive.raw_records(feed)
        )
        for feed in archive.feeds()
    )
    return union_all(run_in_parallel(spark, *load_tasks))


def load_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return every rejected record with its source location and rejection reason."""
    archive = Archive(spark, folder)
    rejected = (
        json_records.errors(archive.checked(feed), feed) for feed in archive.feeds()
    )
    return write_and_read_back(LOAD_ERRORS, union_all(rejected))


def build_users(spark: SparkSession, folder: str) -> DataFrame:
    """Write the users dimension from each user's most recent play."""
    return write_and_read_back(USERS, star.users(Archive(spark, folder).log_events))


def build_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Write the songs dimension from the distinct song rows."""
    return write_and_read_back(SONGS, star.songs(Archive(spark, folder).song_records))


def build_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Write the artists dimension from each artist's longest song in their latest year."""
    return write_and_read_back(
        ARTISTS, star.artists(Archive(spark, folder).song_records)
    )


def build_times(spark: SparkSession, folder: str) -> DataFrame:
    """Write the time dimension from all play timestamps."""
    return write_and_read_back(TIMES, star.times(Archive(spark, folder).log_events))


def build_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact table of plays resolved against the stored catalog, with a surrogate key."""
    archive = Archive(spark, folder)
    run = etl.start_run(Warehouse.scratch(spark))
    run.fill_catalog(archive.song_records)
    run.fill_fact(archive.log_events)
    return run.warehouse.read(SONGPLAYS)


def star_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema from the staged rows and count each table's rows, keys and nulls."""
    archive = Archive(spark, folder)
    warehouse = Warehouse.scratch(spark)
    etl.start_run(warehouse).fill_star(archive.log_events, archive.song_records)
    return inventory.table_statistics(warehouse, STAR_TABLES)


def etl_full_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full reload from the JSON files and return the plays joined to their dimensions."""
    warehouse = Warehouse.scratch(spark)
    etl.reload(warehouse, _restore_sources(Archive(spark, folder)))
    denormalized = star.StoredStar(warehouse).joined()
    return denormalized.drop(
        "gender", "song_year", "duration", "artist_location", "hour"
    )


def etl_append_run(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema, rerun on the JSON files in append mode, and count rows after each."""
    archive = Archive(spark, folder)
    warehouse = Warehouse.scratch(spark)
    sources, _ = run_in_parallel(
        spark,
        lambda: _restore_sources(archive, by_day=False),
        lambda: staging.load_archive(warehouse, archive),
    )
    etl.start_run(warehouse).transform()
    first_counts = inventory.row_counts(warehouse, CORE_TABLES, "rows_after_first")
    etl.append(warehouse, sources)
    second_counts = inventory.row_counts(warehouse, CORE_TABLES, "rows_after_second")
    return first_counts.join(second_counts, "table_name")


def etl_resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a reload before it commits the artists, resume it, and return the per-step report."""
    warehouse = Warehouse.scratch(spark)
    sources = _restore_sources(Archive(spark, folder))
    with suppress(etl.RunStopped):
        etl.reload(warehouse, sources, should_stop=lambda table: table == ARTISTS)
    return etl.resume(warehouse, sources).report()

"""Standalone queries for each load step, to inspect an archive without staging any data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart.functions import json_values
from playmart.operators.joins import union_all
from playmart.session import ensure_parallelism
from playmart.sources import drift, json_files, json_records
from playmart.sources.archive import Archive
from playmart.sources.json_records import SONG_FEED, Feed
from playmart.warehouse.tables import STAGING_EVENTS, TIMESTAMP

LOCATION_COLUMNS = ("file_path", "line_no")


def _read_typed_records(archive: Archive, feed: Feed) -> DataFrame:
    return (
        archive.checked(feed)
        .filter(json_records.is_valid())
        .select(*LOCATION_COLUMNS, *feed.table.columns)
    )


def staged_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed log events, projected to the events staging table's columns."""
    return Archive(spark, folder).log_events.select(STAGING_EVENTS.columns)


def mapped_log_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mapped values of each well-formed log line as strings, before type conversion."""
    archive = Archive(spark, folder)
    parsed = json_records.parse_objects(
        ensure_parallelism(archive.log_lines), archive.event_feed()
    )
    return parsed.select(*LOCATION_COLUMNS, *STAGING_EVENTS.columns)


def log_line_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each well-formed log line's raw epoch milliseconds and parsed UTC timestamp."""
    parsed_ts = json_values.parse_number_as(col("ts"), TIMESTAMP)
    return mapped_log_values(spark, folder).select(
        *LOCATION_COLUMNS, col("ts").alias("epoch_millis"), parsed_ts.alias("ts")
    )


def typed_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid log lines with their source location, parsed numbers and parsed timestamp."""
    archive = Archive(spark, folder)
    return _read_typed_records(archive, archive.event_feed())


def typed_song_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid song files with their path, parsing numbers and truncating overlong strings."""
    return _read_typed_records(Archive(spark, folder), SONG_FEED)


def log_file_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the log file load, reporting how many lines it would stage or reject, and why."""
    archive = Archive(spark, folder)
    feed = archive.event_feed()
    return json_files.count_outcomes(spark, archive.restore(feed), feed)


def song_file_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the song file load, which maps JSON keys to columns by name."""
    return json_files.count_outcomes(
        spark, Archive(spark, folder).restore(SONG_FEED), SONG_FEED
    )


def json_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the expected, missing and ignored JSON keys per delivery, with their value types."""
    archive = Archive(spark, folder)
    return union_all(
        drift.report_schema_drift(ensure_parallelism(archive.raw_records(feed)), feed)
        for feed in archive.feeds()
    )

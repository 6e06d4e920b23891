"""Star schema maintenance jobs that read an archive folder and write to a scratch warehouse.

Deliveries before ``cutoff`` form the initial load, and later ones are merged incrementally.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, when

from playmart.analytics import by_name
from playmart.operators.joins import null_safe_join
from playmart.plans import (
    backfill,
    erasure,
    etl,
    history,
    incremental,
    publishing,
    repair,
    staging,
)
from playmart.session import scratch_table
from playmart.sources.archive import Archive, split_deliveries
from playmart.warehouse.store import LOAD_COLUMN, Warehouse, write_and_read_back
from playmart.warehouse.tables import (
    ARTISTS,
    DATED_SONGS,
    DATED_USERS,
    SONGPLAYS,
    SONGS,
    USERS,
)

CUTOFF = "2019-01-01"


def users_upsert(spark: SparkSession, folder: str, cutoff: str = CUTOFF) -> DataFrame:
    """Upsert later log deliveries into users and label each user's change type."""
    earlier, later = split_deliveries(Archive(spark, folder).log_events, cutoff)
    warehouse = Warehouse.scratch(spark)
    incremental.merge_users(warehouse, earlier)
    users_before = warehouse.read(USERS)
    incremental.merge_users(warehouse, later)
    return incremental.with_change_type(
        USERS, users_before, warehouse.read(DATED_USERS)
    )


def artists_upsert(spark: SparkSession, folder: str, cutoff: str = CUTOFF) -> DataFrame:
    """Upsert later catalog deliveries into artists and label each artist's change type."""
    earlier, later = split_deliveries(Archive(spark, folder).song_records, cutoff)
    warehouse = Warehouse.scratch(spark)
    incremental.merge_artists(warehouse, earlier)
    artists_before = warehouse.read(ARTISTS)
    incremental.merge_artists(warehouse, later)
    return incremental.with_change_type(
        ARTISTS, artists_before, warehouse.read(ARTISTS)
    )


def songs_merge(spark: SparkSession, folder: str, cutoff: str = CUTOFF) -> DataFrame:
    """Merge later song records into songs and flag the newly inserted rows."""
    earlier, later = split_deliveries(Archive(spark, folder).song_records, cutoff)
    warehouse = Warehouse.scratch(spark)
    incremental.merge_songs(warehouse, earlier)
    merge_load_id = incremental.merge_songs(warehouse, later)
    songs = null_safe_join(
        warehouse.read_with_folders(SONGS), warehouse.read(DATED_SONGS), SONGS.columns
    )
    return songs.withColumn("inserted", col(LOAD_COLUMN) == merge_load_id).drop(
        LOAD_COLUMN
    )


def songplays_incremental_append(
    spark: SparkSession, folder: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Load later deliveries incrementally and return each fact row with the run that added it."""
    archive = Archive(spark, folder)
    warehouse = Warehouse.scratch(spark)
    earlier, later = zip(
        split_deliveries(archive.log_events, cutoff),
        split_deliveries(archive.song_records, cutoff),
    )
    initial_load_id = incremental.apply_deliveries(warehouse, *earlier)
    incremental.apply_deliveries(warehouse, *later)
    run_no = when(col(LOAD_COLUMN) == initial_load_id, 1).otherwise(2).alias("run_no")
    return warehouse.read_with_folders(SONGPLAYS).select(*SONGPLAYS.columns, run_no)


def songplays_catalog_backfill(
    spark: SparkSession, folder: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Backfill the fact table for late-arriving song metadata and return the changes."""
    archive = Archive(spark, folder)
    warehouse = Warehouse.scratch(spark)
    earlier, later = split_deliveries(archive.song_records, cutoff)
    incremental.merge_catalog(warehouse, earlier)
    incremental.append_plays(warehouse, archive.log_events)
    return backfill.backfill(warehouse, archive.log_events, later)


def songplays_late_day_restate(
    spark: SparkSession, folder: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Append later deliveries to the fact table and summarize changes per play date partition."""
    archive = Archive(spark, folder)
    warehouse = Warehouse.scratch(spark)
    earlier, later = split_deliveries(archive.log_events, cutoff)
    incremental.merge_catalog(warehouse, archive.song_records)
    incremental.append_plays(warehouse, earlier)
    return incremental.summarize_affected_days(
        warehouse, incremental.append_plays(warehouse, later)
    )


def songplays_compaction(
    spark: SparkSession, folder: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Compact partitions fragmented by late deliveries and count rows and folders per play date."""
    archive = Archive(spark, folder)
    warehouse = Warehouse.scratch(spark)
    incremental.merge_catalog(warehouse, archive.song_records)
    for events in split_deliveries(archive.log_events, cutoff):
        incremental.append_plays(warehouse, events)
    compacted_dates = warehouse.compact(SONGPLAYS)
    return (
        warehouse.read_with_folders(SONGPLAYS)
        .groupBy("play_date")
        .agg(
            count("*").alias("row_count"), count_distinct(LOAD_COLUMN).alias("folders")
        )
        .withColumn("compacted", col("play_date").cast("string").isin(compacted_dates))
    )


def songplays_as_of_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table as daily runs would have, using the catalog as of each delivery date."""
    archive = Archive(spark, folder)
    return history.songplays_as_of_delivery(archive.log_events, archive.song_records)


def artist_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each artist row, with its validity period in delivery dates."""
    return history.build_artist_history(Archive(spark, folder).song_records)


def user_level_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write each user's subscription levels as validity periods."""
    return write_and_read_back(
        history.LEVEL_HISTORY,
        history.build_level_history(Archive(spark, folder).log_events),
    )


def dedupe_log_events(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate redelivered log events and write the result."""
    return write_and_read_back(
        history.CLEAN_EVENTS,
        history.deduplicate_events(Archive(spark, folder).log_events),
    )


def star_sql_by_name(
    spark: SparkSession, folder: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Publish the tables after each of two merges, then query them by name from a new session."""
    archive = Archive(spark, folder)
    warehouse = Warehouse.scratch(spark)
    database = f"star_{uuid.uuid4().hex}"
    for batch in zip(
        split_deliveries(archive.log_events, cutoff),
        split_deliveries(archive.song_records, cutoff),
    ):
        incremental.apply_deliveries(warehouse, *batch)
        publishing.publish(warehouse, database)
    query_session = spark.newSession()
    query_session.catalog.setCurrentDatabase(database)
    return by_name.build_overview_report(query_session, "2018-11-22", "2018-11-23")


def erase_accounts(spark: SparkSession, folder: str, cutoff: str = CUTOFF) -> DataFrame:
    """Erase accounts with no activity since the cutoff; return before/after counts per table."""
    archive = Archive(spark, folder)
    warehouse = Warehouse.scratch(spark)
    staging.load_archive(warehouse, archive)
    etl.start_run(warehouse).transform()
    counts_before = scratch_table(erasure.count_rows_and_accounts(warehouse, "before"))
    erasure.erase(warehouse, erasure.find_dormant_accounts(archive.log_events, cutoff))
    return counts_before.join(
        erasure.count_rows_and_accounts(warehouse, "after"), "table_name"
    ).select(
        "table_name", "rows_before", "rows_after", "accounts_before", "accounts_after"
    )


def dimension_key_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate users, songs and artists by key and report the outcome for every row."""
    archive = Archive(spark, folder)
    return repair.repair_keys(
        Warehouse.scratch(spark), archive.log_events, archive.song_records
    )

"""Replay archived deliveries through the streaming jobs, restarting them between batches.

Each function returns its job's output table.
"""

from pyspark.sql import DataFrame, SparkSession

from playmart.plans import etl
from playmart.session import estimate_partitions, planned_bytes, new_scratch_folder
from playmart.sources.archive import Archive, write_json_files
from playmart.streaming import awaiting, dedupe, hourly, ingest, spells, trending
from playmart.streaming.runner import delivery_wave_filters, replay
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import DATED_USERS, SONGPLAYS


def _read_log_events(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Read all log events, selecting only the required columns because a replay copies the data."""
    return Archive(spark, folder).log_events.select(
        "delivery_date", "page", "ts", *columns
    )


def stream_load_event_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Stage each JSON log file exactly once as it arrives."""
    archive = Archive(spark, folder)
    warehouse = Warehouse.scratch(spark)
    feed = archive.event_feed()
    landing_dir = new_scratch_folder(spark, "inbox")
    for wave_filter in delivery_wave_filters(archive.log_lines):
        write_json_files(archive.log_lines.filter(wave_filter), feed, landing_dir)
        ingest.load_files(warehouse, feed, landing_dir).awaitTermination()
    return warehouse.read(feed.table)


def stream_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """Join incoming plays to a preloaded catalog and append them to the fact table."""
    warehouse = Warehouse.scratch(spark)
    etl.start_run(warehouse).fill_catalog(Archive(spark, folder).song_records)
    user_columns = ("userid", "level", "sessionid", "location", "useragent")
    events = _read_log_events(spark, folder, *user_columns, "artist", "song", "length")
    replay(ingest.append_songplays, warehouse, events)
    return warehouse.read(SONGPLAYS)


def stream_users(spark: SparkSession, folder: str) -> DataFrame:
    """Update the users dimension from plays that may arrive out of order."""
    warehouse = Warehouse.scratch(spark)
    events = _read_log_events(
        spark, folder, "userid", "firstname", "lastname", "gender", "level"
    )
    replay(ingest.keep_users, warehouse, events)
    return warehouse.read(DATED_USERS)


def stream_dedupe_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate plays across deliveries.

    The replay uses a separate Spark session, with its state partition count sized to the archive.
    """
    num_partitions = estimate_partitions(
        spark, planned_bytes(Archive(spark, folder).log_events), 2**20
    )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    warehouse = Warehouse(session, new_scratch_folder(spark, "warehouse"))
    events = _read_log_events(
        session,
        folder,
        "userid",
        "sessionid",
        "iteminsession",
        "artist",
        "song",
        "length",
    )
    replay(dedupe.pass_on_once, warehouse, events)
    return warehouse.read(dedupe.UNIQUE_PLAYS)


def stream_hourly_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Count hourly plays and listeners per level, excluding plays that arrive too late."""
    warehouse = Warehouse.scratch(spark)
    events = _read_log_events(
        spark, folder, "userid", "sessionid", "iteminsession", "level", "artist", "song"
    )
    replay(hourly.keep_counts, warehouse, events)
    return warehouse.read(hourly.HOURLY_PLAYS)


def stream_trending_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the songs with the largest day-over-day increase in plays."""
    warehouse = Warehouse.scratch(spark)
    replay(
        trending.keep_lists,
        warehouse,
        _read_log_events(spark, folder, "artist", "song"),
    )
    return warehouse.read(trending.TRENDING_SONGS)


def stream_listening_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's plays into listening spells using a 30-minute inactivity gap."""
    warehouse = Warehouse.scratch(spark)
    replay(spells.keep_spells, warehouse, _read_log_events(spark, folder, "userid"))
    return warehouse.read(spells.SPELLS)


def stream_plays_await_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Buffer plays and join them to song metadata that arrives within a week."""
    warehouse = Warehouse.scratch(spark)
    events = _read_log_events(spark, folder, "userid", "sessionid", "song", "length")
    catalog = Archive(spark, folder).song_records.select(
        "delivery_date", *awaiting.SONG_COLUMNS
    )
    replay(awaiting.resolve_plays, warehouse, events, catalog)
    return warehouse.read(awaiting.RESOLVED_PLAYS)

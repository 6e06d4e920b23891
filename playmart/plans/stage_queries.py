"""Intermediate stages of the star schema build, for tracing archived rows through the transforms.

Nothing is persisted. Each function returns the input to the next stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.dimensions import join_dimensions
from playmart.operators.numbering import number_in_order
from playmart.plans import star
from playmart.plans.star import derive_star_from_archive
from playmart.sources.archive import Archive
from playmart.warehouse.tables import SONGPLAYS


def filter_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged events eligible for the fact table: plays with a non-null user ID."""
    return star.plays(Archive(spark, folder).log_events, "userid")


def user_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Map each numeric user ID to its string key, for joining the log to the star schema."""
    return (
        filter_plays(spark, folder)
        .select("userid")
        .distinct()
        .select("*", star.user_id())
    )


def user_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Return a user snapshot per play, using the users dimension's column names and types."""
    return star.extract_user_snapshots(Archive(spark, folder).log_events)


def latest_user_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest snapshots, which form the users dimension, with their play timestamps."""
    return star.dated_users(Archive(spark, folder).log_events)


def distinct_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated song rows."""
    return star.songs(Archive(spark, folder).song_records)


def artist_year_maxima(spark: SparkSession, folder: str) -> DataFrame:
    """Return the longest duration and latest delivery date per artist and release year."""
    credits = star.extract_artist_credits(
        Archive(spark, folder).song_records, "delivery_date"
    )
    return credits.groupBy("artist_id", "year").agg(
        F.max("duration").alias("longest_duration"),
        F.max("delivery_date").alias("last_delivery"),
    )


def leading_artist_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top-ranked credits for the artists dimension, with their year and duration."""
    return star.extract_top_artist_credits(Archive(spark, folder).song_records)


def play_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct play timestamps with their calendar fields."""
    return star.times(Archive(spark, folder).log_events)


def plays_with_artist_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Match plays on artist name only, so songs missing from the catalog are included."""
    archive = Archive(spark, folder)
    artists = star.artist_lookup(star.artists(archive.song_records))
    matched = join_dimensions(star.plays(archive.log_events), artists)
    return matched.select("ts", "userid", "artist", "song", "artist_id")


def plays_with_song_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Match plays on title and length only, so plays with an outdated artist name are included."""
    archive = Archive(spark, folder)
    songs = star.song_lookup(star.songs(archive.song_records))
    matched = join_dimensions(star.plays(archive.log_events), songs)
    return matched.select("ts", "userid", "artist", "song", "length", "song_id")


def fact_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve plays to artist and song IDs, before not-null checks and surrogate key assignment."""
    archive = Archive(spark, folder)
    catalog = archive.song_records
    return star.fact_candidates(
        archive.log_events, star.artists(catalog), star.songs(catalog)
    )


def numbered_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table with surrogate keys in time order, so they are stable across builds."""
    return number_in_order(
        derive_star_from_archive(spark, folder).songplays, SONGPLAYS.key
    )

"""Data quality audits and remediation reports that run on an archive folder."""

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.stage_queries import fact_candidates
from playmart.plans.star import derive_star_from_archive, is_complete_fact
from playmart.quality import audits, deliveries, matching
from playmart.sources.archive import Archive


def audit_song_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Count song rows per ``song_id``; duplicates indicate conflicting metadata."""
    return audits.count_rows_per_key(
        derive_star_from_archive(spark, folder).songs, "song_id"
    )


def audit_artist_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Count artist rows per ``artist_id``; duplicates indicate tied, conflicting credits."""
    return audits.count_rows_per_key(
        derive_star_from_archive(spark, folder).artists, "artist_id"
    )


def audit_start_times(spark: SparkSession, folder: str) -> DataFrame:
    """Count time dimension rows per ``start_time``; each key should have exactly one."""
    return audits.count_rows_per_key(
        derive_star_from_archive(spark, folder).times, "start_time"
    )


def audit_user_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Count user rows per ``user_id``; duplicates indicate tied, conflicting latest plays."""
    return audits.count_rows_per_key(
        derive_star_from_archive(spark, folder).users, "user_id"
    )


def audit_key_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the four key uniqueness audits, with one row per dimension."""
    return audits.summarize_keys(derive_star_from_archive(spark, folder))


def repeated_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duplicate keys in all four dimensions, most duplicated first."""
    return audits.repeated_keys(derive_star_from_archive(spark, folder))


def refused_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """Return resolved plays rejected from the fact table because a required column is null."""
    return fact_candidates(spark, folder).filter(~is_complete_fact())


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return foreign key values in the star schema that have no matching dimension row."""
    return audits.orphans(derive_star_from_archive(spark, folder))


def audit_fact_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count the resolved plays that would violate each not-null constraint of the fact table."""
    return audits.audit_not_null(fact_candidates(spark, folder))


def audit_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing and ambiguous parent rows for each foreign key in the star schema."""
    return audits.foreign_keys(derive_star_from_archive(spark, folder))


def dimension_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report the columns with conflicting values for each duplicate dimension key."""
    return audits.key_conflicts(derive_star_from_archive(spark, folder))


def song_artist_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return songs whose artist in the fact table is not listed for them in the catalog."""
    return audits.song_artist_mismatches(derive_star_from_archive(spark, folder))


def staging_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and string lengths for every staging column."""
    archive = Archive(spark, folder)
    events = deliveries.profile_columns(
        archive.log_events.drop("delivery_date"), "log_events"
    )
    songs = deliveries.profile_columns(
        archive.song_records.drop("delivery_date"), "song_records"
    )
    return events.unionByName(songs)


def delivery_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Report the completeness of each day's log after each delivery."""
    return deliveries.measure_lateness(Archive(spark, folder).log_events)


def session_item_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each session's request sequence, which indicate missing log rows."""
    return deliveries.session_gaps(Archive(spark, folder).log_events)


def play_match_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per delivery, how many plays reach the fact table and why the rest are dropped."""
    star = derive_star_from_archive(spark, folder)
    return matching.match_report(
        Archive(spark, folder).log_events, star.artists, star.songs
    )


def fact_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find logged songs that match multiple catalog rows and so fan out in the fact table."""
    star = derive_star_from_archive(spark, folder)
    return matching.fanout(Archive(spark, folder).log_events, star.artists, star.songs)


def missing_catalog_songs(spark: SparkSession, folder: str) -> DataFrame:
    """List played songs that are missing from the catalog."""
    archive = Archive(spark, folder)
    return matching.missing_songs(archive.log_events, archive.song_records)


def relaxed_play_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match one catalog song per logged song, ignoring case, spacing, Unicode form and rounding."""
    archive = Archive(spark, folder)
    return matching.relaxed_matches(archive.log_events, archive.song_records)


def fuzzy_title_match(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the most likely catalog song for each misspelled title."""
    archive = Archive(spark, folder)
    return matching.title_suggestions(archive.log_events, archive.song_records)

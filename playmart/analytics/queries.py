"""Entry points that run the charts and reports on an archive directory."""

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import audience, charts, engagement, sketches, traffic
from playmart.functions.times import within
from playmart.plans.star import DerivedStar, derive_star_from_archive
from playmart.sources.archive import Archive
from playmart.warehouse.store import write_and_read_back


def song_titles_on_day(
    spark: SparkSession, folder: str, start: str = "2018-11-22", end: str = "2018-11-23"
) -> DataFrame:
    """Return the titles of the songs played in ``[start, end)``."""
    archive = Archive(spark, folder)
    events = archive.log_events.filter(within("ts", start, end))
    return charts.get_played_song_titles(
        DerivedStar(events, archive.song_records), start, end
    )


def star_join_all_dims(spark: SparkSession, folder: str) -> DataFrame:
    """Denormalize plays by joining the user, song, artist and time dimensions."""
    return derive_star_from_archive(spark, folder).joined()


def daily_top_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most played songs of each day."""
    return charts.daily_top_songs(derive_star_from_archive(spark, folder))


def weekly_artist_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 40 artists of each week, with the previous week's position."""
    return charts.weekly_artist_chart(derive_star_from_archive(spark, folder))


def top_artists_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five artists per location, with the lift over their overall play share."""
    return charts.top_artists_by_location(derive_star_from_archive(spark, folder))


def release_decade_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each release decade's share of monthly plays."""
    return charts.release_decade_share(derive_star_from_archive(spark, folder))


def catalog_long_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the full catalog by plays to show how concentrated listening is."""
    return charts.catalog_long_tail(derive_star_from_archive(spark, folder))


def artist_origin_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate plays by artist location on a one-degree grid."""
    return charts.artist_origin_grid(derive_star_from_archive(spark, folder))


def artist_paid_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each artist's monthly share of paid listening, by plays and by subscribers."""
    return charts.artist_paid_share(derive_star_from_archive(spark, folder))


def plays_by_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count plays and listeners for every combination of weekday and hour."""
    return audience.plays_by_weekday_hour(derive_star_from_archive(spark, folder))


def audience_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Count plays, listeners and songs by month, level and gender, including all subtotals."""
    return audience.audience_cube(derive_star_from_archive(spark, folder))


def user_listening_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's activity counts, top song and artist, and longest daily streak."""
    return audience.listening_profiles(derive_star_from_archive(spark, folder))


def discovery_and_repeat(spark: SparkSession, folder: str) -> DataFrame:
    """Count each artist's new listeners per week, and how many return within two weeks."""
    return audience.discovery_and_repeat(derive_star_from_archive(spark, folder))


def active_listeners_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily, 7-day and 28-day active listeners for each play date."""
    return engagement.rolling_listeners(Archive(spark, folder).log_events)


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute listener retention for each weekly cohort."""
    return engagement.retention_cohorts(Archive(spark, folder).log_events)


def upgrade_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the conversion funnel from free play to upgrade page to confirmed upgrade."""
    return engagement.upgrade_funnel(Archive(spark, folder).log_events)


def peak_concurrent_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Compute peak concurrent plays per hour, for capacity planning."""
    return traffic.peak_concurrency(Archive(spark, folder).log_events)


def client_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize traffic and error rates by client, version and device."""
    return traffic.client_usage(Archive(spark, folder).log_events)


def approx_listeners_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily listener sketches and roll them up to monthly and all-time counts per artist."""
    daily_df = sketches.build_daily_listener_sketches(
        derive_star_from_archive(spark, folder).songplays
    )
    return sketches.estimate_listeners_by_period(
        write_and_read_back(sketches.LISTENER_SKETCHES, daily_df)
    )


def approx_session_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate session length percentiles for each week."""
    return sketches.session_length_quantiles(Archive(spark, folder).log_events)


def approx_heavy_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's heavy-hitter songs with estimated play counts."""
    return sketches.heavy_songs(Archive(spark, folder).log_events)

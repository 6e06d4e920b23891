"""Registry of reports that can be run by name against warehouse tables."""

from pyspark.sql import DataFrame

from playmart.analytics import audience, charts, engagement, sessions, sketches, traffic
from playmart.discovery import artists, listeners, songs
from playmart.models import recommend, segments
from playmart.plans.star import Star, StoredStar
from playmart.quality import audits, deliveries, matching
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
)

STAR_REPORTS = {
    "star_join_all_dims": Star.joined,
    "daily_top_songs": charts.daily_top_songs,
    "weekly_artist_chart": charts.weekly_artist_chart,
    "top_artists_by_location": charts.top_artists_by_location,
    "release_decade_share": charts.release_decade_share,
    "catalog_long_tail": charts.catalog_long_tail,
    "artist_origin_grid": charts.artist_origin_grid,
    "artist_paid_share": charts.artist_paid_share,
    "plays_by_weekday_hour": audience.plays_by_weekday_hour,
    "audience_cube": audience.audience_cube,
    "user_listening_profile": audience.listening_profiles,
    "discovery_and_repeat": audience.discovery_and_repeat,
    "repeated_dimension_keys": audits.repeated_keys,
    "dimension_key_conflicts": audits.key_conflicts,
    "orphan_references": audits.orphans,
    "song_artist_mismatches": audits.song_artist_mismatches,
}

# The remaining reports, keyed by their input tables.
TABLE_REPORTS = {
    (SONGPLAYS,): {
        "song_transitions": sessions.transitions,
        "related_artists": artists.related,
        "frequent_artist_sets": artists.frequent_sets,
        "artist_communities": artists.scenes,
        "song_flow_rank": songs.flow_rank,
        "song_embeddings": songs.embeddings,
        "recommend_songs": recommend.recommend,
    },
    (STAGING_EVENTS,): {
        "active_listeners_rolling": engagement.rolling_listeners,
        "retention_cohorts": engagement.retention_cohorts,
        "upgrade_funnel": engagement.upgrade_funnel,
        "session_summary": sessions.summaries,
        "overlapping_sessions": sessions.overlaps,
        "song_skip_rates": sessions.skip_rates,
        "peak_concurrent_plays": traffic.peak_concurrency,
        "client_usage": traffic.client_usage,
        "approx_session_quantiles": sketches.session_length_quantiles,
        "approx_heavy_songs": sketches.heavy_songs,
        "similar_listeners": listeners.lookalikes,
        "listener_segments": segments.by_daytime,
        "session_item_gaps": deliveries.session_gaps,
    },
    (STAGING_SONGS,): {"artist_identity_clusters": artists.identity_clusters},
    (STAGING_EVENTS, STAGING_SONGS): {
        "missing_catalog_songs": matching.missing_songs,
        "relaxed_play_match": matching.relaxed_matches,
        "fuzzy_title_match": matching.title_suggestions,
    },
    (STAGING_EVENTS, ARTISTS, SONGS): {"fact_fanout_audit": matching.fanout},
}


def names() -> list[str]:
    return sorted(
        name for reports in (STAR_REPORTS, *TABLE_REPORTS.values()) for name in reports
    )


def run(warehouse: Warehouse, name: str) -> DataFrame:
    """Run the report ``name`` against the current contents of ``warehouse``."""
    for tables, reports in TABLE_REPORTS.items():
        if name in reports:
            return reports[name](*map(warehouse.read, tables))
    return STAR_REPORTS[name](StoredStar(warehouse))

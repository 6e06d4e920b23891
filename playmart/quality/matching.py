"""Diagnose plays with missing or ambiguous catalog matches and suggest likely songs.

Plays are aggregated per logged song before any join, so even a popular song is a single row.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, when

from playmart.functions.nulls import all_not_null
from playmart.functions.text import normalize_text
from playmart.operators.dimensions import summarize_unmatched
from playmart.operators.edit_distance import join_within_edits
from playmart.operators.joins import null_safe_join, alias_columns
from playmart.operators.ordered import with_nearest
from playmart.operators.ranking import top_k
from playmart.plans.star import plays
from playmart.session import materialize

SONG_MATCH_COLUMNS = ["artist", "song", "length"]


def _count_plays(plays_df: DataFrame, *keys) -> DataFrame:
    return plays_df.groupBy(*keys).agg(count("*").alias("plays"))


def _with_match_counts(
    play_counts: DataFrame, artists: DataFrame, songs: DataFrame
) -> DataFrame:
    """Add dimension match counts as ``artist_rows`` and ``song_rows``; null if unmatched."""
    artist_counts = (
        artists.filter(all_not_null("name"))
        .groupBy(col("name").alias("artist"))
        .agg(count("*").alias("artist_rows"))
    )
    song_counts = (
        songs.filter(all_not_null("song_id", "title", "duration"))
        .groupBy(col("title").alias("song"), col("duration").alias("length"))
        .agg(count("*").alias("song_rows"))
    )
    return null_safe_join(
        null_safe_join(play_counts, artist_counts, ["artist"], "left"),
        song_counts,
        ["song", "length"],
        "left",
    )


def match_report(events: DataFrame, artists: DataFrame, songs: DataFrame) -> DataFrame:
    """Count each delivery's plays by outcome: matched, or the first reason they were rejected."""
    reject_reason = when(col("userid").isNull(), "no_user").when(
        col("ts").isNull(), "no_time"
    )
    play_counts = _count_plays(
        plays(events),
        "delivery_date",
        reject_reason.alias("unusable"),
        *SONG_MATCH_COLUMNS
    )
    no_artist = col("artist_rows").isNull()
    no_song = col("song_rows").isNull()
    outcome = coalesce(
        "unusable",
        when(no_artist & no_song, "neither_found")
        .when(no_artist, "artist_not_found")
        .when(no_song, "song_not_found")
        .otherwise("matched"),
    )
    delivery_total = F.sum("plays").over(Window.partitionBy("delivery_date"))
    return (
        _with_match_counts(play_counts, artists, songs)
        .groupBy("delivery_date", outcome.alias("outcome"))
        .agg(F.sum("plays").alias("plays"))
        .withColumn("share", col("plays") / delivery_total)
    )


def fanout(events: DataFrame, artists: DataFrame, songs: DataFrame) -> DataFrame:
    """Find logged songs that cause join fan-out and count the extra fact rows they produce."""
    play_counts = _count_plays(
        plays(events, "userid", "ts", *SONG_MATCH_COLUMNS), *SONG_MATCH_COLUMNS
    )
    match_count = col("artist_rows") * col("song_rows")
    return (
        _with_match_counts(play_counts, artists, songs)
        .filter(match_count > 1)
        .withColumn("extra_fact_rows", col("plays") * (match_count - 1))
    )


def missing_songs(events: DataFrame, song_records: DataFrame) -> DataFrame:
    """Find played songs missing from the catalog, with the nearest known duration for the title."""
    catalog = song_records.select(col("title").alias("song"), "duration")
    counts = alias_columns(plays=count("*"), listeners=count_distinct("userid"))
    unmatched = summarize_unmatched(
        plays(events, "song", "length"),
        catalog.withColumnRenamed("duration", "length"),
        lambda plays_df: plays_df.groupBy(SONG_MATCH_COLUMNS).agg(*counts),
    )
    return with_nearest(
        materialize(unmatched), catalog, ["song"], "length", "duration"
    ).select(*unmatched.columns, col("nearest.duration").alias("nearest_duration"))


def relaxed_matches(
    events: DataFrame, song_records: DataFrame, tolerance_seconds: float = 1.0
) -> DataFrame:
    """Find each logged song's best catalog match using normalized text and a duration tolerance.

    Ignores case, whitespace and Unicode form. Picks the nearest duration, then the lowest IDs.
    """
    play_counts = _count_plays(plays(events, *SONG_MATCH_COLUMNS), *SONG_MATCH_COLUMNS)
    normalized = play_counts.withColumns(
        {
            "artist_key": normalize_text(col("artist")),
            "title_key": normalize_text(col("song")),
        }
    )
    catalog = song_records.filter(all_not_null("song_id", "artist_id")).select(
        normalize_text(col("artist_name")).alias("artist_key"),
        normalize_text(col("title")).alias("title_key"),
        "duration",
        "song_id",
        "artist_id",
    )
    matched = with_nearest(
        materialize(normalized),
        materialize(catalog),
        ["artist_key", "title_key"],
        "length",
        "duration",
    )
    best_match = when(col("nearest.distance") <= tolerance_seconds, col("nearest"))
    return matched.select(
        *play_counts.columns,
        best_match.song_id.alias("song_id"),
        best_match.artist_id.alias("artist_id")
    )


def title_suggestions(
    events: DataFrame, song_records: DataFrame, max_edits: int = 2
) -> DataFrame:
    """For each unmatched title, suggest the same artist's closest title within ``max_edits``."""
    catalog = song_records.filter(all_not_null("artist_name", "title")).select(
        col("artist_name").alias("artist"), "title", "song_id"
    )
    titles = catalog.groupBy("artist", "title").agg(F.min("song_id").alias("song_id"))
    unmatched = _count_plays(plays(events, "artist", "song"), "artist", "song").join(
        titles.withColumnRenamed("title", "song"), ["artist", "song"], "left_anti"
    )
    candidates = join_within_edits(
        unmatched,
        titles.filter(all_not_null("song_id")),
        ["artist"],
        "song",
        "title",
        max_edits,
    )
    best_matches = top_k(
        candidates, ["artist", "song"], ["distance", "song_id", "title"], 1
    )
    return best_matches.select(
        "artist", "song", "song_id", "title", "distance", "plays"
    )

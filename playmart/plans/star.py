"""Transformations that build the star schema from staged events and song records.

Strings and durations are compared exactly. Data is never repaired: tied or conflicting rows are
all retained, so dimensions can contain duplicate keys, which the audits report.
"""

import math
from abc import ABC, abstractmethod
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    expr,
    hour,
    month,
    weekofyear,
    year,
)

from playmart.functions.nulls import all_not_null
from playmart.functions.times import weekday
from playmart.operators.dimensions import broadcast_if_small, join_dimensions
from playmart.operators.joins import null_safe_join
from playmart.operators.ranking import keep_max_per_key
from playmart.session import run_in_parallel
from playmart.sources.archive import Archive
from playmart.warehouse.store import PartitionFolder, Warehouse
from playmart.warehouse.tables import (
    ARTISTS,
    DATED_USERS,
    REQUIRED_FACT_COLUMNS,
    SONGPLAYS,
    SONGS,
    TIMES,
    USERS,
    Table,
)

PLAY_PAGE = "NextSong"

# Key-only rows are cheap to shuffle, so broadcasting a large catalog is not worth the memory.
KEYS_BROADCAST_BYTES = 64 * 2**20


def is_play() -> Column:
    return col("page") == PLAY_PAGE


def plays(events: DataFrame, *required_cols: str) -> DataFrame:
    """Return the play events with no nulls in ``required_cols``."""
    return events.filter(is_play() & all_not_null(*required_cols))


def user_id() -> Column:
    """Cast the log's numeric user ID to the star schema's string key."""
    return col("userid").cast("string").alias("user_id")


def extract_user_snapshots(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Extract user attributes from each play. Other page events are ignored, even if newer."""
    return plays(events, "userid", "ts").select(
        user_id(),
        col("firstname").alias("first_name"),
        col("lastname").alias("last_name"),
        "gender",
        "level",
        col("ts").alias("last_play_ts"),
        *extra_cols,
    )


def dated_users(events: DataFrame) -> DataFrame:
    """Return each user's attributes as of their latest play, with that play's timestamp."""
    return DATED_USERS.settle(extract_user_snapshots(events))


def users(events: DataFrame) -> DataFrame:
    return dated_users(events).select(USERS.columns)


def songs(song_records: DataFrame) -> DataFrame:
    """Return the song rows, deduplicated on all dimension columns."""
    return song_records.select(SONGS.columns).distinct()


def extract_artist_credits(song_records: DataFrame, *extra_cols: str) -> DataFrame:
    """Extract artist attributes from each song record with a non-null artist ID and year."""
    return song_records.filter(all_not_null("artist_id", "year")).select(
        "artist_id",
        *(
            col(f"artist_{name}").alias(name)
            for name in ARTISTS.columns
            if name != ARTISTS.key
        ),
        "year",
        "duration",
        *extra_cols,
    )


def select_top_credits(credits: DataFrame) -> DataFrame:
    """Select the credits for each artist's longest song in their latest release year.

    If every duration in that year is null, its credits still rank first. They produce no row in
    the artists dimension, but they prevent a fallback to earlier years.
    """
    return keep_max_per_key(credits, "artist_id", ["year", "duration"])


def extract_top_artist_credits(song_records: DataFrame) -> DataFrame:
    return select_top_credits(extract_artist_credits(song_records))


def artists_from_credits(top_credits: DataFrame) -> DataFrame:
    return top_credits.filter(all_not_null("duration")).select(ARTISTS.columns)


def artists(song_records: DataFrame) -> DataFrame:
    """Return each artist as credited on the longest song of their latest release year."""
    return artists_from_credits(extract_top_artist_credits(song_records))


def calendar_fields(timestamp_col: str) -> dict[str, Column]:
    """Derive calendar fields. ``week`` is the ISO week, but ``year`` is the calendar year."""
    extractors = {
        "hour": hour,
        "day": dayofmonth,
        "week": weekofyear,
        "month": month,
        "year": year,
        "weekday": weekday,
    }
    return {
        name: extract(timestamp_col).cast("smallint")
        for name, extract in extractors.items()
    }


def times(events: DataFrame) -> DataFrame:
    """Build the times dimension from distinct play timestamps, including anonymous plays."""
    timestamps = plays(events).select(col("ts").alias("start_time")).distinct()
    return timestamps.withColumns(calendar_fields("start_time"))


def artist_lookup(artists_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Build an ``artist_id`` lookup with its join key renamed to match the event log."""
    return artists_df.selectExpr("name AS artist", "artist_id", *extra_cols)


def song_lookup(songs_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Build a ``song_id`` lookup with its two join keys renamed to match the event log."""
    return songs_df.selectExpr(
        "title AS song", "duration AS length", "song_id", *extra_cols
    )


def select_fact_columns(matched: DataFrame, *extra_cols: str) -> DataFrame:
    """Project matched plays onto the fact table's schema, excluding the surrogate key."""
    return matched.select(
        col("ts").alias("songplay_timestamp"),
        user_id(),
        col("level").alias("user_level"),
        "song_id",
        "artist_id",
        col("sessionid").alias("session_id"),
        "location",
        col("useragent").alias("user_agent"),
        *extra_cols,
    )


def fact_candidates(
    events: DataFrame,
    artists_df: DataFrame,
    songs_df: DataFrame,
    broadcast_bytes: float = math.inf,
) -> DataFrame:
    """Resolve plays with a non-null user ID to artist and song IDs.

    Artists are joined on name and songs, independently, on title and length.
    Unmatched plays are dropped, and multiple matches fan out into multiple rows.
    """
    lookups = artist_lookup(artists_df), song_lookup(songs_df)
    matched = join_dimensions(
        plays(events, "userid"), *lookups, broadcast_bytes=broadcast_bytes
    )
    return select_fact_columns(matched)


def counted_fact_candidates(
    events: DataFrame, artists_df: DataFrame, songs_df: DataFrame, count_col: str
) -> DataFrame:
    """Like ``fact_candidates``, but collapse duplicate matches and count them in ``count_col``."""

    def count_duplicates(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(df.columns).agg(count("*").alias(alias))

    matched = join_dimensions(
        plays(events, "userid"),
        count_duplicates(artist_lookup(artists_df), "artist_rows"),
        count_duplicates(song_lookup(songs_df), "song_rows"),
    )
    return select_fact_columns(
        matched.withColumn(count_col, expr("artist_rows * song_rows")), count_col
    )


def is_complete_fact() -> Column:
    """Return a predicate for rows that satisfy the fact table's not-null constraints."""
    return all_not_null(*REQUIRED_FACT_COLUMNS)


def songplays(
    events: DataFrame,
    artists_df: DataFrame,
    songs_df: DataFrame,
    broadcast_bytes: float = math.inf,
) -> DataFrame:
    """Build the fact table rows, without the surrogate key."""
    return fact_candidates(events, artists_df, songs_df, broadcast_bytes).filter(
        is_complete_fact()
    )


class Star(ABC):
    """A fact table and four dimensions. Reports use the same interface, stored or derived."""

    @abstractmethod
    def __getitem__(self, table: Table) -> DataFrame:
        """Return the DataFrame for one of the five tables."""

    @abstractmethod
    def _with_calendar(self, fact: DataFrame) -> DataFrame:
        """Add the times dimension's calendar fields to the fact rows."""

    users = property(lambda self: self[USERS])
    songs = property(lambda self: self[SONGS])
    artists = property(lambda self: self[ARTISTS])
    times = property(lambda self: self[TIMES])
    songplays = property(lambda self: self[SONGPLAYS])

    def key_columns(self, table: Table, *columns: str) -> DataFrame:
        """Select the given primary and foreign key columns from a table."""
        return self[table].select(*columns)

    def joined(self) -> DataFrame:
        """Denormalize the fact table with all four dimensions. Duplicate keys cause fan-out.

        The times dimension grows with the fact table, so it is joined first, while rows are narrow.
        """
        attributes = {
            USERS: ["gender", "level AS current_level"],
            SONGS: ["title", "year AS song_year", "duration"],
            ARTISTS: ["name AS artist_name", "location AS artist_location"],
        }

        def prepare_dimension(table: Table) -> DataFrame:
            keyed_rows = self[table].filter(all_not_null(table.key))
            return broadcast_if_small(
                keyed_rows.selectExpr(table.key, *attributes[table])
            )

        fact, *dimensions = run_in_parallel(
            self.songs.sparkSession,
            lambda: self.songplays.drop(SONGPLAYS.key, "location", "user_agent"),
            *(partial(prepare_dimension, table) for table in attributes),
        )
        denormalized = self._with_calendar(fact)
        columns = fact.columns
        for table, dimension in zip(attributes, dimensions):
            denormalized = null_safe_join(denormalized, dimension, [table.key])
            columns = [*columns, *dimension.columns[1:]]
        return denormalized.select(*columns, "hour", "week", "weekday")


class StoredStar(Star):
    """A star schema read from a warehouse, with fact partitions pruned to a play date range."""

    def __init__(
        self,
        warehouse: Warehouse,
        first_day: date = date.min,
        last_day: date = date.max,
    ):
        self._warehouse = warehouse
        self._first_day = first_day.isoformat()
        self._last_day = last_day.isoformat()

    def __getitem__(self, table: Table) -> DataFrame:
        return self._warehouse.read(table, self._is_wanted)

    def _is_wanted(self, partition: PartitionFolder) -> bool:
        return (
            partition.period is None
            or self._first_day <= partition.period <= self._last_day
        )

    def _with_calendar(self, fact: DataFrame) -> DataFrame:
        times_df = self.times.withColumnRenamed(TIMES.key, "songplay_timestamp")
        return fact.join(times_df, "songplay_timestamp")


class DerivedStar(Star):
    """A star schema defined as views over staged rows. Its fact table has no surrogate key."""

    def __init__(self, events: DataFrame, song_records: DataFrame):
        self._events = events
        self._rules = {
            USERS: lambda: users(events),
            SONGS: lambda: songs(song_records),
            ARTISTS: lambda: artists(song_records),
            TIMES: lambda: times(events),
            SONGPLAYS: lambda: songplays(events, self.artists, self.songs),
        }
        self._views: dict[Table, DataFrame] = {}

    def __getitem__(self, table: Table) -> DataFrame:
        if table not in self._views:
            self._views[table] = self._rules[table]()
        return self._views[table]

    def key_columns(self, table: Table, *columns: str) -> DataFrame:
        if table != SONGPLAYS:
            return super().key_columns(table, *columns)
        fact = songplays(self._events, self.artists, self.songs, KEYS_BROADCAST_BYTES)
        return fact.select(*columns)

    def _with_calendar(self, fact: DataFrame) -> DataFrame:
        # The derived times dimension has exactly one row per play timestamp, so no join is needed.
        return fact.withColumns(calendar_fields("songplay_timestamp"))


def derive_star_from_archive(spark: SparkSession, folder: str) -> Star:
    """Derive the star schema from an archive's typed deliveries."""
    archive = Archive(spark, folder)
    return DerivedStar(archive.log_events, archive.song_records)

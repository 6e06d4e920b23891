"""Warehouse table definitions: schemas, keys and storage layout."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import to_date
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from playmart.functions.times import week_start
from playmart.operators.ranking import keep_max_per_key

STRING = StringType()
DOUBLE = DoubleType()
DATE = DateType()
SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()
TIMESTAMP = TimestampNTZType()
BINARY = BinaryType()


def schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class TimePartitioning:
    """Daily or weekly partitioning on the time ``column``, in ``<name>=<date>`` directories."""

    name: str
    column: str
    first_day: Callable[[str], Column]

    def of_row(self) -> Column:
        return self.first_day(self.column)


def by_week(column: str) -> TimePartitioning:
    return TimePartitioning("week", column, week_start)


@dataclass(frozen=True)
class Table:
    """A warehouse table definition.

    Attributes:
        name: The table name. Helper tables are named ``<owner>/_<name>`` and reset with the owner.
        key: The primary key. It is audited, not enforced.
        sorted_by: The column that files are range-partitioned and sorted by, which enables data
            skipping for queries that filter on it.
        partitioned_by: The time partitioning. Each partition can be read or overwritten separately.
        spread_evenly: Whether to write equal-sized files regardless of the input partitioning.
        settle: A merge-on-read transform applied to the stored rows. It lets a stream append each
            batch instead of rewriting the affected rows.
        live_copy: A helper table that is read instead of this one while it has newer streamed data.
    """

    name: str
    schema: StructType
    key: str | None = None
    sorted_by: str | None = None
    partitioned_by: TimePartitioning | None = None
    spread_evenly: bool = False
    settle: Callable[[DataFrame], DataFrame] | None = None
    live_copy: "Table | None" = None

    @property
    def owner(self) -> str:
        return self.name.partition("/")[0]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def subset(self, *columns: str) -> StructType:
        return StructType([self.schema[name] for name in columns])

    def with_columns(self, **columns: DataType) -> "Table":
        return replace(
            self, schema=StructType(self.schema.fields + schema(**columns).fields)
        )


@dataclass(frozen=True)
class ForeignKey:
    """A column of ``child`` that references the primary key of ``parent``."""

    child: Table
    column: str
    parent: Table


# The two staging tables and the five star schema tables, with columns in declared order.

STAGING_EVENTS = Table(
    "staging_events",
    schema(
        artist=STRING,
        auth=STRING,
        firstname=STRING,
        gender=STRING,
        iteminsession=SMALLINT,
        lastname=STRING,
        length=DOUBLE,
        level=STRING,
        location=STRING,
        method=STRING,
        page=STRING,
        registration=STRING,
        sessionid=BIGINT,
        song=STRING,
        status=SMALLINT,
        ts=TIMESTAMP,
        useragent=STRING,
        userid=BIGINT,
    ),
)

STAGING_SONGS = Table(
    "staging_songs",
    schema(
        artist_id=STRING,
        artist_latitude=DOUBLE,
        artist_location=STRING,
        artist_longitude=DOUBLE,
        artist_name=STRING,
        duration=DOUBLE,
        num_songs=SMALLINT,
        song_id=STRING,
        title=STRING,
        year=SMALLINT,
    ),
    spread_evenly=True,
)

# Users with their latest play timestamp, which is used to merge in subsequent plays.
DATED_USERS = Table(
    "users/_dated",
    schema(
        user_id=STRING,
        first_name=STRING,
        last_name=STRING,
        gender=STRING,
        level=STRING,
        last_play_ts=TIMESTAMP,
    ),
    settle=lambda df: keep_max_per_key(df, "user_id", ["last_play_ts"]),
)

USERS = Table(
    "users",
    schema(
        user_id=STRING, first_name=STRING, last_name=STRING, gender=STRING, level=STRING
    ),
    key="user_id",
    sorted_by="user_id",
    live_copy=DATED_USERS,
)

SONGS = Table(
    "songs",
    schema(
        song_id=STRING, title=STRING, artist_id=STRING, year=SMALLINT, duration=DOUBLE
    ),
    key="song_id",
    sorted_by="song_id",
)

ARTISTS = Table(
    "artists",
    schema(
        artist_id=STRING,
        name=STRING,
        location=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
    ),
    key="artist_id",
    sorted_by="artist_id",
)

TIMES = Table(
    "times",
    schema(
        start_time=TIMESTAMP,
        hour=SMALLINT,
        day=SMALLINT,
        week=SMALLINT,
        month=SMALLINT,
        year=SMALLINT,
        weekday=SMALLINT,
    ),
    key="start_time",
    sorted_by="start_time",
)

SONGPLAYS = Table(
    "songplays",
    schema(
        songplay_id=BIGINT,
        songplay_timestamp=TIMESTAMP,
        user_id=STRING,
        user_level=STRING,
        song_id=STRING,
        artist_id=STRING,
        session_id=BIGINT,
        location=STRING,
        user_agent=STRING,
    ),
    key="songplay_id",
    partitioned_by=TimePartitioning("play_date", "songplay_timestamp", to_date),
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
DIMENSIONS = (USERS, SONGS, ARTISTS, TIMES)
STAR_TABLES = (*DIMENSIONS, SONGPLAYS)
CORE_TABLES = STAGING_TABLES + STAR_TABLES

FACT_COLUMNS = tuple(name for name in SONGPLAYS.columns if name != SONGPLAYS.key)
REQUIRED_FACT_COLUMNS = ("songplay_timestamp", "user_id", "song_id", "artist_id")

FOREIGN_KEYS = (
    ForeignKey(SONGPLAYS, "user_id", USERS),
    ForeignKey(SONGPLAYS, "song_id", SONGS),
    ForeignKey(SONGPLAYS, "artist_id", ARTISTS),
    ForeignKey(SONGPLAYS, "songplay_timestamp", TIMES),
    ForeignKey(SONGS, "artist_id", ARTISTS),
)

# Extra state for incremental catalog merges: the first delivery date of each merged song record,
# and the top-ranked artist credits that new deliveries are compared against.

DATED_SONGS = Table("songs/_dated", SONGS.with_columns(first_delivery=DATE).schema)
TOP_ARTIST_CREDITS = Table(
    "artists/_leaders", ARTISTS.with_columns(year=SMALLINT, duration=DOUBLE).schema
)

HELPER_TABLES = (DATED_USERS, DATED_SONGS, TOP_ARTIST_CREDITS)

# Error tables for records rejected by the loads and the fact insert.

LOAD_ERRORS = Table(
    "load_errors",
    schema(
        source=STRING,
        file_path=STRING,
        line_no=BIGINT,
        reason=STRING,
        column_name=STRING,
        body=STRING,
    ),
)

REJECTED_SONGPLAYS = Table("refused_songplays", SONGPLAYS.subset(*FACT_COLUMNS))

ERROR_TABLES = (LOAD_ERRORS, REJECTED_SONGPLAYS)

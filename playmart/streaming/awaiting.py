"""Resolve plays against late-arriving song metadata."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, when
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.nulls import all_not_null
from playmart.operators.calendar import week_of
from playmart.operators.dimensions import join_dimensions
from playmart.operators.joins import union_all
from playmart.plans import star
from playmart.session import run_in_parallel
from playmart.streaming import runner
from playmart.warehouse.store import LOAD_COLUMN, Warehouse
from playmart.warehouse.tables import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP,
    Table,
    by_week,
    schema,
)

MAX_WAIT = timedelta(days=7)

SONG_COLUMNS = ["song_id", "title", "duration"]
_PLAY_FIELDS = {"userid": BIGINT, "sessionid": BIGINT, "ts": TIMESTAMP}

RESOLVED_PLAYS = Table(
    "resolved_plays",
    schema(**_PLAY_FIELDS, song_id=STRING, play_delivery=DATE, days_waited=INT),
)
PENDING_PLAYS = Table(
    "resolved_plays/_held",
    schema(**_PLAY_FIELDS, title=STRING, duration=DOUBLE, play_delivery=DATE),
    partitioned_by=by_week("play_delivery"),
)
SONG_ARRIVALS = Table(
    "resolved_plays/_arrivals",
    schema(song_id=STRING, title=STRING, duration=DOUBLE, arrived=DATE),
)


def resolve_plays(
    warehouse: Warehouse,
    events: DataFrame,
    song_records: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Match plays to song records arriving up to a week later and append to ``RESOLVED_PLAYS``.

    Song records must arrive in delivery order, but either stream may run ahead. Both sides are
    buffered in tables to avoid skew: a stream-stream join would put all plays of a popular song in
    one state partition.
    """
    plays = star.plays(events, "userid", "ts").selectExpr(
        *_PLAY_FIELDS, "song AS title", "length AS duration", "delivery_date"
    )
    valid_songs = song_records.filter(all_not_null(*SONG_COLUMNS))
    combined = union_all([plays, valid_songs.select(*SONG_COLUMNS, "delivery_date")])
    return runner.start(combined, warehouse, RESOLVED_PLAYS, resolve_batch, every)


def resolve_batch(warehouse: Warehouse, batch: DataFrame, load: str) -> None:
    """Store the batch's plays and first-seen songs, then append matches where either side is new.

    Pending plays expire once the latest song delivery is more than a week past them.
    """
    is_play = col("song_id").isNull()
    delivery_date = col("delivery_date")
    min_date, max_song_date = batch.agg(
        F.min(delivery_date), F.max(when(~is_play, delivery_date))
    ).first()
    if min_date is None:
        return
    plays = batch.filter(is_play).withColumnRenamed("delivery_date", "play_delivery")
    grouped_songs = batch.filter(~is_play).groupBy(SONG_COLUMNS)
    new_songs = grouped_songs.agg(F.min("delivery_date").alias("arrived")).join(
        warehouse.read(SONG_ARRIVALS), SONG_COLUMNS, "left_anti"
    )
    run_in_parallel(
        warehouse.spark,
        lambda: runner.append_state(warehouse, PENDING_PLAYS, plays, load),
        lambda: runner.append_state(warehouse, SONG_ARRIVALS, new_songs, load),
    )

    warehouse.append(
        RESOLVED_PLAYS, _match_pending_plays(warehouse, load, min_date), load
    )
    if max_song_date:
        warehouse.expire(PENDING_PLAYS, before=week_of(max_song_date - MAX_WAIT))


def _match_pending_plays(warehouse: Warehouse, load: str, min_date: date) -> DataFrame:
    cutoff = min_date - MAX_WAIT
    pending_plays = (
        warehouse.read_with_folders(
            PENDING_PLAYS, lambda folder: folder.period >= week_of(cutoff)
        )
        .filter(col("play_delivery") >= cutoff)
        .withColumnRenamed(LOAD_COLUMN, "play_load")
    )
    recent_songs = warehouse.read_with_folders(SONG_ARRIVALS).filter(
        col("arrived") >= min_date
    )
    return (
        join_dimensions(pending_plays, recent_songs)
        .withColumn("days_waited", datediff("arrived", "play_delivery"))
        .filter(col("days_waited").between(1, MAX_WAIT.days))
        .filter((col("play_load") == load) | (col(LOAD_COLUMN) == load))
    )

"""Incrementally maintain exact play and listener counts per hour and subscription level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, datediff, to_date
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.times import hour_start
from playmart.operators.calendar import distinct_dates, is_on_dates, week_of
from playmart.plans import star
from playmart.session import run_in_parallel
from playmart.streaming import runner
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import (
    BIGINT,
    DATE,
    STAGING_EVENTS,
    STRING,
    TIMESTAMP,
    Table,
    by_week,
    schema,
)

MAX_DAYS_LATE = 3

HOURLY_PLAYS = Table(
    "hourly_plays",
    schema(hour_start=TIMESTAMP, level=STRING, plays=BIGINT, listeners=BIGINT),
    spread_evenly=True,
)
HOURLY_USERS = Table(
    "hourly_plays/_users",
    schema(hour_start=TIMESTAMP, level=STRING, userid=BIGINT, plays=BIGINT),
    partitioned_by=by_week("hour_start"),
)
LATE_PLAYS = Table(
    "hourly_plays/_late",
    STAGING_EVENTS.subset(
        "userid", "sessionid", "iteminsession", "ts", "level", "artist", "song"
    ),
).with_columns(delivery_date=DATE)


def keep_counts(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update ``HOURLY_PLAYS`` and route plays beyond the allowed lateness to ``LATE_PLAYS``.

    Lateness is based on each row's delivery date, so batch boundaries do not affect the result.
    """
    plays = star.plays(events, "ts").select(LATE_PLAYS.columns)
    return runner.start(plays, warehouse, HOURLY_PLAYS, count_batch, every)


def count_batch(warehouse: Warehouse, plays: DataFrame, load: str) -> None:
    """Append hourly play counts per user, then recompute the hourly totals for affected dates."""
    is_too_late = datediff("delivery_date", to_date("ts")) > MAX_DAYS_LATE
    plays_per_user = (
        plays.filter(~is_too_late)
        .groupBy(hour_start("ts").alias("hour_start"), "level", "userid")
        .agg(count("*").alias("plays"))
    )
    run_in_parallel(
        warehouse.spark,
        lambda: runner.append_state(warehouse, HOURLY_USERS, plays_per_user, load),
        lambda: warehouse.put(LATE_PLAYS, plays.filter(is_too_late), load),
    )

    dates = distinct_dates(
        warehouse.read_load(HOURLY_USERS, load), to_date("hour_start")
    )
    is_affected = is_on_dates("hour_start", dates)
    recomputed = (
        warehouse.read_periods(HOURLY_USERS, set(map(week_of, dates)))
        .filter(is_affected)
        .groupBy("hour_start", "level")
        .agg(F.sum("plays").alias("plays"), count_distinct("userid").alias("listeners"))
    )
    unaffected = warehouse.read(HOURLY_PLAYS).filter(~is_affected)
    warehouse.restate(HOURLY_PLAYS, unaffected.unionByName(recomputed), load)

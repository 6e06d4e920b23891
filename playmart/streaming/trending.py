"""Rank songs by day-over-day gain in plays, using 24-hour windows that slide every six hours.

Plays are pre-aggregated into six-hour slots, and each window sums four slots.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lag,
    sequence,
    struct,
    to_date,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.numeric import sum_where
from playmart.functions.times import HOUR, epoch_micros, from_epoch_micros, hour_start
from playmart.operators.calendar import (
    expand_dates,
    distinct_dates,
    is_on_dates,
    week_of,
)
from playmart.operators.dimensions import broadcast_if_small
from playmart.operators.joins import union_all
from playmart.operators.ranking import top_k
from playmart.plans import star
from playmart.session import scratch_table
from playmart.streaming import runner
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import (
    BIGINT,
    INT,
    STRING,
    TIMESTAMP,
    Table,
    by_week,
    schema,
)

SONG_KEY = ["artist", "song"]
SLOT_HOURS = 6
SLOT_DURATION = SLOT_HOURS * HOUR
SLOTS_PER_DAY = 24 // SLOT_HOURS
TOP_N = 10
SLOTS_PER_TASK = 100_000

TRENDING_SONGS = Table(
    "trending_songs",
    schema(
        window_start=TIMESTAMP,
        position=INT,
        artist=STRING,
        song=STRING,
        plays=BIGINT,
        gain=BIGINT,
    ),
    partitioned_by=by_week("window_start"),
)
SLOT_PLAYS = Table(
    "trending_songs/_slots",
    schema(slot_start=TIMESTAMP, artist=STRING, song=STRING, plays=BIGINT),
    partitioned_by=by_week("slot_start"),
)


def keep_lists(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``TRENDING_SONGS``, updating past rankings when late plays arrive."""
    plays = star.plays(events, "ts", "artist", "song").select("ts", "artist", "song")
    return runner.start(plays, warehouse, TRENDING_SONGS, rank_batch, every)


def rank_batch(warehouse: Warehouse, plays: DataFrame, load: str) -> None:
    """Append the micro-batch's play counts per slot and rerank the affected windows.

    A play raises the gain of windows starting up to a day before it and lowers the gain of those
    starting up to a day after it. Only songs in the batch are recomputed and ranked against the
    existing top N. A day's windows are fully recomputed only if a top-N cutoff has dropped.
    """
    grouped_plays = plays.groupBy(
        hour_start("ts", SLOT_HOURS).alias("slot_start"), *SONG_KEY
    )
    runner.append_state(
        warehouse, SLOT_PLAYS, grouped_plays.agg(count("*").alias("plays")), load
    )

    batch_counts = warehouse.read_load(SLOT_PLAYS, load)
    days = expand_dates(distinct_dates(batch_counts, to_date("slot_start")), 1)
    weeks = set(map(week_of, days))
    is_affected = is_on_dates("window_start", days)
    existing = warehouse.read_periods(TRENDING_SONGS, weeks)
    old_rankings = existing.filter(is_affected)
    songs = broadcast_if_small(batch_counts.select(SONG_KEY).distinct())
    new_gains = _compute_gains(_read_required_slots(warehouse, days), songs).filter(
        is_affected
    )
    rankings = scratch_table(
        _ranked(union_all([new_gains, old_rankings.join(songs, SONG_KEY, "left_anti")]))
    )

    if recompute_days := _find_days_with_lower_cutoff(old_rankings, rankings):
        needs_recompute = is_on_dates("window_start", recompute_days)
        recomputed = _ranked(
            _compute_gains(_read_required_slots(warehouse, recompute_days)).filter(
                needs_recompute
            )
        )
        rankings = rankings.filter(~needs_recompute).unionByName(recomputed)
    warehouse.restate(
        TRENDING_SONGS, existing.filter(~is_affected).unionByName(rankings), load, weeks
    )


def _read_required_slots(warehouse: Warehouse, days: Sequence[date]) -> DataFrame:
    """Read the slots needed to compute gains for windows starting on ``days``."""
    required_days = expand_dates(days, 1)
    slots = warehouse.read_periods(SLOT_PLAYS, set(map(week_of, required_days)))
    return slots.filter(is_on_dates("slot_start", required_days))


def _ranked(gains: DataFrame) -> DataFrame:
    return top_k(gains, ["window_start"], [desc("gain"), *SONG_KEY], TOP_N)


def _find_days_with_lower_cutoff(before: DataFrame, after: DataFrame) -> list[date]:
    """Return the days where a full ranking's cutoff dropped, so an unranked song may qualify."""
    sort_key = struct((-col("gain")).alias("loss"), *SONG_KEY)
    old_cutoffs, new_cutoffs = (
        rankings.filter(col("position") == TOP_N).select(
            "window_start", sort_key.alias(name)
        )
        for rankings, name in ((before, "old"), (after, "new"))
    )
    lowered_cutoffs = old_cutoffs.join(new_cutoffs, "window_start", "left").filter(
        "new IS NULL OR new > old"
    )
    return distinct_dates(lowered_cutoffs, to_date("window_start"))


def _compute_gains(slot_plays: DataFrame, songs: DataFrame | None = None) -> DataFrame:
    """Return ``plays`` and ``gain`` for ``songs`` (default: all) in windows with a positive gain.

    Each song gets one row per window containing one of its plays, so at most four rows per day.
    The current and previous day's totals are rolling sums over those rows. The sorts need many
    times the shuffled bytes, so the partition count is based on slot count, not shuffle size.
    """
    num_partitions = max(1, math.ceil(slot_plays.count() / SLOTS_PER_TASK))
    selected_slots = slot_plays if songs is None else slot_plays.join(songs, SONG_KEY)
    slot = col("slot")
    played_slot = col("played_slot")
    by_song = Window.partitionBy(SONG_KEY)

    def sum_daily_plays(start_offset: int) -> Column:
        day_window = by_song.orderBy(slot).rangeBetween(
            start_offset, start_offset + SLOTS_PER_DAY - 1
        )
        return zeroifnull(sum_where(slot == played_slot, "slot_plays").over(day_window))

    last_covered_slot = greatest(
        lag(played_slot).over(by_song.orderBy(played_slot)), played_slot - SLOTS_PER_DAY
    )
    return (
        selected_slots.repartition(num_partitions, *SONG_KEY)
        .groupBy(
            *SONG_KEY,
            floor(epoch_micros("slot_start") / SLOT_DURATION).alias("played_slot"),
        )
        .agg(F.sum("plays").alias("slot_plays"))
        .withColumn("first_slot", last_covered_slot + 1)
        .withColumn("slot", explode(sequence("first_slot", played_slot)))
        .withColumns(
            {
                "plays": sum_daily_plays(0),
                "plays_before": sum_daily_plays(-SLOTS_PER_DAY),
            }
        )
        .withColumn("gain", col("plays") - col("plays_before"))
        .filter("gain > 0")
        .select(
            from_epoch_micros(slot * SLOT_DURATION).alias("window_start"),
            *SONG_KEY,
            "plays",
            "gain",
        )
    )

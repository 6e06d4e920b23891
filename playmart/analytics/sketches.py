"""Approximate aggregations using mergeable, bounded-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    substring,
    to_json,
)

from playmart.analytics import measures, sessions
from playmart.functions.times import month_start, week_start
from playmart.plans.star import plays
from playmart.warehouse.tables import BIGINT, BINARY, DATE, STRING, Table, schema

LISTENER_SKETCHES = Table(
    "artist_day_listeners",
    schema(artist_id=STRING, play_date=DATE, plays=BIGINT, listener_sketch=BINARY),
)

# 2**14 HyperLogLog registers: about 8 KB at most, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The rank error is at most 1/10,000 of a week's session count.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_daily_listener_sketches(songplays: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of listeners per artist and day.

    Sketches for late-arriving plays can simply be appended.
    """
    return songplays.groupBy("artist_id", measures.play_date()).agg(
        measures.plays(),
        hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("listener_sketch"),
    )


def estimate_listeners_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Return each artist's plays and estimated listeners per month and all time (``all``)."""
    merged_sketch = hll_union_agg("listener_sketch")
    month = substring(col("play_date").cast("string"), 1, 7).alias("month")
    return (
        daily_sketches.groupBy("artist_id", month)
        .agg(measures.sum_plays(), merged_sketch.alias("listener_sketch"))
        .withColumn("period", explode(array("month", lit("all"))))
        .groupBy("artist_id", "period")
        .agg(
            measures.sum_plays(), hll_sketch_estimate(merged_sketch).alias("listeners")
        )
    )


def session_length_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the weekly p50, p90 and p99 session length in seconds."""
    estimates = percentile_approx(
        "seconds", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        sessions.spans(events)
        .groupBy(week_start("started").alias("week_start"))
        .agg(
            count("*").alias("sessions"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def heavy_songs(events: DataFrame, share: float = 0.002) -> DataFrame:
    """Find all heavy hitters: songs with at least ``share`` of a month's plays.

    False positives are possible, but never below half of ``share``.

    Each task shuffles one frequent-items sketch per month instead of the long tail of songs. The
    sketch is sized for an error below ``0.25 * share``, and the threshold is ``0.75 * share``.
    """
    threshold = 0.75 * share
    song_key = to_json(struct("artist", "song"))
    top_songs = call_function(
        "approx_top_k", song_key, lit(math.ceil(2 / share)), lit(math.ceil(14 / share))
    )
    return (
        plays(events, "ts", "artist", "song")
        .groupBy(month_start("ts").alias("month_start"))
        .agg(top_songs.alias("leaders"), count("*").alias("month_plays"))
        .select("month_start", inline("leaders"), "month_plays")
        .filter(col("count") >= threshold * col("month_plays"))
        .withColumn("item", from_json("item", "artist string, song string"))
        .select(
            "month_start",
            "item.*",
            col("count").alias("estimated_plays"),
            "month_plays",
        )
    )

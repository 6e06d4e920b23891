"""Forecast daily plays per artist for the next week."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    lit,
    posexplode,
    to_date,
    when,
)

from playmart.analytics import measures
from playmart.session import materialize

DAYS_PER_WEEK = 7
HALF_LIFE_DAYS = 14


def forecast_next_week(songplays: DataFrame, as_of: str) -> DataFrame:
    """Return forecast and actual plays for the seven days from ``as_of``, per previously played artist.

    Most artists have too few plays to estimate their own weekly seasonality. The forecast is the
    service-wide baseline volume for the weekday multiplied by the artist's share of all plays.
    Both are exponentially weighted averages with a two-week half-life.
    """
    start_date = lit(as_of).cast("date")
    day = col("day")
    daily_plays = materialize(
        songplays.groupBy(
            "artist_id",
            datediff(to_date("songplay_timestamp"), start_date).alias("day"),
        ).agg(measures.plays())
    )
    totals = dict(
        daily_plays.filter(day < 0).groupBy("day").agg(measures.sum_plays()).collect()
    )
    latest_day = max(totals, default=-1)
    weighted_total = sum(
        plays * _decay_weight(latest_day - past_day)
        for past_day, plays in totals.items()
    )

    weighted_plays = when(day < 0, col("plays") * _decay_weight(latest_day - day))
    actuals = [
        F.sum(when(day == offset, col("plays")).otherwise(0))
        for offset in range(DAYS_PER_WEEK)
    ]
    artists = (
        daily_plays.groupBy("artist_id")
        .agg(F.sum(weighted_plays).alias("faded"), array(actuals).alias("actuals"))
        .dropna(subset="faded")
    )
    volume = lit(
        [
            _estimate_baseline_volume(totals, latest_day, offset)
            for offset in range(DAYS_PER_WEEK)
        ]
    )[day]
    return artists.select(
        "*", posexplode("actuals").alias("day", "actual_plays")
    ).select(
        "artist_id",
        date_add(start_date, day).alias("play_date"),
        (volume * col("faded") / max(weighted_total, 1)).alias("forecast_plays"),
        "actual_plays",
    )


def _decay_weight(age_days):
    return 0.5 ** (age_days / HALF_LIFE_DAYS)


def _estimate_baseline_volume(
    totals: dict[int, int], latest_day: int, offset: int
) -> float:
    """Return the exponentially weighted mean of total plays on the same weekday as ``offset``.

    Falls back to all days if that weekday has no recent history.
    """
    weights = {
        day: _decay_weight(latest_day - day)
        for day in totals
        if _decay_weight(latest_day - day) > 1e-6
    }
    weekday_weights = {
        day: weight for day, weight in weights.items() if day % DAYS_PER_WEEK == offset
    } or weights
    return sum(totals[day] * weight for day, weight in weekday_weights.items()) / (
        sum(weekday_weights.values()) or 1.0
    )

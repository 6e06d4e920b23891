"""Audience demographics and listening habits, computed from the songplays fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    get,
    grouping,
    hour,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from playmart.analytics import measures
from playmart.functions import times
from playmart.operators.dimensions import broadcast_if_small
from playmart.operators.joins import null_safe_join, union_all
from playmart.plans.star import Star


def plays_by_weekday_hour(star: Star) -> DataFrame:
    """Count plays, paid plays and listeners for all 168 hours of the week (Sunday is weekday 0)."""
    plays_df = star.songplays.select(
        times.weekday("songplay_timestamp").cast("smallint").alias("weekday"),
        hour("songplay_timestamp").cast("smallint").alias("hour"),
        "user_id",
        "user_level",
    )
    # Grid rows have a null user_id, so they preserve empty hours without affecting the counts.
    grid_df = plays_df.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "smallint(id div 24) AS weekday", "smallint(id % 24) AS hour"
    )
    return (
        union_all([plays_df, grid_df])
        .groupBy("weekday", "hour")
        .agg(
            count("user_id").alias("plays"),
            count_if(col("user_level") == "paid").alias("paid_plays"),
            measures.listeners(),
        )
    )


def audience_cube(star: Star) -> DataFrame:
    """Count plays, listeners and songs by month, level and gender, including all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for level, 1 for gender.
    Plays are pre-aggregated per user and per song at the finest grain, so the cube expands those
    rows instead of the raw plays.
    """
    cube_cols = ["month_start", "user_level", "gender"]
    genders_df = star.users.groupBy("user_id").agg(F.min("gender").alias("gender"))
    member_counts_df = (
        null_safe_join(
            star.songplays, broadcast_if_small(genders_df), ["user_id"], "left"
        )
        .withColumn("month_start", measures.month_start())
        .unpivot(cube_cols, ["user_id", "song_id"], "kind", "member")
        .groupBy(*cube_cols, (col("kind") == "user_id").alias("is_user"), "member")
        .agg(measures.plays())
    )
    grouping_sets = [
        [name for bit, name in zip((4, 2, 1), cube_cols) if not mask & bit]
        for mask in range(8)
    ]
    grouping_id = sum(grouping(name) * bit for bit, name in zip((4, 2, 1), cube_cols))
    return (
        member_counts_df.groupingSets(
            [[*cols, "is_user", "member"] for cols in grouping_sets],
            *cube_cols,
            "is_user",
            "member"
        )
        .agg(grouping_id.alias("rolled_up"), measures.sum_plays())
        .groupBy("rolled_up", *cube_cols)
        .agg(
            F.sum(when(col("is_user"), col("plays"))).alias("plays"),
            count_if("is_user").alias("listeners"),
            count_if(~col("is_user")).alias("songs"),
        )
    )


def listening_profiles(star: Star) -> DataFrame:
    """Return each user's activity counts, top song and artist, and longest daily streak.

    Each user's plays are counted by song, artist and day in a single pass. Only active dates are
    collected into an array, so its size is bounded by the date range.
    """
    dimensions = ["song_id", "artist_id", "play_date"]
    counts_df = (
        star.songplays.withColumn("play_date", measures.play_date())
        .groupingSets([["user_id", dim] for dim in dimensions], "user_id", *dimensions)
        .agg(
            measures.plays(),
            F.min("songplay_timestamp").alias("first_play"),
            F.max("songplay_timestamp").alias("last_play"),
        )
    )

    def get_most_played(dim: str):
        return F.min(when(col(dim).isNotNull(), struct(-col("plays"), dim)))[dim]

    # Gaps and islands: date minus sorted index is constant across consecutive days.
    streak_ids = transform(sort_array("days"), lambda day, i: unix_date(day) - i)
    longest_streak = aggregate(
        sequence(lit(0), size("streak_ids") - 1),
        lit(0),
        lambda max_len, i: max_len
        + (get("streak_ids", i) == get("streak_ids", i - max_len)).cast("int"),
    )
    return (
        counts_df.groupBy("user_id")
        .agg(
            F.sum(when(col("play_date").isNotNull(), col("plays"))).alias("plays"),
            count("song_id").alias("songs"),
            count("artist_id").alias("artists"),
            count("play_date").alias("active_days"),
            F.min("first_play").alias("first_play"),
            F.max("last_play").alias("last_play"),
            get_most_played("song_id").alias("top_song_id"),
            get_most_played("artist_id").alias("top_artist_id"),
            collect_list("play_date").alias("days"),
        )
        .withColumn("streak_ids", streak_ids)
        .withColumn("longest_streak", longest_streak)
        .drop("days", "streak_ids")
    )


def discovery_and_repeat(star: Star, return_days: int = 14) -> DataFrame:
    """Count new listeners per artist and week, and those who return 1 to ``return_days`` days later."""
    keys = ["user_id", "artist_id"]
    play_dates_df = star.songplays.select(*keys, measures.play_date()).distinct()
    in_return_window = datediff("play_date", "discovered").between(1, return_days)
    return (
        play_dates_df.withColumn(
            "discovered", F.min("play_date").over(Window.partitionBy(keys))
        )
        .groupBy(*keys, "discovered")
        .agg(bool_or(in_return_window).alias("came_back"))
        .groupBy("artist_id", times.week_start("discovered").alias("week_start"))
        .agg(count("*").alias("new_listeners"), count_if("came_back").alias("returned"))
        .withColumn("return_rate", col("returned") / col("new_listeners"))
    )

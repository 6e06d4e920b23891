"""Rankings and play shares for songs and artists.

Dimensions are deduplicated on the join key before joining, so duplicate keys never inflate
play counts. Ties are broken by lowest id.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    floor,
    lag,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from playmart.analytics import measures
from playmart.functions.times import within
from playmart.operators.dimensions import broadcast_if_small
from playmart.operators.joins import null_safe_join
from playmart.operators.numbering import number_rows, repeat_rows
from playmart.operators.ordered import with_running_totals
from playmart.operators.ranking import top_k
from playmart.plans.star import Star
from playmart.session import materialize

SONGS_PER_BLOCK = 100_000


def get_played_song_titles(star: Star, start: str, end: str) -> DataFrame:
    """Return the song title of each play in ``[start, end)``, keeping duplicates."""
    plays_df = star.songplays.filter(within("songplay_timestamp", start, end))
    titles_df = star.songs.selectExpr("song_id", "title AS song_title")
    counts_df = (
        plays_df.groupBy("song_id").agg(measures.plays()).join(titles_df, "song_id")
    )
    return repeat_rows(counts_df, col("plays"), "play_no").select("song_title")


def daily_top_songs(star: Star, size: int = 10) -> DataFrame:
    """Return the ``size`` most played songs for each day."""
    daily_df = star.songplays.groupBy(measures.play_date(), "song_id").agg(
        measures.plays(), measures.listeners()
    )
    chart_df = top_k(daily_df, ["play_date"], [desc("plays"), "song_id"], size)
    titles_df = star.songs.groupBy("song_id").agg(F.min("title").alias("title"))
    return chart_df.join(titles_df, "song_id", "left").select(
        "play_date", "position", "song_id", "title", "plays", "listeners"
    )


def weekly_artist_chart(star: Star, size: int = 40) -> DataFrame:
    """Return each week's top artists, with the previous week's position and weeks on the chart."""
    weekly_df = star.songplays.groupBy(measures.week_start(), "artist_id").agg(
        measures.plays()
    )
    chart_df = top_k(weekly_df, ["week_start"], [desc("plays"), "artist_id"], size)
    names_df = star.artists.groupBy("artist_id").agg(F.min("name").alias("name"))
    artist_window = Window.partitionBy("artist_id").orderBy("week_start")
    charted_last_week = (
        datediff("week_start", lag("week_start").over(artist_window)) == 7
    )
    return chart_df.join(names_df, "artist_id", "left").select(
        "week_start",
        "position",
        "artist_id",
        "name",
        "plays",
        when(charted_last_week, lag("position").over(artist_window)).alias(
            "previous_position"
        ),
        row_number().over(artist_window).alias("weeks_on_chart"),
    )


def top_artists_by_location(star: Star, size: int = 5) -> DataFrame:
    """Return each location's top artists, with ``lift`` as the ratio of local to overall share."""
    plays_df = star.songplays.filter(col("location") != "")
    counts_df = materialize(
        plays_df.groupBy("location", "artist_id").agg(measures.plays())
    )
    by_location_df = counts_df.groupBy("location").agg(
        F.sum("plays").alias("location_plays")
    )
    by_artist_df = counts_df.groupBy("artist_id").agg(
        F.sum("plays").alias("artist_plays")
    )
    share = col("plays") / col("location_plays")
    overall_share = col("artist_plays") / counts_df.agg(F.sum("plays")).scalar()

    chart_df = top_k(counts_df, ["location"], [desc("plays"), "artist_id"], size)
    return null_safe_join(
        chart_df.join(by_location_df, "location"), by_artist_df, ["artist_id"]
    ).select(
        "location",
        "position",
        "artist_id",
        "plays",
        share.alias("share"),
        (share / overall_share).alias("lift"),
    )


def release_decade_share(star: Star) -> DataFrame:
    """Compute each release decade's share of monthly plays. Unknown decades are null."""
    year = F.max("year").cast("int")
    decades_df = star.songs.groupBy("song_id").agg(
        when(year > 0, year - year % 10).alias("decade")
    )
    month_plays = F.sum("plays").over(Window.partitionBy("month_start"))
    return (
        star.songplays.groupBy(measures.month_start(), "song_id")
        .agg(measures.plays())
        .join(decades_df, "song_id", "left")
        .groupBy("month_start", "decade")
        .agg(measures.sum_plays(), count("*").alias("songs"))
        .withColumn("share", col("plays") / month_plays)
    )


def catalog_long_tail(star: Star) -> DataFrame:
    """Rank all songs by plays, including unplayed songs, and compute the cumulative play share."""
    catalog_df = star.songs.dropna(subset="song_id").select(
        "song_id", lit(0).alias("plays")
    )
    plays_df = star.songplays.select("song_id", lit(1).alias("plays"))
    counts_df = (
        plays_df.unionByName(catalog_df).groupBy("song_id").agg(measures.sum_plays())
    )
    ranked_df = number_rows(
        counts_df.orderBy(desc("plays"), "song_id"), "position", start=1
    ).rows
    block = floor(col("position") / SONGS_PER_BLOCK)
    total_plays = ranked_df.agg(F.sum("plays")).scalar()
    return with_running_totals(
        ranked_df, [], block, ["position"], so_far=col("plays")
    ).select(
        "song_id",
        "plays",
        "position",
        try_divide("so_far", total_plays).alias("cumulative_share"),
    )


def artist_origin_grid(star: Star) -> DataFrame:
    """Count artists, plays and listeners per one-degree grid cell of artist location.

    Artists with missing or invalid coordinates are grouped in a null cell.
    """
    cell_cols = ["lat_cell", "lon_cell"]
    has_valid_coords = col("latitude").between(-90, 90) & col("longitude").between(
        -180, 180
    )
    coords = F.min(when(has_valid_coords, struct("latitude", "longitude")))
    artist_cells_df = star.artists.groupBy("artist_id").agg(
        floor(coords.latitude).cast("int").alias("lat_cell"),
        floor(coords.longitude).cast("int").alias("lon_cell"),
    )
    plays_df = (
        null_safe_join(
            star.songplays, broadcast_if_small(artist_cells_df), ["artist_id"]
        )
        .groupBy(cell_cols)
        .agg(measures.plays(), measures.listeners())
    )
    artists_df = artist_cells_df.groupBy(cell_cols).agg(count("*").alias("artists"))
    return null_safe_join(artists_df, plays_df, cell_cols, "left").fillna(
        0, ["plays", "listeners"]
    )


def artist_paid_share(star: Star) -> DataFrame:
    """Compute each artist's monthly share of paid listening under two payout models.

    ``play_share`` weights every play equally (pro rata), and ``listener_share`` weights every
    subscriber equally (user-centric).
    """
    paid_df = (
        star.songplays.filter(col("user_level") == "paid")
        .groupBy(measures.month_start(), "user_id", "artist_id")
        .agg(measures.plays())
    )
    weighted_subscribers = F.sum(col("plays") / col("user_plays")).alias("subscribers")
    by_user_df = paid_df.groupBy("month_start", "user_id").agg(
        F.sum("plays").alias("user_plays")
    )
    by_month_df = by_user_df.groupBy("month_start").agg(
        F.sum("user_plays").alias("month_plays"), count("*").alias("month_subscribers")
    )
    by_artist_df = (
        null_safe_join(paid_df, by_user_df, ["month_start", "user_id"])
        .groupBy("month_start", "artist_id")
        .agg(measures.sum_plays(), weighted_subscribers)
    )
    return null_safe_join(by_artist_df, by_month_df, ["month_start"]).select(
        "month_start",
        "artist_id",
        "plays",
        (col("plays") / col("month_plays")).alias("play_share"),
        (col("subscribers") / col("month_subscribers")).alias("listener_share"),
    )

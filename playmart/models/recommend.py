"""Song recommendations based on cohorts of users who share a favourite artist.

Each user belongs to a few artist cohorts and one global cohort. Each cohort ranks songs by their
probability in its members' listening history. A song's score for a user is the maximum, over the
user's cohorts, of that probability multiplied by the user's cohort affinity. Scanning the top of
each ranking gives the exact top-k unplayed songs without scoring the whole catalog for every user.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, least, lit

from playmart.operators.joins import null_safe_join, with_group_aggregates
from playmart.operators.numbering import number_rows, repeat_rows
from playmart.operators.ranking import top_k
from playmart.session import materialize
from playmart.warehouse.tables import DOUBLE, INT, STRING, Table, schema

RECOMMENDATIONS = Table(
    "recommendations",
    schema(user_id=STRING, position=INT, song_id=STRING, score=DOUBLE),
    sorted_by="user_id",
)

COHORTS_PER_USER = 3
GLOBAL_COHORT_AFFINITY = 0.1

# Pseudo-count that smooths song probabilities toward the global rates to stabilize small cohorts.
PRIOR_SONGS = 100


def recommend(songplays: DataFrame, size: int = 10) -> DataFrame:
    """Return, for each user, the top ``size`` songs in ``songplays`` that they have not played."""
    user_songs = materialize(
        songplays.groupBy("user_id", "song_id").agg(
            F.min("artist_id").alias("artist_id")
        )
    )
    total_pairs = max(user_songs.count(), 1)
    memberships = materialize(_assign_cohorts(user_songs, total_pairs))
    cohort_plays = null_safe_join(
        user_songs, memberships.select("user_id", "club"), ["user_id"]
    )
    rankings = _rank_cohort_songs(cohort_plays, user_songs, total_pairs)

    # At most songs_heard candidates are excluded, so the top songs_heard + size per cohort suffice.
    rank_ranges = rankings.groupBy("club").agg(
        F.min("place").alias("top"), count("*").alias("length")
    )
    scan_depth = least(col("songs_heard") + size, "length")
    candidates = repeat_rows(
        null_safe_join(memberships, rank_ranges, ["club"]), scan_depth, "step"
    ).select("user_id", "attachment", (col("top") + col("step") - 1).alias("place"))
    scored = (
        candidates.join(rankings, "place")
        .groupBy("user_id", "song_id")
        .agg(F.max(col("attachment") * col("chance")).alias("score"))
        .join(user_songs, ["user_id", "song_id"], "left_anti")
    )
    top_songs = top_k(scored, ["user_id"], [desc("score"), "song_id"], size)
    return top_songs.select(RECOMMENDATIONS.columns)


def _assign_cohorts(user_songs: DataFrame, total_pairs: int) -> DataFrame:
    """Assign each user to their top artists' cohorts and the global cohort (null ``club``).

    Artists are ranked by how far the user's song count exceeds that expected from global shares.
    """
    users = user_songs.groupBy("user_id").agg(count("*").alias("songs_heard"))
    artists = user_songs.groupBy("artist_id").agg(
        (count("*") / total_pairs).alias("usual_share")
    )
    user_artists = user_songs.groupBy("user_id", "artist_id").agg(
        count("*").alias("songs")
    )
    user_artists = null_safe_join(
        null_safe_join(user_artists, users, ["user_id"]), artists, ["artist_id"]
    )
    excess_songs = col("songs") - col("songs_heard") * col("usual_share")
    top_artists = top_k(
        user_artists, ["user_id"], [excess_songs.desc(), "artist_id"], COHORTS_PER_USER
    )
    artist_cohorts = top_artists.selectExpr(
        "user_id",
        "songs_heard",
        "artist_id AS club",
        "songs / sum(songs) OVER (PARTITION BY user_id) AS attachment",
    )
    global_cohort = users.withColumn("attachment", lit(GLOBAL_COHORT_AFFINITY))
    return artist_cohorts.unionByName(global_cohort, allowMissingColumns=True)


def _rank_cohort_songs(
    cohort_plays: DataFrame, user_songs: DataFrame, total_pairs: int
) -> DataFrame:
    """Rank each cohort's songs by descending ``chance``; ``place`` is a global row number."""
    global_shares = user_songs.groupBy("song_id").agg(
        (count("*") / total_pairs).alias("usual_share")
    )
    listener_counts = cohort_plays.groupBy("club", "song_id").agg(
        count("*").alias("fans")
    )
    probability = (col("fans") + PRIOR_SONGS * col("usual_share")) / (
        col("volume") + PRIOR_SONGS
    )
    song_stats = null_safe_join(
        with_group_aggregates(listener_counts, ["club"], volume=F.sum("fans")),
        global_shares,
        ["song_id"],
    )
    sorted_songs = song_stats.select(
        "club", "song_id", probability.alias("chance")
    ).orderBy("club", desc("chance"), "song_id")
    return number_rows(sorted_songs, "place").rows

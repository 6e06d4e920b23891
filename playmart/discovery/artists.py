"""Artist grouping and similarity based on shared names, sessions or listeners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lower,
    struct,
    trim,
)

from playmart.analytics.sessions import FACT_SESSION
from playmart.functions.nulls import all_not_null
from playmart.operators import baskets
from playmart.operators.communities import detect_bipartite_communities
from playmart.operators.graphs import find_connected_components
from playmart.operators.joins import null_safe_join, with_group_aggregates


def identity_clusters(song_records: DataFrame) -> DataFrame:
    """Cluster artist ids that share a name, directly or transitively.

    The fact table joins artists by name, so it cannot distinguish these ids. Each id is linked
    only to the minimum id for each of its names, keeping the edge count linear for common names.
    """
    records_with_artist = song_records.filter(all_not_null("artist_id"))
    names = (
        records_with_artist.select(
            "artist_id", lower(trim("artist_name")).alias("name")
        )
        .filter(col("name") != "")
        .distinct()
    )
    edges = with_group_aggregates(names, ["name"], namesake=F.min("artist_id"))
    components = find_connected_components(edges.select("artist_id", "namesake")).toDF(
        "artist_id", "cluster_id"
    )
    cluster_sizes = components.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    clustered = (
        records_with_artist.select("artist_id")
        .distinct()
        .join(components, "artist_id", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "artist_id"))
    )
    return null_safe_join(clustered, cluster_sizes, ["cluster_id"], "left").fillna(
        1, "cluster_size"
    )


def get_session_artists(songplays: DataFrame) -> DataFrame:
    session_plays = songplays.filter(all_not_null("session_id"))
    return session_plays.select(
        *FACT_SESSION, col("artist_id").alias("item")
    ).distinct()


def related(songplays: DataFrame, size: int = 10, min_sessions: int = 2) -> DataFrame:
    """Return each artist's top ``size`` related artists, ranked by session overlap."""
    session_artists = get_session_artists(songplays)
    neighbors = baskets.find_nearest_neighbors(
        session_artists, FACT_SESSION, size, min_sessions
    )
    return neighbors.selectExpr(
        "item AS artist_id",
        "position",
        "partner AS related_artist_id",
        "shared AS shared_sessions",
        "similarity",
    )


def frequent_sets(
    songplays: DataFrame, min_sessions: int = 3, one_in: int = 1000
) -> DataFrame:
    """Find artist pairs and triples that co-occur in at least ``1 / one_in`` of all sessions."""
    itemsets = baskets.find_frequent_itemsets(
        get_session_artists(songplays), FACT_SESSION, min_sessions, one_in
    )
    return itemsets.toDF(
        "artist_1", "artist_2", "artist_3", "sessions", "support", "lift"
    )


def scenes(songplays: DataFrame) -> DataFrame:
    """Group played artists into communities by shared listeners, as a proxy for genres.

    Listener-artist edges are weighted by the number of distinct songs played, so repeat plays add
    no weight. A community's id is that of its artist with the highest weighted degree. ``loyalty``
    is the fraction of an artist's edge weight that comes from listeners in the same community.
    """
    edges = songplays.groupBy("user_id", "artist_id").agg(count_distinct("song_id"))
    communities = with_group_aggregates(
        detect_bipartite_communities(edges),
        ["community"],
        community_id=F.min(struct(-col("degree"), "item"))["item"],
        community_size=count("*"),
    )
    return communities.selectExpr(
        "item AS artist_id",
        "community_id",
        "community_size",
        "inside / degree AS loyalty",
    )

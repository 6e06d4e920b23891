"""Discovery jobs that run on an archive folder."""

from pyspark.sql import DataFrame, SparkSession

from playmart.discovery import artists, listeners
from playmart.plans.star import derive_star_from_archive
from playmart.sources.archive import Archive


def artist_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster artist ids linked by shared names, which the fact table cannot distinguish."""
    return artists.identity_clusters(Archive(spark, folder).song_records)


def related_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Return each artist's top ten related artists, ranked by session overlap."""
    return artists.related(derive_star_from_archive(spark, folder).songplays)


def frequent_artist_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find artist pairs and triples that often co-occur in a session, to seed playlists."""
    return artists.frequent_sets(derive_star_from_archive(spark, folder).songplays)


def artist_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of artists who share listeners."""
    return artists.scenes(derive_star_from_archive(spark, folder).songplays)


def similar_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of accounts that play similar sets of songs."""
    return listeners.lookalikes(Archive(spark, folder).log_events)

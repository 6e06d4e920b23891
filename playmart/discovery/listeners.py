"""Account similarity based on listening history."""

from fractions import Fraction

from pyspark.sql import DataFrame

from playmart.operators.set_similarity import find_similar_sets
from playmart.plans.star import plays


def lookalikes(
    events: DataFrame, threshold: Fraction = Fraction(1, 2), min_songs: int = 10
) -> DataFrame:
    """Find all account pairs with similar song sets, such as duplicate accounts or play farms."""
    song_key = ["artist", "song"]
    user_songs = (
        plays(events, "userid", *song_key).select("userid", *song_key).distinct()
    )
    pairs = find_similar_sets(user_songs, "userid", song_key, threshold, min_songs)
    return pairs.withColumnRenamed("shared", "shared_songs")

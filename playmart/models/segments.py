"""Listener segmentation by time-of-day activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit

from playmart.plans.star import plays
from playmart.session import materialize

BLOCK_HOURS = 4
SHARE_START_HOURS = {f"share_{hour:02d}": hour for hour in range(0, 24, BLOCK_HOURS)}


def compute_time_of_day_shares(events: DataFrame) -> DataFrame:
    """Compute the fraction of each user's plays in each four-hour block of the day."""

    def block_share(start_hour: int):
        in_block = F.hour("ts").between(start_hour, start_hour + BLOCK_HOURS - 1)
        return avg(in_block.cast("double"))

    by_user = plays(events, "userid", "ts").groupBy("userid")
    return by_user.agg(
        *(block_share(hour).alias(name) for name, hour in SHARE_START_HOURS.items())
    )


def by_daytime(events: DataFrame, segments: int = 4, seed: int = 0) -> DataFrame:
    """Return each user's time-of-day shares and zero-based k-means ``segment``."""
    shares = materialize(compute_time_of_day_shares(events))
    if shares.isEmpty():
        return shares.withColumn("segment", lit(0))
    user_features = shares.withColumn(
        "features", array_to_vector(array(*SHARE_START_HOURS))
    )
    kmeans = KMeans(
        k=segments, predictionCol="segment", initSteps=5, maxIter=50, tol=1e-3
    )
    return (
        kmeans.setSeed(seed)
        .fit(user_features)
        .transform(user_features)
        .drop("features")
    )

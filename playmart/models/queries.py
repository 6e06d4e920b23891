"""Run the models on an archive folder. Training excludes plays at or after ``as_of``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart.functions.times import timestamp_literal
from playmart.models import forecast, recommend, segments, skips, subscribers
from playmart.plans.star import derive_star_from_archive
from playmart.sources.archive import Archive
from playmart.warehouse.store import write_and_read_back

AS_OF = "2019-01-01"


def recommend_songs(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Recommend ten unplayed songs per user and write them to the warehouse."""
    history = derive_star_from_archive(spark, folder).songplays.filter(
        col("songplay_timestamp") < timestamp_literal(as_of)
    )
    return write_and_read_back(recommend.RECOMMENDATIONS, recommend.recommend(history))


def churn_prediction(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Predict which of last month's listeners will have no plays next month."""
    return subscribers.churn(Archive(spark, folder).log_events, as_of)


def upgrade_propensity(
    spark: SparkSession, folder: str, as_of: str = AS_OF
) -> DataFrame:
    """Predict which free users will upgrade next month."""
    return subscribers.upgrades(Archive(spark, folder).log_events, as_of)


def skip_prediction(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Predict the skip probability of each listen at the time it starts."""
    return skips.predict(Archive(spark, folder).log_events, as_of)


def listener_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster listeners into four segments by time-of-day activity, using all plays."""
    return segments.by_daytime(Archive(spark, folder).log_events)


def artist_play_forecast(
    spark: SparkSession, folder: str, as_of: str = "2019-01-21"
) -> DataFrame:
    """Forecast daily plays per artist for the next week."""
    return forecast.forecast_next_week(
        derive_star_from_archive(spark, folder).songplays, as_of
    )

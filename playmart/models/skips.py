"""Predict at the start of a song whether the listener will skip it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from playmart.analytics import sessions
from playmart.functions.numeric import base_log_odds, logistic
from playmart.functions.times import timestamp_literal
from playmart.operators.joins import null_safe_join
from playmart.session import materialize

# Grouping columns for each effect on the skip log-odds, mapped to its ridge penalty.
EFFECTS = {("userid",): 3.0, ("artist", "song"): 3.0}


def predict(events: DataFrame, as_of: str) -> DataFrame:
    """Predict the skip ``probability`` of each listen at or after ``as_of`` that has a next listen.

    The model is logistic, with one effect per user and one per song. Each set of effects is fitted
    with one penalized Newton step on the residuals of the previous effects. That step is a plain
    aggregation, so the parameters are DataFrames and can scale to any size. Unseen users and songs
    get a zero effect. To avoid label leakage, a listen is used for training only if the next
    listen, which determines its label, is also before ``as_of``.
    """
    labelled = materialize(sessions.judged_listens(events))
    training = labelled.filter(col("next_ts") < timestamp_literal(as_of))
    row_count, skip_count = training.agg(count("*"), count_if("skipped")).first()
    intercept = base_log_odds(skip_count, row_count)
    training = training.withColumn("log_odds", intercept)
    scoring = labelled.filter(col("ts") >= timestamp_literal(as_of)).withColumn(
        "log_odds", intercept
    )

    probability = logistic(col("log_odds"))
    gradient = F.sum(col("skipped").cast("double") - probability)
    fisher_information = F.sum(probability * (1 - probability))
    for group_keys, penalty in EFFECTS.items():
        effects = training.groupBy(*group_keys).agg(
            (gradient / (fisher_information + penalty)).alias("effect")
        )
        training, scoring = (
            null_safe_join(listens, effects, group_keys, "left")
            .withColumn("log_odds", col("log_odds") + coalesce("effect", lit(0.0)))
            .drop("effect")
            for listens in (training, scoring)
        )
    return scoring.select(*sessions.LISTEN, probability.alias("probability"), "skipped")

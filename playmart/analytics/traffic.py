"""Service traffic metrics: concurrent plays and usage by client."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
)

from playmart.functions.text import parse_user_agent
from playmart.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_micros,
)
from playmart.operators.joins import alias_columns
from playmart.plans.star import is_play, plays

MAX_PLAY_SECONDS = 86_400


def peak_concurrency(events: DataFrame) -> DataFrame:
    """Return the peak concurrency and its timestamp for each hour in which a play starts.

    Uses a sweep line: each play emits +1 at its start and -1 at its end. It also emits +1 at every
    later hour boundary it reaches, so each hour's running sum can be computed independently.
    """
    valid_plays_df = plays(events, "ts").filter(
        (col("length") > 0) & (col("length") <= MAX_PLAY_SECONDS)
    )
    start, end = col("start"), col("end")
    intervals_df = valid_plays_df.select(
        epoch_micros("ts").alias("start"), "length"
    ).withColumn("end", start + ceil("length") * MICROS_PER_SECOND)

    def truncate_to_hour(micros):
        return micros - pmod(micros, HOUR)

    hour_starts = sequence(truncate_to_hour(start), truncate_to_hour(end), lit(HOUR))
    points_df = intervals_df.select(
        "start", "end", posexplode(array_prepend(hour_starts, end))
    )
    deltas_df = points_df.groupBy(greatest("col", "start").alias("clock")).agg(
        F.sum(when(col("pos") == 0, -1).otherwise(1)).alias("change"),
        count_if(col("pos") == 1).alias("started"),
    )
    concurrent_plays = F.sum("change").over(Window.partitionBy("hour").orderBy("clock"))
    peak = F.max(struct("running", (-col("clock")).alias("earliness")))
    return (
        deltas_df.withColumn("hour", truncate_to_hour(col("clock")))
        .withColumn("running", concurrent_plays)
        .filter("started > 0")
        .groupBy("hour")
        .agg(F.sum("started").alias("plays_started"), peak.alias("peak"))
        .select(
            from_epoch_micros(col("hour")).alias("hour_start"),
            "plays_started",
            col("peak.running").alias("peak_plays"),
            from_epoch_micros(-col("peak.earliness")).alias("peak_at"),
        )
    )


def client_usage(events: DataFrame) -> DataFrame:
    """Return requests, plays, accounts and error rate per client, version and device.

    Requests are pre-aggregated by user agent and account, so the regexes run on far fewer rows.
    """
    agent_counts_df = events.groupBy("useragent", "userid").agg(
        count("*").alias("events"),
        count_if(is_play()).alias("plays"),
        count_if(col("status") >= 400).alias("errors"),
    )
    return agent_counts_df.groupBy(
        alias_columns(**parse_user_agent(col("useragent")))
    ).agg(
        F.sum("events").alias("events"),
        F.sum("plays").alias("plays"),
        count_distinct("userid").alias("accounts"),
        (F.sum("errors") / F.sum("events")).alias("error_rate"),
    )

"""Retention and conversion metrics, computed from the event log to include unmatched songs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    to_date,
    when,
)

from playmart.functions.nulls import all_not_null
from playmart.functions.times import HOUR, micros_between, week_start
from playmart.operators.joins import null_safe_join, union_all
from playmart.operators.ordered import exact_median
from playmart.plans.star import plays
from playmart.session import materialize

ACTIVE_WINDOW_DAYS = (1, 7, 28)


def rolling_listeners(events: DataFrame) -> DataFrame:
    """Count exact distinct listeners in the 1-, 7- and 28-day windows ending on each play date.

    Each active day covers the dates until that user's next active day. No user is double-counted,
    so the rows can be pre-aggregated before they are exploded into the dates they cover.
    """
    max_days = max(ACTIVE_WINDOW_DAYS)
    days_df = (
        plays(events, "userid", "ts")
        .select("userid", to_date("ts").alias("day"))
        .distinct()
    )
    next_day = lead("day").over(Window.partitionBy("userid").orderBy("day"))
    return (
        days_df.withColumn("covers", least(datediff(next_day, "day"), lit(max_days)))
        .groupBy("day", "covers")
        .agg(count("*").alias("users"))
        .withColumn("age", explode(sequence(lit(0), col("covers") - 1)))
        .groupBy(date_add("day", "age").alias("play_date"))
        .agg(
            *(
                F.sum(when(col("age") < n_days, col("users"))).alias(
                    f"listeners_{n_days}d"
                )
                for n_days in ACTIVE_WINDOW_DAYS
            )
        )
        .filter("listeners_1d > 0")
        .withColumn("stickiness", col("listeners_1d") / col(f"listeners_{max_days}d"))
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly retention, with users assigned to cohorts by the week of their first play."""
    plays_df = plays(events, "userid", "ts")
    user_weeks_df = plays_df.select("userid", week_start("ts").alias("week")).distinct()
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    return (
        user_weeks_df.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("userid"))
        )
        .groupBy("cohort_week", weeks_since)
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Count free users who view and then confirm an upgrade, by week of their first free play."""

    def advance_funnel(users_df: DataFrame, page: str) -> DataFrame:
        visits_df = events.filter((col("page") == page) & all_not_null("userid"))
        return (
            null_safe_join(visits_df.select("userid", "ts"), users_df, ["userid"])
            .filter(col("ts") >= col("reached"))
            .groupBy("userid", "week_start", "entered")
            .agg(F.min("ts").alias("reached"))
        )

    free_df = (
        plays(events, "userid", "ts")
        .filter(col("level") == "free")
        .groupBy("userid")
        .agg(F.min("ts").alias("entered"))
        .withColumns({"reached": col("entered"), "week_start": week_start("entered")})
    )
    free_df = materialize(free_df)
    viewed_df = materialize(advance_funnel(free_df, "Upgrade"))
    upgraded_df = materialize(advance_funnel(viewed_df, "ConfirmUpgrade"))

    steps = {
        "free_users": free_df,
        "viewed_users": viewed_df,
        "upgraded_users": upgraded_df,
    }
    counts_df = (
        union_all(
            users_df.withColumn("step", lit(step)) for step, users_df in steps.items()
        )
        .groupBy("week_start")
        .agg(*(count_if(col("step") == step).alias(step) for step in steps))
    )
    time_to_upgrade_df = upgraded_df.withColumn(
        "hours", micros_between("entered", "reached") / HOUR
    )
    medians_df = exact_median(time_to_upgrade_df, ["week_start"], "hours")
    return counts_df.join(
        medians_df.withColumnRenamed("median", "median_hours"), "week_start", "left"
    )

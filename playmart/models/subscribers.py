"""Monthly churn and upgrade propensity models.

Both models use per-user features aggregated by calendar month. They train on features from the
second-last month before ``as_of`` with labels from the last month, then score the last month.
Data from ``as_of`` onward is never used for training or features; it only supplies the actual
outcome returned with each probability.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    last_day,
    lit,
    log1p,
    months_between,
    to_date,
)

from playmart.functions.nulls import all_not_null
from playmart.functions.numeric import base_log_odds, dot, logistic
from playmart.functions.times import month_start
from playmart.plans.star import is_play
from playmart.session import materialize

RIDGE_PENALTY = 0.02


def build_monthly_user_features(events: DataFrame, as_of: str) -> DataFrame:
    """Aggregate activity by user and ``month``, and add the following month's outcomes.

    ``month`` is an offset from the month of ``as_of``. Only months -2 and -1 are returned.
    """
    as_of_month = month_start(lit(as_of))
    start, end = (
        add_months(as_of_month, offset).cast("timestamp_ntz") for offset in (-2, 1)
    )
    month_end = last_day(to_date("ts"))
    activity = (
        events.filter(all_not_null("userid") & (col("ts") >= start) & (col("ts") < end))
        .withColumn("days_left", datediff(month_end, to_date("ts")))
        .groupBy(
            "userid",
            months_between(month_start("ts"), as_of_month).cast("int").alias("month"),
        )
        .agg(
            count("*").alias("requests"),
            count_if(is_play()).alias("plays"),
            count_distinct("days_left").alias("active_days"),
            F.min("days_left").alias("silent_days"),
            (F.max("days_left") - F.min("days_left") + 1).alias("span_days"),
            count_if(col("level") == "free").alias("free_requests"),
            count_if(col("level") == "paid").alias("paid_requests"),
            count_if(col("page") == "Upgrade").alias("offer_views"),
            count_if(col("page") == "ConfirmUpgrade").alias("upgrades"),
        )
    )
    next_month_window = Window.partitionBy("userid").orderBy("month").rangeBetween(1, 1)
    outcomes = {
        f"next_{name}": coalesce(F.sum(name).over(next_month_window), lit(0))
        for name in ("plays", "upgrades")
    }
    return activity.withColumns(outcomes).filter("month < 0")


def churn(events: DataFrame, as_of: str) -> DataFrame:
    """Predict the probability that each of last month's listeners has no plays the next month."""
    activity_rate = col("active_days") / (col("span_days") + 7)
    features = [
        log1p("plays"),
        log1p("active_days"),
        col("silent_days"),
        log1p(col("silent_days") * activity_rate),
        col("paid_requests") / col("requests"),
    ]
    listeners = build_monthly_user_features(events, as_of).filter("plays > 0")
    return _fit_predict(listeners, features, col("next_plays") == 0, "churned")


def upgrades(events: DataFrame, as_of: str) -> DataFrame:
    """Predict the probability that each of last month's free-only users upgrades the next month."""
    features = [
        log1p("offer_views"),
        col("offer_views") / (col("requests") + 10),
        log1p("plays"),
        log1p("active_days"),
        col("silent_days"),
    ]
    free_users = build_monthly_user_features(events, as_of).filter(
        "free_requests > 0 AND paid_requests = 0"
    )
    return _fit_predict(free_users, features, col("next_upgrades") > 0, "upgraded")


def _fit_predict(
    user_months: DataFrame, features: list[Column], label: Column, label_name: str
) -> DataFrame:
    """Fit a logistic regression on month -2 and score month -1 with a column expression."""
    examples = materialize(
        user_months.select(
            "userid",
            "month",
            array(features).alias("features"),
            label.alias(label_name),
        )
    )
    training = examples.filter("month = -2")
    row_count, positive_count = training.agg(count("*"), count_if(label_name)).first()
    if 0 < positive_count < row_count:
        labelled = training.select(
            array_to_vector(col("features")), col(label_name).cast("double")
        )
        regression = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4)
        model = regression.fit(labelled.toDF("features", "label"))
        weights = model.coefficients.toArray().tolist()
        log_odds = model.intercept + dot(col("features"), lit(weights))
    else:
        # Fitting needs both classes, so fall back to the base rate.
        log_odds = base_log_odds(positive_count, row_count)
    scoring = examples.filter("month = -1")
    return scoring.select("userid", logistic(log_odds).alias("probability"), label_name)

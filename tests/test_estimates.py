"""Tests that compare sketches with exact results and evaluate models on holdout data."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, xxhash64

from playmart.analytics import queries as analytics
from playmart.discovery import queries as discovery
from playmart.functions.times import timestamp_literal
from playmart.models import forecast, recommend, skips, subscribers
from playmart.models import queries as models
from playmart.plans.star import derive_star_from_archive
from playmart.sources.archive import Archive
from tests.support import assert_same_table, expected, make_df, holds

AS_OF = "2019-01-01"


def compute_exact_result(archive_dir: str, query_name: str) -> pd.DataFrame:
    return expected(archive_dir, query_name).to_pandas()


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_listener_estimates_are_within_tolerance_and_play_counts_are_exact(
    spark, large_archive
):
    fact = compute_exact_result(large_archive, "songplays")
    monthly = fact.assign(period=fact.songplay_timestamp.dt.strftime("%Y-%m"))
    grouped = pd.concat([monthly, fact.assign(period="all")]).groupby(
        ["artist_id", "period"]
    )
    result = table(analytics.approx_listeners_rollup(spark, large_archive))
    result = result.set_index(["artist_id", "period"]).sort_index()
    exact_counts = grouped.user_id.nunique()
    assert result.plays.equals(grouped.size())
    assert (
        (result.listeners - exact_counts).abs() <= np.maximum(0.05 * exact_counts, 2)
    ).all()


@pytest.mark.parametrize("archive", ["large_archive", "odd_archive"])
def test_session_quantiles_are_within_rank_error(spark, request, archive):
    archive_dir = request.getfixturevalue(archive)
    sessions = compute_exact_result(archive_dir, "session_summaries")
    by_week = sessions.groupby(
        sessions.started.dt.to_period("W").dt.start_time.dt.date
    ).seconds
    result = analytics.approx_session_quantiles(spark, archive_dir).collect()
    assert {row.week_start: row.sessions for row in result} == by_week.size().to_dict()
    for row in result:
        durations = sorted(by_week.get_group(row.week_start))
        n = row.sessions
        for q, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = math.floor((q - 0.005) * n)
            max_rank = math.ceil((q + 0.005) * n) + 1
            assert (
                durations[max(min_rank, 1) - 1]
                <= estimate
                <= durations[min(max_rank, n) - 1]
            )


@pytest.mark.parametrize("archive", ["large_archive", "odd_archive"])
def test_heavy_hitters_include_frequent_songs_and_exclude_rare_songs(
    spark, request, archive
):
    archive_dir = request.getfixturevalue(archive)
    plays = compute_exact_result(archive_dir, "logged_plays").dropna(
        subset=["ts", "artist", "song"]
    )
    plays["month"] = plays.ts.dt.to_period("M").dt.start_time.dt.date
    counts = plays.groupby(["month", "artist", "song"]).size()
    totals = plays.month.value_counts()
    result = {
        tuple(row[:3]): row
        for row in analytics.approx_heavy_songs(spark, archive_dir).collect()
    }
    assert {
        key for key, n in counts.items() if n >= 0.002 * totals[key[0]]
    } <= result.keys()
    for key, row in result.items():
        assert row.month_plays == totals[key[0]]
        assert (
            abs(row.estimated_plays - counts[key])
            <= 0.001 * row.month_plays
            <= counts[key]
        )


def test_artist_communities_have_high_modularity(spark, medium_archive):
    result = table(discovery.artist_communities(spark, medium_archive))
    fact = compute_exact_result(medium_archive, "songplays")
    assert sorted(result.artist_id) == sorted(fact.artist_id.unique())
    assert result.community_size.equals(
        result.groupby("community_id").artist_id.transform("size")
    )

    edges = fact.drop_duplicates(["user_id", "artist_id"]).merge(result)
    shares = pd.crosstab(edges.user_id, edges.community_id, normalize=True).to_numpy()
    modularity = (shares - np.outer(shares.sum(1), shares.sum(0))).max(1).sum()
    assert modularity > 0.35


def test_recommendations_exclude_played_songs_and_beat_popularity_baseline(
    spark, medium_archive
):
    fact = compute_exact_result(medium_archive, "songplays")
    is_train = fact.songplay_timestamp < AS_OF
    history = fact[is_train].groupby("user_id").song_id.agg(set)
    holdout = set(zip(fact[~is_train].user_id, fact[~is_train].song_id))
    listener_counts = fact[is_train].groupby("song_id").user_id.nunique()
    popular = listener_counts.sort_values(ascending=False, kind="stable").index

    result = table(models.recommend_songs(spark, medium_archive)).sort_values(
        "position"
    )
    assert set(result.user_id) == set(history.index)
    for user, recs in result.groupby("user_id"):
        assert (
            list(recs.position) == list(range(1, 11))
            and recs.score.is_monotonic_decreasing
        )
        assert len(set(recs.song_id) - history[user]) == 10
    baseline = {
        (user, song)
        for user, played in history.items()
        for song in popular.drop(played)[:10]
    }
    assert len(holdout & set(zip(result.user_id, result.song_id))) > 1.2 * len(
        holdout & baseline
    )


def test_recommendation_count_is_limited_by_unplayed_songs(spark):
    history = {"all": range(30), "most": range(28), "one": [29]}
    rows = [
        (user, f"S{n}", f"A{n % 5}") for user, played in history.items() for n in played
    ]
    fact_df = make_df(spark, "user_id string, song_id string, artist_id string", rows)
    assert holds(
        recommend.recommend(fact_df).groupBy("user_id").count(),
        ("most", 2),
        ("one", 10),
    )


def get_users_in_month(events: pd.DataFrame, month: str, condition: str) -> set:
    return set(
        events[events.ts.dt.to_period("M") == month].query(condition).userid.dropna()
    )


def test_churn_prediction_meets_auc_and_calibration_thresholds(spark, large_archive):
    events = compute_exact_result(large_archive, "staged_events")
    dec_users, jan_users = (
        get_users_in_month(events, m, "page == 'NextSong'")
        for m in ("2018-12", "2019-01")
    )
    result = table(models.churn_prediction(spark, large_archive))
    assert sorted(result.userid) == sorted(dec_users)
    assert set(result.userid[result.churned]) == dec_users - jan_users
    assert roc_auc(result.probability, result.churned) > 0.72
    assert abs(result.probability.mean() - result.churned.mean()) < 0.06


def test_upgrade_propensity_meets_auc_and_calibration_thresholds(spark, large_archive):
    events = compute_exact_result(large_archive, "staged_events")
    free_users = get_users_in_month(
        events, "2018-12", "level == 'free'"
    ) - get_users_in_month(events, "2018-12", "level == 'paid'")
    result = table(models.upgrade_propensity(spark, large_archive))
    assert sorted(result.userid) == sorted(free_users)
    upgraded_users = get_users_in_month(events, "2019-01", "page == 'ConfirmUpgrade'")
    assert set(result.userid[result.upgraded]) == free_users & upgraded_users
    assert roc_auc(result.probability, result.upgraded) > 0.68
    assert abs(result.probability.mean() - result.upgraded.mean()) < 0.06


def test_skip_prediction_scores_every_holdout_listen(spark, medium_archive):
    result_df = models.skip_prediction(spark, medium_archive)
    labeled_listens = expected(medium_archive, "judged_listens")
    is_holdout = (labeled_listens["ts"].to_pandas() >= AS_OF).to_numpy()
    assert_same_table(result_df.drop("probability"), labeled_listens.filter(is_holdout))
    predictions = table(result_df)
    assert predictions.probability.between(0, 1).all()
    assert roc_auc(predictions.probability, predictions.skipped) > 0.64


@pytest.mark.parametrize(
    "model", [subscribers.churn, subscribers.upgrades, skips.predict]
)
def test_future_data_does_not_leak_into_model(spark, medium_archive, model):
    events_df = Archive(spark, medium_archive).log_events
    sampled_df = events_df.where(
        (col("ts") < timestamp_literal(AS_OF)) | (xxhash64("ts") > 0)
    )
    full_result = table(model(events_df, AS_OF))
    sampled_result = table(model(sampled_df, AS_OF))
    merged = full_result.merge(sampled_result, on=list(full_result.columns[:-2]))
    assert len(merged) == len(sampled_result) > 0
    assert np.allclose(merged.probability_x, merged.probability_y)


def test_segments_are_compact_and_assign_users_to_nearest_centroid(
    spark, large_archive
):
    result = (
        table(models.listener_segments(spark, large_archive))
        .set_index("userid")
        .sort_index()
    )
    plays = compute_exact_result(large_archive, "known_user_plays").dropna(subset="ts")
    features = result.drop(columns="segment")
    assert np.allclose(
        features, pd.crosstab(plays.userid, plays.ts.dt.hour // 4, normalize="index")
    )

    centroids = result.groupby("segment").mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == result.segment).mean() > 0.98
    assert (
        distances.min(axis=1).sum()
        < 0.6 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_forecast_beats_seasonal_naive_baseline(spark, large_archive):
    fact = compute_exact_result(large_archive, "songplays")
    daily_plays = pd.crosstab(fact.artist_id, fact.songplay_timestamp.dt.normalize())
    daily_plays = daily_plays[daily_plays.loc[:, :"2019-01-20"].any(axis=1)]
    last_week = daily_plays.loc[:, "2019-01-14":"2019-01-20"].to_numpy().ravel()
    actual = daily_plays.loc[:, "2019-01-21":"2019-01-27"].to_numpy().ravel()

    result = table(models.artist_play_forecast(spark, large_archive))
    result = result.sort_values(["artist_id", "play_date"])
    assert (
        list(result.actual_plays) == list(actual) and (result.forecast_plays >= 0).all()
    )
    assert (result.forecast_plays - actual).abs().sum() < 0.9 * np.abs(
        last_week - actual
    ).sum()
    assert result.forecast_plays.sum() == pytest.approx(actual.sum(), rel=0.1)


def test_target_week_does_not_leak_into_forecast(spark, odd_archive):
    fact_df = derive_star_from_archive(spark, odd_archive).songplays
    train_df = fact_df.where(col("songplay_timestamp") < timestamp_literal(AS_OF))
    full_result, train_only_result = (
        table(forecast.forecast_next_week(df, AS_OF).orderBy("artist_id", "play_date"))
        for df in (fact_df, train_df)
    )
    assert np.allclose(full_result.forecast_plays, train_only_result.forecast_plays)
    assert full_result.actual_plays.any() and not train_only_result.actual_plays.any()

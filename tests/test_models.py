"""Tests for the models: accuracy on held-out data, no leakage of future data, and edge-case inputs."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.functions.times import time_literal
from playmart.jobs.dataset import Dataset
from playmart.models import churn, forecast, recommend, segments
from playmart.warehouse.specs import SONGPLAYS
from tests.support import assert_same_rows, timestamp_at, collect_sorted_rows, table

CUTOFF = datetime(2019, 1, 21)
parametrize_datasets = pytest.mark.parametrize(
    "dataset", ["sf0.1", "awkward", "empty"], indirect=True
)


def test_recommendations_cover_every_niche_in_large_catalog(spark):
    # Each of the 2,000 niches has two songs: one user has played both, another only the first.
    plays = spark.range(6000).selectExpr(
        "id DIV 3 * 2 + id % 3 DIV 2 AS user_id",
        "concat(id DIV 3, '-', id % 3 % 2) AS song_id",
    )
    recommendations = recommend.recommend(
        recommend.build_listening_history(plays), k=1
    ).filter("user_id % 2 = 1")
    assert collect_sorted_rows(recommendations, "user_id", "song_id") == [
        (2 * niche + 1, f"{niche}-1") for niche in range(2000)
    ]


def brute_force_recommendations(play_counts, k):
    """Yield each user's top-k ``(user, rank, song, score)`` from a user-song matrix, skipping zero scores."""
    played = (play_counts > 0).astype(np.int64)
    popularity = play_counts.sum(axis=0)
    weights = np.frexp(play_counts)[1] * np.ceil(
        1e9 / (played.sum(axis=0) + 10)
    ).astype(np.int64)
    for user, scores in enumerate(weights @ (played.T @ played) * (1 - played)):
        ranked_songs = sorted(
            np.flatnonzero(scores).tolist(),
            key=lambda song: (-scores[song], -popularity[song], song),
        )
        yield from (
            (user, rank, song, float(scores[song] / 1e9))
            for rank, song in enumerate(ranked_songs[:k], 1)
        )


@pytest.mark.parametrize("portions", [{}, {"n_related": 1, "basket_size": 3}])
def test_recommendations_match_brute_force_for_any_history_size(spark, portions):
    rng = np.random.default_rng(0)
    song_weights = 1 / np.arange(1, 401)
    play_counts = np.zeros((200, 400), np.int64)
    for user, n_songs in enumerate([320, 200, *rng.integers(1, 45, 198)]):
        play_counts[
            user, rng.choice(400, n_songs, False, song_weights / song_weights.sum())
        ] = rng.integers(1, 5, n_songs)
    rows = [
        (user, song)
        for (user, song), n in np.ndenumerate(play_counts)
        for _ in range(n)
    ]
    history = recommend.build_listening_history(
        spark.createDataFrame(rows, "user_id bigint, song_id bigint")
    )
    recommendations = recommend.recommend(history, **portions).filter("score > 0")
    assert_same_rows(
        recommendations.collect(), brute_force_recommendations(play_counts, 10)
    )


def test_song_contributes_to_scores_when_nearest_neighbors_are_already_played(spark):
    rows = (
        [(user, song) for user in range(70) for song in range(60)]
        + [(70, 0), (70, 60)]
        + [(71, 61)] * 5
    )
    history = recommend.build_listening_history(
        spark.createDataFrame(rows, "user_id bigint, song_id bigint")
    )
    recommendations = recommend.recommend(history, k=1).filter("user_id < 70")
    assert (
        collect_sorted_rows(recommendations, "song_id", "score")
        == [(60, pytest.approx(1 / 81))] * 70
    )


def test_shared_account_ties_do_not_materialize_all_user_song_pairs(spark, saved_rows):
    # One account has played all 600 songs and every other user just one, so all their unplayed songs tie.
    play_counts = np.vstack([np.ones(600, np.int64), np.eye(600, dtype=np.int64)])
    plays = spark.createDataFrame(
        np.argwhere(play_counts).tolist(), "user_id bigint, song_id bigint"
    )
    recommendations = recommend.recommend(recommend.build_listening_history(plays))
    assert_same_rows(
        recommendations.collect(), brute_force_recommendations(play_counts, 10)
    )
    assert sum(saved_rows) < play_counts.size / 10


def test_hit_rates_count_only_returning_users(spark):
    def make_plays(*pairs):
        return table(
            spark, "stored_plays", [{"user_id": u, "song_id": s} for u, s in pairs]
        )

    history = recommend.build_listening_history(
        make_plays((1, "a"), (2, "a"), (2, "b"), (3, "c"))
    )
    recommendations = recommend.recommend_popular(history, k=1)
    assert collect_sorted_rows(recommendations, "user_id", "song_id") == [
        (1, "b"),
        (2, "c"),
        (3, "a"),
    ]
    rates = recommend.compute_hit_rates(
        {"popular": recommendations}, history, make_plays((1, "b"), (2, "a"), (4, "a"))
    )
    assert rates == {"n_tested": 2, "popular": 0.5}


@pytest.mark.parametrize("hours", [[1], [1, 2], [1, 7], [1, 2, 7, 13]])
def test_segment_count_is_capped_by_distinct_listener_profiles(spark, hours):
    plays = table(
        spark,
        "stored_plays",
        [{"start_time": timestamp_at(hours=hour), "user_id": hour} for hour in hours],
    )
    labels = {row.segment for row in segments.segment_listeners(plays).collect()}
    assert len(labels) == len({hour // 6 for hour in hours})


def test_forecast_uses_full_history_and_reports_error_metrics(spark):
    timestamps = [timestamp_at(weeks=-60, hours=5, seconds=n) for n in range(4)] + [
        timestamp_at(hours=5),
        timestamp_at(hours=6),
    ]
    weekly_forecast = forecast.forecast_week(
        table(spark, "stored_plays", [{"start_time": ts} for ts in timestamps]),
        timestamp_at(),
    )
    assert collect_sorted_rows(weekly_forecast.hours.filter("forecast > 0")) == [
        (timestamp_at(hours=5), 1, 4.0)
    ]
    assert weekly_forecast.errors() == pytest.approx(
        {"model": 4 / 168, "baseline": 2 / 168}
    )


def test_future_data_does_not_leak_into_churn_or_forecast(spark, data_root):
    plays = Dataset(spark, str(data_root / "sf0.01")).stored(SONGPLAYS)
    plays_before_cutoff = plays.filter(F.col("start_time") < time_literal(CUTOFF))

    def collect_predictions(df):
        return (
            collect_sorted_rows(
                churn.predict_churn(df, CUTOFF.date()), "user_id", "probability"
            ),
            collect_sorted_rows(
                forecast.forecast_week(df, CUTOFF).hours, "hour_start", "forecast"
            ),
        )

    assert collect_predictions(plays) == collect_predictions(plays_before_cutoff)

"""Test holdout accuracy on realistic plays, and leakage and coverage on small synthetic datasets."""

from collections import Counter
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, when

from playlog.learning import clusters, linear
from playlog.learning.clusters import taste_clusters
from playlog.learning.exclusions import predict_excluded_plays
from playlog.learning.forecast import forecast_listening
from playlog.learning.likes import predict_saved_tracks
from playlog.learning.recommendations import recommend_artists
from playlog.operators.models import build_activity
from playlog.plans import predictions
from playlog.plans.common import read_activity
from playlog.plans.definitions import load_definition
from tests import awkward
from tests.support import at, data_folder, genre, play, collect_sorted_rows, run_sql

CUTOFF = at("2025-01-01")


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.1")


@pytest.fixture(scope="module")
def fact(folder):
    return run_sql(folder, load_definition("listening_activity")).to_pandas()


def area_under_curve(scored_pdf, label_column):
    positive_ranks = scored_pdf.score.rank()[scored_pdf[label_column]]
    num_positives = scored_pdf[label_column].sum()
    assert scored_pdf.score.between(0, 1).all()
    return (positive_ranks.mean() - (num_positives + 1) / 2) / (
        len(scored_pdf) - num_positives
    )


def assert_same_scores(left, right, *columns):
    left_rows, right_rows = (
        collect_sorted_rows(result, *columns) for result in (left, right)
    )
    assert [row[:-1] for row in left_rows] == [row[:-1] for row in right_rows]
    assert [row[-1] for row in left_rows] == pytest.approx(
        [row[-1] for row in right_rows], rel=1e-9
    )
    assert len({row[-1] for row in left_rows}) > 1


def test_exclusion_model_meets_auc_threshold(spark, folder):
    scored_pdf = predictions.predict_excluded_plays(spark, folder).toArrow().to_pandas()
    assert area_under_curve(scored_pdf, "is_excluded") >= 0.85


def test_holdout_labels_do_not_leak_into_exclusion_scores(frame):
    tables = awkward.tables()
    plays_df = frame("plays", *tables["plays"])
    exclusions = tables["excluded_plays"]
    training_exclusions = [
        row for row in exclusions if row.get("played_at_utc", CUTOFF) < CUTOFF
    ]
    results = [
        predict_excluded_plays(plays_df, frame("excluded_plays", *rows), CUTOFF)
        for rows in (exclusions, training_exclusions)
    ]
    assert_same_scores(*results, "listener_id", "played_at_utc", "score")


def test_saved_track_model_meets_auc_threshold(spark, folder, fact):
    scored_pdf = predictions.predict_saved_tracks(spark, folder).toArrow().to_pandas()
    play_times = (
        fact[fact.source == "native"].groupby(["listener_id", "track_id"]).played_at_utc
    )
    expected = play_times.size()[play_times.min() >= CUTOFF]
    assert (
        scored_pdf.set_index(["listener_id", "track_id"]).play_count.to_dict()
        == expected.to_dict()
    )
    assert area_under_curve(scored_pdf, "is_saved") >= 0.6


def test_holdout_labels_do_not_leak_into_saved_track_scores(frame):
    tables = awkward.tables()
    plays_df = frame("plays", *tables["plays"])
    likes_df = frame("saved_tracks", *tables["saved_tracks"])
    scored_df = predict_saved_tracks(plays_df, likes_df, CUTOFF)
    assert scored_df.where("is_saved").count()
    training_likes_df = likes_df.join(
        scored_df, ["listener_id", "track_id"], "left_anti"
    )
    rescored_df = predict_saved_tracks(plays_df, training_likes_df, CUTOFF)
    assert_same_scores(scored_df, rescored_df, "listener_id", "track_id", "score")


def test_forecast_beats_previous_week_baseline_without_leakage(spark, folder):
    week_start = date(2025, 4, 21)
    activity_df = read_activity(spark, folder)
    forecast = forecast_listening(activity_df, week_start).toArrow()
    forecast_pdf = forecast.to_pandas()
    errors = forecast_pdf[["forecast_plays", "previous_plays"]].sub(
        forecast_pdf.actual_plays, axis=0
    )
    mse = errors.pow(2).mean()
    assert mse.forecast_plays < mse.previous_plays
    history_only_forecast_df = forecast_listening(
        activity_df.where(activity_df.played_date < week_start), week_start
    )
    assert_same_scores(
        forecast, history_only_forecast_df, "listener_id", "forecast_plays"
    )


def collect_forecast(frame, days_ago_by_listener):
    local_noon = at("2025-04-21 17:00")
    plays = [
        play(local_noon - timedelta(days=n), listener)
        for listener, days in days_ago_by_listener.items()
        for n in days
    ]
    activity_df = build_activity(frame("plays", *plays), frame("excluded_plays"))
    return collect_sorted_rows(forecast_listening(activity_df, local_noon.date()))


def test_forecast_falls_back_to_mean_without_training_data(frame):
    assert collect_forecast(frame, {2: [7, 3, 2, 1, 0, -6, -7], 3: [0]}) == [
        (2, 4, 2, 0.5)
    ]


def test_forecast_trains_on_sparse_data_and_old_history(frame):
    recent_history = {1: [57], 2: [56, 8, 7, 1, 0, -6, -7], 3: [0]}
    ((*counts, forecast),) = collect_forecast(frame, recent_history)
    assert counts == [2, 2, 2] and 0 < forecast < 2
    ((*_, forecast_with_old_plays),) = collect_forecast(
        frame, recent_history | {4: range(700, 900, 2)}
    )
    assert forecast_with_old_plays != pytest.approx(forecast)


def test_exclusion_model_converges_with_few_positive_labels(spark):
    scores = collect_sorted_rows(
        predictions.predict_excluded_plays(spark, data_folder("sf0.001")), "score"
    )
    assert scores and all(0 <= score <= 1 for (score,) in scores)


def test_logistic_regression_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(linear, "MAX_ITERATIONS", 2)
    training_df = spark.range(100)
    with pytest.raises(ArithmeticError, match="did not converge"):
        linear.fit_logistic_regression(
            training_df, [training_df.id], training_df.id > 30
        )


def test_recommendations_beat_popularity_baseline(spark, folder, fact):
    plays_pdf = fact.dropna(subset="artist_id")
    is_training = plays_pdf.played_at_utc < at("2025-03-01")
    artists_by_listener = (
        plays_pdf[is_training].groupby("listener_id").artist_id.agg(set)
    )
    holdout_pairs = set(
        zip(plays_pdf.listener_id[~is_training], plays_pdf.artist_id[~is_training])
    )
    listener_counts = Counter(
        artist for artists in artists_by_listener for artist in artists
    )
    ranked_artists = sorted(
        listener_counts, key=lambda artist: (-listener_counts[artist], artist)
    )
    baseline_pairs = {
        (listener, artist)
        for listener, artists in artists_by_listener.items()
        for artist in [
            candidate for candidate in ranked_artists if candidate not in artists
        ][:10]
    }
    rows = collect_sorted_rows(predictions.recommend_artists(spark, folder))
    assert [row[:2] for row in rows] == list(
        product(artists_by_listener.index, range(1, 11))
    )
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3]))
    assert not any(
        artist in artists_by_listener[listener] for listener, _, artist, _ in rows
    )
    assert len({(row[0], row[2]) for row in rows} & holdout_pairs) > 1.2 * len(
        baseline_pairs & holdout_pairs
    )


def test_short_recommendation_lists_are_padded_with_popular_artists(frame):
    start = at("2024-01-01")
    artists_by_listener = {1: "ab", 2: "a", 3: "abcde", 4: "d", 5: "abcd"}
    plays = [
        play(
            start + timedelta(minutes=n if listener == 1 else 99 * n),
            listener,
            artist=artist,
        )
        for listener, artists in artists_by_listener.items()
        for n, artist in enumerate(artists)
    ]
    play_after_cutoff = play("2025-02-01", listener=6)
    rows = collect_sorted_rows(
        recommend_artists(frame("plays", *plays, play_after_cutoff), CUTOFF, limit=3)
    )
    recommendations = {
        listener: "".join(row[2] for row in rows if row[0] == listener)
        for listener in range(1, 7)
    }
    assert recommendations == {1: "dce", 2: "bdc", 3: "", 4: "abc", 5: "e", 6: ""}


def test_listeners_are_assigned_to_nearest_centroid(spark, folder, fact):
    counts = (
        fact[fact.artist_genre != ""].groupby(["listener_id", "artist_genre"]).size()
    )
    shares = counts / counts.groupby("listener_id").sum()
    profiles = shares.unstack(fill_value=0).sort_index(axis=1)
    clustered_pdf = predictions.taste_clusters(spark, folder).toPandas()
    assignments = clustered_pdf.set_index("listener_id").sort_index()
    centroids = profiles.groupby(assignments.cluster).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(8))
    assert assignments.top_genre.equals(profiles.idxmax(axis=1))
    assigned_distances = distances[range(len(assignments)), assignments.cluster]
    assert list(assignments.distance) == pytest.approx(assigned_distances, abs=1e-9)
    assert (distances.argmin(axis=1) == assignments.cluster).mean() >= 0.95


def test_clustering_handles_high_cardinality_genres_without_collisions(spark):
    listener = col("id") % 80
    play_index = floor(col("id") / 80)
    artist = when(play_index < 100, listener % 8).otherwise(col("id")).cast("string")
    plays_df = spark.range(80_000).select(
        listener.alias("listener_id"), artist.alias("artist_id")
    )
    genres_df = plays_df.select(
        "artist_id", col("artist_id").alias("artist_genre")
    ).distinct()
    assert genres_df.count() > 2**16
    rows = collect_sorted_rows(taste_clusters(plays_df, genres_df))
    assert len({row[1:3] for row in rows}) == len({row[2] for row in rows}) == 8
    assert [row[3] for row in rows] == pytest.approx([(0.9 * 900) ** 0.5 / 1000] * 80)


def test_empty_cluster_is_reseeded(frame, monkeypatch):
    monkeypatch.setattr(clusters, "_seeds", lambda *_: [2, -1, -2])
    plays = [
        play(f"2024-01-0{day}", listener, artist="a" if day > 1 else "b")
        for listener in (2, 3, 4)
        for day in range(1, listener + 1)
    ]
    genres_df = frame("genres", *[genre(artist, artist) for artist in "abc"])
    rows = collect_sorted_rows(
        taste_clusters(frame("plays", *plays), genres_df, clusters=3)
    )
    assert {row[2:] for row in rows} == {(0, 0), (1, 0), (2, 0)}


def test_each_profile_gets_own_cluster_when_clusters_outnumber_profiles(frame):
    plays = [
        play("2024-01-01", listener, artist=artist)
        for listener, artist in enumerate("aabc")
    ]
    genres_df = frame("genres", genre("a", "pop"), genre("b", "rock"), genre("c", ""))
    first_pop_row, second_pop_row, rock_row = collect_sorted_rows(
        taste_clusters(frame("plays", *plays), genres_df)
    )
    assert first_pop_row[1:] == second_pop_row[1:] and first_pop_row[2] != rock_row[2]
    assert (first_pop_row[3], rock_row[3]) == (0, 0)


def test_each_listener_gets_own_cluster_in_small_dense_dataset(spark):
    clustered_df = predictions.taste_clusters(spark, data_folder("sf0.001"))
    rows = collect_sorted_rows(clustered_df, "cluster", "distance")
    assert rows and rows == [(cluster, 0) for cluster in range(len(rows))]


def test_nearest_track_embedding_usually_has_same_artist(spark, folder, fact):
    tracks, counts, vectors = zip(
        *collect_sorted_rows(predictions.track_embeddings(spark, folder))
    )
    play_counts = fact.groupby("track_id").size()
    assert dict(zip(tracks, counts)) == play_counts[play_counts >= 5].to_dict()
    vectors = np.array(vectors)
    assert vectors.shape[1] == 32 and np.linalg.norm(vectors, axis=1) == pytest.approx(
        1
    )
    plays_by_track = fact.dropna(subset="artist_id").groupby("track_id")
    artists = plays_by_track.artist_id.max().reindex(tracks).to_numpy()
    nearest_indices = (vectors @ vectors.T - 2 * np.eye(len(tracks))).argmax(axis=1)
    assert (artists[nearest_indices] == artists).mean() >= 0.5

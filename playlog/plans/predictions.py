"""ML queries. Models with a cutoff are trained on data before it and evaluated on data after it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playlog.learning import (
    clusters,
    embeddings,
    exclusions,
    forecast,
    likes,
    recommendations,
)
from playlog.operators.digest import get_previous_week
from playlog.plans.common import AS_OF, read_activity
from playlog.sources.inputs import read_input


def recommend_artists(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2025, 3, 1)
) -> DataFrame:
    """Recommend ten previously unplayed artists to each listener."""
    return recommendations.recommend_artists(read_activity(spark, folder), cutoff)


def taste_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group listeners into eight clusters by genre distribution."""
    genres = read_input(spark, folder, "genres")
    return clusters.taste_clusters(read_activity(spark, folder), genres)


def predict_excluded_plays(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Predict the probability that each new play should be excluded, e.g. as overnight autoplay."""
    plays, excluded = (
        read_input(spark, folder, name) for name in ("plays", "excluded_plays")
    )
    return exclusions.predict_excluded_plays(plays, excluded, cutoff)


def predict_saved_tracks(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Predict the probability that a listener saves a newly played track."""
    saved_tracks = read_input(spark, folder, "saved_tracks")
    return likes.predict_saved_tracks(
        read_activity(spark, folder), saved_tracks, cutoff
    )


def forecast_listening(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast each listener's plays for the previous week, as a baseline for anomaly detection."""
    week_start, _ = get_previous_week(as_of)
    return forecast.forecast_listening(read_activity(spark, folder), week_start)


def track_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Learn an embedding for each track from play sequences."""
    return embeddings.track_embeddings(read_activity(spark, folder))

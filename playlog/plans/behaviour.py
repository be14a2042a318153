"""Queries for listening behaviour and the track and artist metrics derived from it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playlog.graphs import credits, flow, scenes
from playlog.graphs import similar_artists as overlap
from playlog.operators import engagement, sessions
from playlog.plans.common import AS_OF, read_activity
from playlog.sources.inputs import read_input


def listening_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listener's sessions with their size, variety and longest run of repeat plays."""
    return sessions.listening_sessions(read_activity(spark, folder))


def track_skip_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each track's skip rate and how much of it is actually played."""
    return sessions.track_skip_rates(read_activity(spark, folder))


def track_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five tracks that most often follow each track."""
    return sessions.track_transitions(read_activity(spark, folder))


def saved_track_engagement(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare plays before and after each track was saved, and flag dormant tracks."""
    saved_tracks = read_input(spark, folder, "saved_tracks")
    return engagement.saved_track_engagement(
        saved_tracks, read_activity(spark, folder), as_of
    )


def unsaved_favourites(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listener's most played tracks that they have not saved."""
    saved_tracks = read_input(spark, folder, "saved_tracks")
    return engagement.unsaved_favourites(read_activity(spark, folder), saved_tracks)


def similar_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most similar artists for each artist, by listener overlap."""
    return overlap.similar_artists(read_activity(spark, folder))


def artist_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score artists by incoming play transitions from other artists."""
    return flow.artist_flow_rank(read_activity(spark, folder))


def artist_scenes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster artists that are played consecutively into scenes."""
    return scenes.artist_scenes(
        read_activity(spark, folder), read_input(spark, folder, "genres")
    )


def propagate_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Fill in missing genres by propagating known genres along shared track credits."""
    polls, genres = (
        read_input(spark, folder, name) for name in ("play_responses", "genres")
    )
    return credits.propagate_genres(polls, genres)


def collaboration_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Find each artist's shortest path to the most connected artist via shared track credits."""
    return credits.collaboration_distance(read_input(spark, folder, "play_responses"))

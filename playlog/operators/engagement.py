"""Engagement metrics that relate saved tracks to listening activity."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, struct, when

from playlog.functions.times import time_literal
from playlog.operators.ranking import top_n
from playlog.schemas import SAVED_TRACK_KEY

DORMANT_AFTER = timedelta(days=90)
MIN_FAVOURITE_PLAYS = 2
MAX_SUGGESTIONS = 20


def saved_track_engagement(
    saved_tracks: DataFrame, activity: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each saved track's play counts before and since saving, and its activity status."""
    saves = saved_tracks.select(*SAVED_TRACK_KEY, "added_at_utc")
    played_at = col("played_at_utc")
    added_at = col("added_at_utc")
    status = (
        when(F.max(played_at).isNull(), "never_played")
        .when(F.max(played_at) < time_literal(as_of - DORMANT_AFTER), "dormant")
        .otherwise("active")
    )
    # Spark cannot split skew on the nullable side of an outer join, so union in unplayed tracks.
    return (
        activity.select(*SAVED_TRACK_KEY, played_at)
        .join(saves, SAVED_TRACK_KEY)
        .unionByName(saves, allowMissingColumns=True)
        .groupBy(*saves.columns)
        .agg(
            count(played_at).alias("play_count"),
            when(added_at.isNotNull(), count_if(played_at < added_at)).alias(
                "plays_before"
            ),
            when(added_at.isNotNull(), count_if(played_at >= added_at)).alias(
                "plays_since"
            ),
            F.max(played_at).alias("last_played_at"),
            status.alias("status"),
        )
        .drop("added_at_utc")
    )


def unsaved_favourites(
    activity: DataFrame, saved_tracks: DataFrame, limit: int = MAX_SUGGESTIONS
) -> DataFrame:
    """Return each listener's most played unsaved tracks, using the names from the latest play."""
    latest_play = F.max(struct("played_at_utc", "song_name", "artist_name"))
    candidates = (
        activity.filter(col("track_id").isNotNull())
        .groupBy(*SAVED_TRACK_KEY)
        .agg(count("*").alias("play_count"), latest_play.alias("latest"))
        .filter(col("play_count") >= MIN_FAVOURITE_PLAYS)
        .join(saved_tracks, SAVED_TRACK_KEY, "left_anti")
    )
    order_by = [desc("play_count"), desc("latest.played_at_utc")]
    return top_n(candidates, ["listener_id"], order_by, limit).select(
        "listener_id",
        "rank",
        "track_id",
        "latest.song_name",
        "latest.artist_name",
        "play_count",
        col("latest.played_at_utc").alias("last_played_at"),
    )

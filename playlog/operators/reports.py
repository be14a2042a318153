"""Per-listener reports for the dashboard."""

from calendar import monthrange
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, dayofweek, to_date, trunc, when

from playlog.functions.numbers import minutes
from playlog.functions.times import (
    LOCAL_ZONE,
    as_local,
    get_week_start,
    weekday_label,
    weekday_name,
)
from playlog.operators.joins import join_skewed
from playlog.operators.models import filter_by_local_dates

_ARTIST_KEY = ["listener_id", "artist_id"]


def recently_listened(fact: DataFrame) -> DataFrame:
    """Select the full listening history for the dashboard, where users sort and filter it."""
    return fact.select(
        "listener_id",
        "played_at",
        "song_name",
        "artist_name",
        "album_name",
        "artist_genre",
        "song_duration_mins",
        "song_link",
        "played_date",
        "last_updated_datetime",
    )


def hour_of_week(activity: DataFrame) -> DataFrame:
    """Sum minutes per listener, local weekday and hour, attributing plays to their start hour."""
    return (
        activity.groupBy("listener_id", dayofweek("played_date"), "played_at_hour")
        .agg(
            F.min("played_date").alias("day"),
            F.sum("song_duration_ms").alias("duration_ms"),
        )
        .select(
            "listener_id",
            weekday_name("day").alias("played_at_day_of_week"),
            weekday_label("day").alias("day_num"),
            "played_at_hour",
            minutes(col("duration_ms")).alias("song_duration_mins"),
        )
    )


def song_stats(fact: DataFrame) -> DataFrame:
    """Count all-time plays per listener and song, keyed by title, artist name and link.

    Album, genre and artist id are independent min/max aggregates and may come from different plays.
    """
    return fact.groupBy("listener_id", "song_name", "artist_name", "song_link").agg(
        F.min("album_name").alias("album_name"),
        F.min("artist_genre").alias("artist_genre"),
        F.max("artist_id").alias("artist_id"),
        count("*").alias("times_song_listened"),
        F.max("played_date").alias("song_last_listened_date"),
    )


def artist_stats(activity: DataFrame) -> DataFrame:
    """Count all-time plays per listener and artist id, regardless of artist name."""
    return activity.groupBy(*_ARTIST_KEY).agg(count("*").alias("times_artist_listened"))


def most_listened(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Join :func:`song_stats` with :func:`artist_stats`, excluding songs with a null artist id."""
    return join_skewed(
        songs.filter(col("artist_id").isNotNull()), artists, _ARTIST_KEY
    ).select(
        "listener_id",
        "song_name",
        "artist_name",
        "album_name",
        "artist_genre",
        "song_link",
        "times_song_listened",
        "times_artist_listened",
        "song_last_listened_date",
    )


def month_artists(
    activity: DataFrame, as_of: datetime, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the artist names and ids each listener played in the local month of ``as_of``.

    Play count and last play time are computed per id, so all names of an artist show the same
    values. Plays with a null id share one last play time and are not counted.
    """
    today = as_local(as_of, zone).date()
    _, last_day = monthrange(today.year, today.month)
    month_plays = filter_by_local_dates(
        activity, today.replace(day=1), today.replace(day=last_day)
    )
    group_cols = ["listener_id", "artist_name", "artist_id"]
    artist_window = Window.partitionBy(*_ARTIST_KEY)
    return (
        month_plays.groupBy(*group_cols)
        .agg(
            count("artist_id").alias("plays"),
            F.max("played_at").alias("last_played_at"),
        )
        .select(
            *group_cols,
            F.sum("plays").over(artist_window).alias("times_listened"),
            F.max("last_played_at").over(artist_window).alias("last_listened_time"),
        )
    )


def new_discoveries(
    activity: DataFrame, as_of: datetime, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the artists each listener played for the first time this month.

    ``current_week`` is the last play's time if that falls in this week or later, and otherwise
    midnight on the Sunday that ends the play's week. An artist with a null id is always new.
    """
    today = as_local(as_of, zone).date()
    prior_artists = activity.filter(col("played_date") < today.replace(day=1)).select(
        *_ARTIST_KEY
    )
    last_played_at = col("last_listened_time")
    last_played_week = trunc(to_date(last_played_at), "week")
    week_marker = when(
        last_played_week >= get_week_start(today), last_played_at
    ).otherwise(date_add(last_played_week, 6).cast("timestamp_ntz"))
    current_artists = month_artists(activity, as_of, zone)
    new_artists = join_skewed(
        current_artists, prior_artists.dropna().distinct(), _ARTIST_KEY, "left_anti"
    )
    return new_artists.withColumn("current_week", week_marker)

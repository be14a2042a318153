"""Yearly playlists of each listener's distinct tracks, ordered by first play."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    format_string,
    lit,
    size,
    sort_array,
    struct,
    to_date,
)

from playlog.operators.models import build_utc_pushdown_filter
from playlog.operators.ranking import add_row_numbers_by_block

# Music service API settings: maximum tracks per request, URI prefix and playlist description.
BATCH_SIZE = 100
TRACK_URI_PREFIX = "music:track:"
DESCRIPTION_TEMPLATE = (
    "Every unique song played in %s, generated from listening history."
)

_PLAYLIST_KEY = ["listener_id", "year"]


def year_tracks(activity: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """Return distinct tracks per listener and local year (default all), numbered by first play."""
    name_aggs = [F.max(name).alias(name) for name in ("song_name", "artist_name")]
    return order_playlist_tracks(activity, years, *name_aggs)


def order_playlist_tracks(
    activity: DataFrame, years: Sequence[int] | None = None, *extra_aggs: Column
) -> DataFrame:
    """Number tracks like :func:`year_tracks`, with ``extra_aggs`` instead of the name columns."""
    plays = activity.filter(col("track_id").isNotNull())
    if years is not None:
        date_ranges = [(date(year, 1, 1), date(year, 12, 31)) for year in years]
        plays = plays.filter(
            build_utc_pushdown_filter(date_ranges)
            & col("played_at_year").isin(list(years))
        )
    tracks = plays.groupBy(
        "listener_id", col("played_at_year").alias("year"), "track_id"
    ).agg(F.min("played_at").alias("first_played_at"), *extra_aggs)
    first_played_date = to_date("first_played_at")
    order_by = ["first_played_at", "track_id"]
    numbered = add_row_numbers_by_block(
        tracks, "position", _PLAYLIST_KEY, first_played_date, order_by
    )
    return numbered.select(
        *tracks.columns[:3], col("position").cast("int"), *tracks.columns[3:]
    )


def batch_playlist_tracks(tracks: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Split :func:`order_playlist_tracks` output into ordered lists of up to ``batch_size`` URIs."""
    batch_no = ceil(col("position") / batch_size).cast("int").alias("batch_no")
    entry = struct("position", concat(lit(TRACK_URI_PREFIX), "track_id").alias("uri"))
    playlist_name = col("year").cast("string")
    return (
        tracks.groupBy(*_PLAYLIST_KEY, batch_no)
        .agg(sort_array(collect_list(entry))["uri"].alias("uris"))
        .select(
            *_PLAYLIST_KEY,
            "batch_no",
            playlist_name.alias("playlist_name"),
            format_string(DESCRIPTION_TEMPLATE, playlist_name).alias("description"),
            "uris",
            size("uris").alias("track_count"),
        )
    )

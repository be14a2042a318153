"""The staging and analytical models that every dashboard reads.

Reports take an *activity* table: one row per non-excluded play in local time. This is either the
fact table from :func:`listening_activity` or, where no genre is needed, :func:`build_activity`,
which otherwise has the same columns and avoids the cost of the genre join.
"""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from functools import reduce
from heapq import nlargest
from itertools import accumulate, chain
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    dayofmonth,
    hour,
    inline_outer,
    lit,
    month,
    struct,
    to_date,
    year,
)

from playlog.functions.numbers import minutes
from playlog.functions.times import (
    LOCAL_ZONE,
    sunday_week_number,
    time_literal,
    to_local,
    weekday_name,
)
from playlog.operators.joins import join_skewed
from playlog.schemas import GENRES, PLAY_KEY, PLAYS, SAVED_TRACKS
from playlog.sources.slices import SLICE_COLUMN, Slices

MATCHED_GENRES_COLUMN = "_found_genres"

_MAX_TIME_RANGES = 32
_LINK_AND_ID_COLUMNS = [
    "song_link",
    "album_art_link",
    "album_name",
    "album_id",
    "artist_id",
    "track_id",
]


def dedupe_exclusions(excluded_plays: DataFrame) -> DataFrame:
    """Deduplicate exclusions and add ``is_excluded``. A play may be listed any number of times."""
    return (
        excluded_plays.select(*PLAY_KEY).distinct().withColumn("is_excluded", lit(True))
    )


def stg_songs(
    plays: DataFrame, excluded_plays: DataFrame, slices: Slices | None = None
) -> DataFrame:
    """Filter out excluded plays. They stay in the raw log so that cursors never move backwards.

    If the ``slices`` of ``plays`` are given, the result is partitioned by slice.
    """
    if slices:
        return slices.deal_without(
            plays.select(*PLAYS.names), dedupe_exclusions(excluded_plays)
        )
    return plays.join(dedupe_exclusions(excluded_plays), PLAY_KEY, "left_anti").select(
        *PLAYS.names
    )


def prejoin_genres(songs: DataFrame, genres: DataFrame, slices: Slices) -> DataFrame:
    """Join genres onto the staged plays in ``slices``, so that the fact table needs no join."""
    genre_list = collect_list(struct("artist_genre")).alias(MATCHED_GENRES_COLUMN)
    enriched = slices.look_up(
        songs, genres.groupBy("artist_id").agg(genre_list), "artist_id"
    )
    return enriched.select(*songs.columns, MATCHED_GENRES_COLUMN).drop(SLICE_COLUMN)


def _get_prejoined_columns(songs: DataFrame) -> list[str]:
    return [MATCHED_GENRES_COLUMN] if MATCHED_GENRES_COLUMN in songs.columns else []


def stg_genres(genres: DataFrame) -> DataFrame:
    """Select the columns declared in the artist genres schema."""
    return genres.select(*GENRES.names)


def stg_saved_tracks(saved_tracks: DataFrame) -> DataFrame:
    """Select the columns declared in the saved tracks schema."""
    return saved_tracks.select(*SAVED_TRACKS.names)


def dim_songs(songs: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return one row per staged play, with its time, date and load timestamp in local time."""
    return songs.withColumn("played_at_ct", to_local("played_at_utc", zone)).select(
        *PLAY_KEY,
        "played_at_ct",
        to_date("played_at_ct").alias("played_date_ct"),
        "song_name",
        "artist_name",
        "song_duration_ms",
        *_LINK_AND_ID_COLUMNS,
        to_local("last_updated_datetime_utc", zone).alias("last_updated_datetime_ct"),
        "source",
        *_get_prejoined_columns(songs),
    )


def dim_genres(genres: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return one row per artist, with the load timestamp in local time."""
    updated_at = to_local("last_updated_datetime_utc", zone).alias(
        "last_updated_datetime_ct"
    )
    return genres.select("artist_id", "artist_name", "artist_genre", updated_at)


def with_genre(df: DataFrame, genres: DataFrame) -> DataFrame:
    """Add ``artist_genre`` by ``artist_id``; null for an unknown artist."""
    genre_lookup = genres.filter(col("artist_id").isNotNull()).select(
        "artist_id", "artist_genre"
    )
    return join_skewed(df, genre_lookup, ["artist_id"], "left")


def listening_activity(songs: DataFrame, genres: DataFrame | None = None) -> DataFrame:
    """Build the fact table by adding calendar columns, minutes and genre to :func:`dim_songs`.

    If ``genres`` is omitted, ``songs`` must already have genres from :func:`prejoin_genres`.
    """
    activity = with_calendar(songs)
    columns = [name for name in activity.columns if name != MATCHED_GENRES_COLUMN]
    columns.insert(columns.index("artist_name") + 1, "artist_genre")
    if genres is None:
        return activity.select("*", inline_outer(MATCHED_GENRES_COLUMN)).select(
            *columns
        )
    return with_genre(activity, genres).select(*columns)


def build_activity(
    plays: DataFrame, excluded_plays: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Build the fact table directly from the play log, without the genre column."""
    return with_calendar(dim_songs(stg_songs(plays, excluded_plays), zone))


def with_calendar(songs: DataFrame) -> DataFrame:
    """Rename :func:`dim_songs` columns for the fact table and add calendar columns and minutes."""
    played_date = col("played_date_ct")
    return songs.select(
        *PLAY_KEY,
        col("played_at_ct").alias("played_at"),
        played_date.alias("played_date"),
        weekday_name(played_date).alias("played_at_day_of_week"),
        year(played_date).alias("played_at_year"),
        month(played_date).alias("played_at_month"),
        dayofmonth(played_date).alias("played_at_day"),
        sunday_week_number(played_date).alias("played_at_week_number"),
        hour("played_at_ct").alias("played_at_hour"),
        "song_name",
        "artist_name",
        "song_duration_ms",
        minutes(col("song_duration_ms")).alias("song_duration_mins"),
        *_LINK_AND_ID_COLUMNS,
        col("last_updated_datetime_ct").alias("last_updated_datetime"),
        "source",
        *_get_prejoined_columns(songs),
    )


def filter_by_local_dates(
    activity: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Filter activity to local dates from ``start_date`` to ``end_date``, inclusive."""
    in_range = col("played_date").between(start_date, end_date)
    return activity.filter(
        build_utc_pushdown_filter([(start_date, end_date)]) & in_range
    )


def build_utc_pushdown_filter(date_ranges: Iterable[tuple[date, date]]) -> Column:
    """Build a predicate on the stored UTC time that covers all plays in the local date ranges.

    Unlike a local date filter, it is pushed down to the scan, runs before time zone conversion, and
    also prunes the exclusions. Ranges are merged across all but the widest gaps to keep it small.
    """
    one_day = timedelta(days=1)
    date_ranges = sorted((start - one_day, end + one_day) for start, end in date_ranges)
    if not date_ranges:
        return lit(False)
    running_max_ends = list(accumulate((end for _, end in date_ranges), max))
    gaps = [
        (end, start)
        for end, (start, _) in zip(running_max_ends, date_ranges[1:])
        if start - end > one_day
    ]
    gaps = sorted(nlargest(_MAX_TIME_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0]))
    endpoints = [date_ranges[0][0], *chain.from_iterable(gaps), running_max_ends[-1]]

    def build_range_filter(start_date: date, end_date: date) -> Column:
        bounds = datetime.combine(start_date, time.min), datetime.combine(
            end_date, time.max
        )
        return col("played_at_utc").between(*map(time_literal, bounds))

    return reduce(or_, map(build_range_filter, endpoints[::2], endpoints[1::2]))

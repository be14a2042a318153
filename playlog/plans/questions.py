"""Listener-facing outputs: named queries, weekly digests and yearly playlists."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from playlog.jobs import deliveries
from playlog.operators import named_queries, playlists
from playlog.operators.named_queries import DEFAULT_LIMIT
from playlog.operators.requests import PERIODS
from playlog.plans.common import (
    AS_OF,
    END_DATE,
    START_DATE,
    read_activity,
    create_scratch_warehouse,
)
from playlog.sources.inputs import read_input

SEARCH_TERM = "EL_O"
# Default years to generate playlists for.
PLAYLIST_YEARS = (*range(2005, 2019), 2022)


def plays_between(
    spark: SparkSession,
    folder: str,
    start_date: date = START_DATE,
    end_date: date = END_DATE,
) -> DataFrame:
    """Return all plays in a UTC date range."""
    return named_queries.plays_between(
        read_input(spark, folder, "plays"), start_date, end_date
    )


def date_range_available(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest and latest play dates for each listener."""
    return named_queries.date_range_available(read_input(spark, folder, "plays"))


def total_listens(
    spark: SparkSession,
    folder: str,
    start_date: date = START_DATE,
    end_date: date = END_DATE,
) -> DataFrame:
    """Count each listener's plays and listening days in a date range."""
    return named_queries.total_listens(
        read_input(spark, folder, "plays"), start_date, end_date
    )


def listening_activity_by_date(
    spark: SparkSession,
    folder: str,
    start_date: date = START_DATE,
    end_date: date = END_DATE,
) -> DataFrame:
    """Count each listener's plays per UTC date in a date range."""
    plays = read_input(spark, folder, "plays")
    return named_queries.listening_activity_by_date(plays, start_date, end_date)


def top_artists(
    spark: SparkSession,
    folder: str,
    start_date: date = START_DATE,
    end_date: date = END_DATE,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return each listener's most played artists in a date range."""
    plays = read_input(spark, folder, "plays")
    return named_queries.top_artists(plays, start_date, end_date, limit)


def top_songs(
    spark: SparkSession,
    folder: str,
    start_date: date = START_DATE,
    end_date: date = END_DATE,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return each listener's most played songs in a date range."""
    return named_queries.top_songs(
        read_input(spark, folder, "plays"), start_date, end_date, limit
    )


def top_genres(
    spark: SparkSession,
    folder: str,
    start_date: date = START_DATE,
    end_date: date = END_DATE,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return each listener's most played genres in a date range."""
    plays, genres = (read_input(spark, folder, name) for name in ("plays", "genres"))
    return named_queries.top_genres(plays, genres, start_date, end_date, limit)


def recent_tracks(
    spark: SparkSession,
    folder: str,
    start_date: date = START_DATE,
    end_date: date = END_DATE,
    limit: int = DEFAULT_LIMIT,
    artist_filter: str = SEARCH_TERM,
) -> DataFrame:
    """Return each listener's latest plays in a date range for artists matching a search term."""
    plays = read_input(spark, folder, "plays")
    return named_queries.recent_tracks(
        plays, start_date, end_date, limit, artist_filter
    )


def artist_genres(
    spark: SparkSession, folder: str, artist_name_or_id: str = SEARCH_TERM
) -> DataFrame:
    """Look up artists and their genres by name substring or exact ID."""
    return named_queries.artist_genres(
        read_input(spark, folder, "genres"), artist_name_or_id
    )


def named_query(
    spark: SparkSession,
    folder: str,
    name: str = "recent_tracks",
    start_date: date = START_DATE,
    end_date: date = END_DATE,
    limit: int = DEFAULT_LIMIT,
    search: str = "",
) -> DataFrame:
    """Run one of the eight named queries, selected by ``name``."""
    return named_queries.named_query(
        read_input(spark, folder, "plays"),
        read_input(spark, folder, "genres"),
        name,
        start_date=start_date,
        end_date=end_date,
        limit=limit,
        artist_filter=search,
        artist_name_or_id=search,
    )


def answer_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Process queued named-query requests, reporting invalid ones instead of raising."""
    inputs = [
        read_input(spark, folder, name)
        for name in ("query_requests", "plays", "genres")
    ]
    return deliveries.deliver_answers(
        *inputs, create_scratch_warehouse(spark, folder)
    ).drop("error")


def answer_relative_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Run each date-range request for this month, last week, month and year, and the last 30 days.

    Periods are relative to the local date on which the request was made.
    """
    requests, *tables = (
        read_input(spark, folder, n) for n in ("query_requests", "plays", "genres")
    )
    warehouse = create_scratch_warehouse(spark, folder)
    answers = deliveries.deliver_period_answers(requests, PERIODS, *tables, warehouse)
    return answers.drop("min_date", "max_date", "artist_genre", "error")


def weekly_digest(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarise each listener's previous week: totals, daily plays, top artists, songs and genres."""
    plays, genres = (read_input(spark, folder, name) for name in ("plays", "genres"))
    return deliveries.deliver_digest(
        plays, genres, create_scratch_warehouse(spark, folder), as_of
    )


def weekly_digest_prose(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Render each listener's weekly digest as a chat message with tables and notable trends."""
    plays, genres = (read_input(spark, folder, name) for name in ("plays", "genres"))
    warehouse = create_scratch_warehouse(spark, folder)
    return deliveries.deliver_digest_messages(plays, genres, warehouse, as_of)


def year_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct tracks per listener and year, ordered by first play."""
    return playlists.year_tracks(read_activity(spark, folder))


def playlist_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the playlist batches for all years without writing them."""
    return playlists.batch_playlist_tracks(
        playlists.order_playlist_tracks(read_activity(spark, folder))
    )


def year_playlists(
    spark: SparkSession, folder: str, years: Sequence[int] = PLAYLIST_YEARS
) -> DataFrame:
    """Write each listener's playlists for the given years in batches that are ready to post."""
    activity = read_activity(spark, folder)
    warehouse = create_scratch_warehouse(spark, folder)
    return deliveries.deliver_playlists(activity, years, warehouse).drop("public")

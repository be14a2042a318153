"""The eight named queries available to listeners, computed for all listeners at once.

They filter the raw play log by its stored UTC date and include excluded plays, so their totals
differ from the dashboard's; :func:`playlog.operators.audits.reconcile_totals` shows by how much.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lit, when

from playlog.functions.text import name_matches, search_pattern
from playlog.operators.joins import join_skewed
from playlog.operators.ranking import build_descending_order, top_n

DEFAULT_LIMIT = 20

# Grouping keys for each chart. Ties are broken by these columns, in this order.
CHART_KEYS = {
    "top_artists": ["artist_name", "artist_id"],
    "top_songs": ["song_name", "artist_name", "track_id"],
    "top_genres": ["genre"],
}


def _in_date_range(start_date: date, end_date: date) -> Column:
    return col("played_date_utc").between(start_date, end_date)


def _rank_per_listener(df: DataFrame, order_by: list[Column], limit: int) -> DataFrame:
    if limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    other_columns = [name for name in df.columns if name != "listener_id"]
    return top_n(df, ["listener_id"], order_by, limit).select(
        "listener_id", "rank", *other_columns
    )


def _aggregate_chart_entries(
    plays: DataFrame, chart: str, *measures: Column
) -> DataFrame:
    grouped = plays.groupBy("listener_id", *CHART_KEYS[chart])
    return grouped.agg(count("*").alias("play_count"), *measures)


def _rank_chart_entries(counts: DataFrame, chart: str, limit: int) -> DataFrame:
    return _rank_per_listener(
        counts, build_descending_order("play_count", *CHART_KEYS[chart]), limit
    )


def get_non_empty_genres(genres: DataFrame) -> DataFrame:
    """Return ``artist_id`` and ``genre`` for artists whose genre is neither null nor empty."""
    genre = col("artist_genre")
    non_empty = genres.filter(col("artist_id").isNotNull() & (genre != ""))
    return non_empty.select("artist_id", genre.alias("genre"))


def count_plays_by_genre(plays: DataFrame, genres: DataFrame) -> DataFrame:
    """Count plays per listener and non-empty genre, pre-aggregating by artist before the join."""
    per_artist = plays.filter(col("artist_id").isNotNull()).groupBy(
        "listener_id", "artist_id"
    )
    with_genre = join_skewed(
        per_artist.count(), get_non_empty_genres(genres), ["artist_id"]
    )
    return with_genre.groupBy("listener_id", "genre").agg(
        F.sum("count").alias("play_count")
    )


def plays_between(plays: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return the plays whose stored UTC date is in the inclusive range."""
    return plays.filter(_in_date_range(start_date, end_date))


def date_range_available(plays: DataFrame) -> DataFrame:
    """Return the timestamps of each listener's earliest and latest play."""
    return plays.groupBy("listener_id").agg(
        F.min("played_at_utc").alias("min_date"),
        F.max("played_at_utc").alias("max_date"),
    )


def total_listens(plays: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count plays and listening days in the range, with zeros for listeners who have none."""
    date_in_range = when(_in_date_range(start_date, end_date), col("played_date_utc"))
    return plays.groupBy("listener_id").agg(
        count(date_in_range).alias("total_plays"),
        count_distinct(date_in_range).alias("days_listened"),
    )


def listening_activity_by_date(
    plays: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count plays per listener and UTC date in the range, omitting dates with no plays."""
    return (
        plays_between(plays, start_date, end_date)
        .groupBy("listener_id", col("played_date_utc").alias("date"))
        .agg(count("*").alias("play_count"))
    )


def top_artists(
    plays: DataFrame, start_date: date, end_date: date, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return each listener's most played artists. An id with two names yields two entries."""
    days_played = count_distinct("played_date_utc").alias("days_played")
    counts = _aggregate_chart_entries(
        plays_between(plays, start_date, end_date), "top_artists", days_played
    )
    return _rank_chart_entries(counts, "top_artists", limit)


def top_songs(
    plays: DataFrame, start_date: date, end_date: date, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return each listener's most played songs. A retitled track yields two entries."""
    counts = _aggregate_chart_entries(
        plays_between(plays, start_date, end_date), "top_songs"
    )
    return _rank_chart_entries(counts, "top_songs", limit)


def top_genres(
    plays: DataFrame,
    genres: DataFrame,
    start_date: date,
    end_date: date,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return each listener's most played genres, ignoring plays without a genre."""
    counts = count_plays_by_genre(plays_between(plays, start_date, end_date), genres)
    return _rank_chart_entries(counts, "top_genres", limit)


def recent_tracks(
    plays: DataFrame,
    start_date: date,
    end_date: date,
    limit: int = DEFAULT_LIMIT,
    artist_filter: str | None = None,
) -> DataFrame:
    """Return each listener's latest plays, optionally filtered by an artist name substring."""
    matches = plays_between(plays, start_date, end_date).select(
        "listener_id", "played_at_utc", "played_date_utc", "song_name", "artist_name"
    )
    if artist_filter:
        pattern = search_pattern(lit(artist_filter))
        matches = matches.filter(name_matches(col("artist_name"), pattern))
    return _rank_per_listener(matches, [desc("played_at_utc")], limit)


def artist_genres(genres: DataFrame, artist_name_or_id: str) -> DataFrame:
    """Look up artists and their genres by exact id or case-insensitive name substring."""
    search_term = lit(artist_name_or_id)
    is_name_match = name_matches(col("artist_name"), search_pattern(search_term))
    matches = genres.filter(is_name_match | (col("artist_id") == search_term))
    return matches.select("artist_id", "artist_name", "artist_genre")


@dataclass(frozen=True)
class NamedQuery:
    """Definition of a named query: its function, input tables and parameters."""

    run: Callable[..., DataFrame]
    tables: tuple[str, ...] = ("plays",)
    required: tuple[str, ...] = ("start_date", "end_date")
    optional: tuple[str, ...] = ()

    @property
    def parameters(self) -> tuple[str, ...]:
        return self.required + self.optional


NAMED_QUERIES = {
    "date_range_available": NamedQuery(date_range_available, required=()),
    "total_listens": NamedQuery(total_listens),
    "listening_activity_by_date": NamedQuery(listening_activity_by_date),
    "top_artists": NamedQuery(top_artists, optional=("limit",)),
    "top_songs": NamedQuery(top_songs, optional=("limit",)),
    "top_genres": NamedQuery(
        top_genres, tables=("plays", "genres"), optional=("limit",)
    ),
    "recent_tracks": NamedQuery(recent_tracks, optional=("limit", "artist_filter")),
    "artist_genres": NamedQuery(
        artist_genres, tables=("genres",), required=("artist_name_or_id",)
    ),
}


def named_query(
    plays: DataFrame, genres: DataFrame, name: str, **parameters: Any
) -> DataFrame:
    """Run a query by name, ignoring parameters that are ``None`` or that it does not accept."""
    if name not in NAMED_QUERIES:
        raise ValueError(
            f"unknown query {name!r}; choose from {', '.join(NAMED_QUERIES)}"
        )
    query = NAMED_QUERIES[name]
    query_kwargs = {
        key: parameters[key]
        for key in query.parameters
        if parameters.get(key) is not None
    }
    if missing := [key for key in query.required if key not in query_kwargs]:
        raise ValueError(f"{name} needs {', '.join(missing)}")
    tables = {"plays": plays, "genres": genres}
    return query.run(*[tables[table] for table in query.tables], **query_kwargs)

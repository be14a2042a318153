"""Streaming queries. Each processes all available input, then returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from playlog.operators.models import build_activity
from playlog.plans.common import read_activity, create_scratch_warehouse
from playlog.sources.inputs import read_input, stream_input
from playlog.sources.warehouse import GENRES, PLAYS, SAVED_TRACKS
from playlog.streaming import ingest, listening, monitoring


def _read_poll_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_input(spark, folder, "play_responses")


def _read_activity_stream(spark: SparkSession, folder: str) -> DataFrame:
    excluded = read_input(spark, folder, "excluded_plays")
    return build_activity(stream_input(spark, folder, "plays"), excluded)


def ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream poll responses into the play log."""
    warehouse = create_scratch_warehouse(spark, folder, PLAYS)
    ingest.ingest_stream(_read_poll_stream(spark, folder), warehouse).awaitTermination()
    return warehouse.read(PLAYS)


def stream_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Stream artist lookup responses into the artist table."""
    warehouse = create_scratch_warehouse(spark, folder, GENRES)
    lookups = stream_input(spark, folder, "artist_responses")
    ingest.stream_genres(lookups, warehouse).awaitTermination()
    artists = warehouse.table(GENRES).read()
    return artists.select(
        "artist_id", "artist_name", "artist_genre", "first_fetched_at"
    )


def stream_saved_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Replace a listener's saved tracks whenever all pages of a fetch have arrived."""
    warehouse = create_scratch_warehouse(spark, folder, SAVED_TRACKS)
    pages = stream_input(spark, folder, "library_responses")
    ingest.stream_saved_tracks(pages, warehouse).awaitTermination()
    return warehouse.read(SAVED_TRACKS)


def stream_daily_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Update play counts and minutes per listener and local date as plays arrive."""
    warehouse = create_scratch_warehouse(spark, folder)
    listening.stream_daily_minutes(
        _read_activity_stream(spark, folder), warehouse
    ).awaitTermination()
    return warehouse.read(listening.DAILY_MINUTES)


def stream_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Update each listener's latest and longest streaks as plays arrive."""
    warehouse = create_scratch_warehouse(spark, folder)
    listening.stream_streaks(
        _read_activity_stream(spark, folder), warehouse
    ).awaitTermination()
    return warehouse.read(listening.STREAKS)


def stream_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Build listening sessions directly from the stream of overlapping polls."""
    warehouse = create_scratch_warehouse(spark, folder)
    listening.stream_sessions(
        _read_poll_stream(spark, folder), warehouse
    ).awaitTermination()
    return warehouse.read(listening.SESSIONS)


def stream_first_listens(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each listener's first play of an artist as polls arrive."""
    warehouse = create_scratch_warehouse(spark, folder)
    history = read_activity(spark, folder)
    listening.stream_first_listens(
        _read_poll_stream(spark, folder), history, warehouse
    ).awaitTermination()
    return warehouse.read(listening.FIRST_LISTENS)


def stream_trending_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Update the most played artists per 24-hour sliding window as polls arrive."""
    warehouse = create_scratch_warehouse(spark, folder)
    listening.stream_trending_artists(
        _read_poll_stream(spark, folder), warehouse
    ).awaitTermination()
    return warehouse.read(listening.TRENDING_ARTISTS)


def stream_lookup_match(spark: SparkSession, folder: str) -> DataFrame:
    """Join each poll's artists to subsequent lookups, keeping unmatched artists."""
    warehouse = create_scratch_warehouse(spark, folder)
    lookups = stream_input(spark, folder, "artist_responses")
    monitoring.stream_lookup_match(
        _read_poll_stream(spark, folder), lookups, warehouse
    ).awaitTermination()
    return warehouse.read(monitoring.LOOKUP_MATCHES)


def stream_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly counts of failed, malformed and empty polls and of incomplete plays."""
    warehouse = create_scratch_warehouse(spark, folder)
    monitoring.stream_feed_health(
        _read_poll_stream(spark, folder), warehouse
    ).awaitTermination()
    return warehouse.read(monitoring.FEED_HEALTH)

"""Ingestion of raw responses into the base tables: the end-to-end refresh, its jobs and steps."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playlog import schemas
from playlog.execution import cached
from playlog.jobs import loading, refresh
from playlog.operators import artists, libraries, play_log
from playlog.plans.common import AS_OF, create_scratch_warehouse
from playlog.sources import responses
from playlog.sources.csv_folders import read_typed_csv
from playlog.sources.inputs import read_input
from playlog.sources.warehouse import BASE_TABLES, GENRES, SAVED_TRACKS


def hourly_refresh(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the scheduled refresh end to end and return the resulting row counts per listener."""
    warehouse = create_scratch_warehouse(spark, folder, *BASE_TABLES)
    return refresh.refresh_summary(refresh.refresh(folder, warehouse, as_of), warehouse)


def extract_recent_plays(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write and archive the batch of polled plays that are newer than each listener's cursor."""
    polls = read_input(spark, folder, "play_responses")
    plays = read_input(spark, folder, "plays", missing_ok=True)
    batch = loading.extract_recent_plays(
        polls, plays, create_scratch_warehouse(spark, folder), as_of
    )
    return read_typed_csv(spark, batch.folder, schemas.PLAY_BATCH)


def refresh_genres(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Add new artists from lookup responses and return the updated artist table."""
    warehouse = create_scratch_warehouse(spark, folder, GENRES)
    loading.refresh_genres(
        read_input(spark, folder, "artist_responses"), warehouse, as_of
    )
    return warehouse.read(GENRES)


def refresh_saved_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Replace each library with its latest completed sync and return the saved tracks table."""
    warehouse = create_scratch_warehouse(spark, folder, SAVED_TRACKS)
    loading.refresh_saved_tracks(
        read_input(spark, folder, "library_responses"), warehouse
    )
    return warehouse.read(SAVED_TRACKS)


def ingest_cursor(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the cursor for each listener's next poll."""
    plays = read_input(spark, folder, "plays", missing_ok=True)
    return play_log.ingest_cursor(
        plays, read_input(spark, folder, "play_responses"), as_of
    )


def flatten_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten valid poll responses into one play per parseable item."""
    return responses.flatten_plays(read_input(spark, folder, "play_responses"))


def plays_after_cursor(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return polled plays newer than each listener's cursor, including duplicates."""
    cursors = ingest_cursor(spark, folder, as_of)
    return play_log.plays_after_cursor(flatten_plays(spark, folder), cursors)


def conform_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate polled plays and conform them to the play log schema."""
    return play_log.conform_plays(
        play_log.dedupe_polled_plays(flatten_plays(spark, folder))
    )


def upsert_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Return the play log with all polled plays upserted, without writing it."""
    batch = play_log.dedupe_polled_plays(flatten_plays(spark, folder))
    return play_log.upsert_plays(read_input(spark, folder, "plays"), batch)


def distinct_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct artists in the poll responses across all listeners."""
    polls = read_input(spark, folder, "play_responses")
    return artists.distinct_artists(responses.extract_polled_artists(polls))


def artists_to_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Return polled artists, flagged by whether they already exist in the artist table."""
    polled_artists = responses.extract_polled_artists(
        read_input(spark, folder, "play_responses")
    )
    return artists.artists_to_enrich(
        polled_artists, read_input(spark, folder, "genres")
    )


def flatten_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the ID, name and first genre from each valid artist lookup."""
    return responses.flatten_artists(read_input(spark, folder, "artist_responses"))


def merge_genres(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the artist table merged with the lookup results, without writing it."""
    existing_genres = read_input(spark, folder, "genres", missing_ok=True)
    return artists.merge_genres(existing_genres, flatten_artists(spark, folder), as_of)


def flatten_saved_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten valid library pages into one row per item, with its position in the fetch."""
    pages = responses.parse_library_pages(
        read_input(spark, folder, "library_responses")
    )
    return responses.flatten_saved_tracks(pages)


def dedupe_saved_tracks(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the most recently fetched record for each listener and saved track."""
    return libraries.dedupe_saved_tracks(flatten_saved_tracks(spark, folder), as_of)


def replace_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the saved tracks table using each listener's latest completed sync.

    Unsaved tracks are dropped. A library is cleared if access is denied, kept if no sync completed.
    """
    warehouse = create_scratch_warehouse(spark, folder, SAVED_TRACKS)
    table = warehouse.table(SAVED_TRACKS)
    with cached(
        responses.parse_library_pages(read_input(spark, folder, "library_responses"))
    ) as pages:
        snapshot = libraries.apply_syncs(
            table.read(), pages, libraries.get_sync_outcomes(pages)
        )
        loading.replace_snapshot(snapshot, table)
    return warehouse.read(SAVED_TRACKS)

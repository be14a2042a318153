"""Data maintenance queries: audits, reconciliation and repairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playlog.graphs import identity
from playlog.jobs import feeds, loading
from playlog.operators import artists, audits, libraries, matching, models
from playlog.plans.common import create_scratch_warehouse
from playlog.plans.ingest import flatten_artists
from playlog.plans.transfers import read_archive
from playlog.schemas import PLAY_KEY
from playlog.sources.inputs import read_input
from playlog.sources.responses import parse_library_pages
from playlog.sources.warehouse import EXCLUDED_PLAYS, PLAYS


def reconcile_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the archive and play log by listener and day to show what a backfill would restore."""
    return audits.reconcile_archive(
        read_archive(spark, folder), read_input(spark, folder, "plays")
    )


def reconcile_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the difference between raw UTC and dashboard local-time totals for each month."""
    plays, excluded = (
        read_input(spark, folder, name) for name in ("plays", "excluded_plays")
    )
    return audits.reconcile_totals(plays, excluded)


def poll_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit polls for overlap with earlier ones, late plays and possible loss at the poll limit."""
    return audits.poll_gap_audit(read_input(spark, folder, "play_responses"))


def library_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Diff each stored library against its latest complete fetch: additions, removals and edits."""
    pages = parse_library_pages(read_input(spark, folder, "library_responses"))
    return libraries.diff_libraries(read_input(spark, folder, "saved_tracks"), pages)


def artist_genre_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return artist name and genre changes across lookups, which the artist table does not track."""
    genres = read_input(spark, folder, "genres")
    return artists.artist_genre_history(flatten_artists(spark, folder), genres)


def match_imported_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve missing track IDs for imported plays by fuzzy name matching."""
    return matching.match_imported_plays(read_input(spark, folder, "plays"))


def cross_source_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find imported plays that duplicate a polled play within seconds, causing double counting."""
    return matching.find_cross_source_duplicates(read_input(spark, folder, "plays"))


def consolidate_imports(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich imported plays, flag those that duplicate a polled play, and return the play log."""
    warehouse = create_scratch_warehouse(spark, folder, PLAYS, EXCLUDED_PLAYS)
    matched_plays = loading.consolidate_imports(
        warehouse.table(PLAYS), warehouse.table(EXCLUDED_PLAYS)
    )
    return (
        warehouse.read(PLAYS)
        .join(
            matched_plays.select(*PLAY_KEY, lit(True).alias("was_matched")),
            PLAY_KEY,
            "left",
        )
        .join(
            models.dedupe_exclusions(warehouse.read(EXCLUDED_PLAYS)), PLAY_KEY, "left"
        )
        .fillna(False)
    )


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the responses, items, syncs and files rejected during loading, by feed and reason."""
    warehouse = create_scratch_warehouse(spark, folder)
    feeds.validate_feeds(folder, warehouse)
    return feeds.quarantine_report(warehouse)


def feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Report consecutive failed responses per listener, when they ended and who must reauthorise."""
    return feeds.monitor_feeds(folder, create_scratch_warehouse(spark, folder)).outages


def song_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group track IDs that refer to the same song through reissues, new titles or shared links."""
    return identity.song_identity_groups(read_input(spark, folder, "plays"))

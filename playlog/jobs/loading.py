"""Jobs that load landed responses and CSV files into the warehouse's base tables.

Jobs that validate their input return the number of rejects they quarantined.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playlog.execution import cached, materialize, run_concurrently
from playlog.operators import artists, libraries, matching, play_log
from playlog.operators.quality import enforce_key
from playlog.schemas import SOURCE_IMPORT, PLAY_KEY
from playlog.sources import csv_folders, extracts, files
from playlog.sources.inputs import read_input
from playlog.sources.responses import screen_artists, screen_plays
from playlog.sources.screening import get_valid_rows, rejected
from playlog.sources.tables import Table
from playlog.sources.warehouse import (
    BASE_TABLES,
    EXCLUDED_PLAYS,
    GENRES,
    PLAYS,
    SAVED_TRACKS,
    Warehouse,
)

log = logging.getLogger(__name__)


class ExtractResult(NamedTuple):
    """The output folder of a CSV batch and the number of rejects excluded from it."""

    folder: str
    rejects: int


@contextmanager
def screening(
    screened: DataFrame, warehouse: Warehouse, feed: str
) -> Iterator[tuple[DataFrame, int]]:
    """Quarantine the invalid rows of a validated input; yield the valid rows and reject count."""
    with cached(screened):
        yield get_valid_rows(screened), warehouse.quarantine(feed, rejected(screened))


def replace_snapshot(rows: DataFrame, table: Table) -> None:
    """Overwrite the table with ``rows``. A null or duplicate key raises and leaves it unchanged."""
    with cached(rows):
        table.replace(enforce_key(rows, table.spec.key))


def import_tables(folder: str, warehouse: Warehouse) -> None:
    """Import base tables from ``folder``, skipping those that already exist in the warehouse."""
    for spec in BASE_TABLES:
        table = warehouse.table(spec)
        if table.version:
            continue
        rows = read_input(warehouse.spark, folder, spec.name, missing_ok=True)
        if spec is EXCLUDED_PLAYS:
            exclude_plays(rows, warehouse)
        else:
            table.replace(
                enforce_key(rows, spec.key, ["source"] if spec is PLAYS else [])
            )


def exclude_plays(flagged_plays: DataFrame, warehouse: Warehouse) -> None:
    """Exclude plays from future model rebuilds without deleting them from the play log."""
    with cached(flagged_plays.select(*PLAY_KEY).dropna().distinct()) as keys:
        warehouse.table(EXCLUDED_PLAYS).upsert(keys)


def merge_plays(batch: DataFrame, table: Table, **notes: Any) -> None:
    """Upsert a batch into the play log.

    Only partitions that already contain a play from the batch are rewritten. The remaining rows are
    appended, so an insert-only batch causes no write amplification.
    """
    with cached(
        play_log.get_existing_plays(table.read_near(batch), batch)
    ) as matched_plays:
        _, affected_partitions = run_concurrently(
            table.spark,
            lambda: enforce_key(batch, PLAY_KEY),
            lambda: table.partitions_of(matched_plays),
        )
        existing = table.read(affected_partitions)
        slices = table.slices(existing, batch) if affected_partitions else None
        upserted = play_log.upsert_plays(existing, batch, matched_plays, slices)
        table.rewrite(affected_partitions, upserted, regroup=not slices, **notes)


def extract_recent_plays(
    responses: DataFrame, plays: DataFrame, warehouse: Warehouse, as_of: datetime
) -> ExtractResult:
    """Extract plays newer than each listener's cursor from poll responses into a CSV batch.

    The batch overwrites the previous one even if it is empty, and its plays are appended to the
    archive. ``plays`` only needs to contain the key of each listener's latest play.
    """
    cursors = play_log.ingest_cursor(plays, responses, as_of)
    with screening(screen_plays(responses), warehouse, "play_responses") as (
        polled_plays,
        reject_count,
    ):
        with cached(
            play_log.dedupe_polled_plays(
                play_log.plays_after_cursor(polled_plays, cursors)
            )
        ) as batch:
            write_batch = partial(csv_folders.write_batch_csv, batch, order_by=PLAY_KEY)
            folder, _ = run_concurrently(
                warehouse.spark,
                lambda: warehouse.deliver("batch", write_batch),
                lambda: csv_folders.append_archive(batch, warehouse.archive_path),
            )
    return ExtractResult(folder, reject_count)


def load_play_batches(batch_files: DataFrame, warehouse: Warehouse) -> int:
    """Upsert valid CSV batches in the order they were written and quarantine invalid ones."""
    validated = extracts.screen_batches(batch_files)
    with screening(validated, warehouse, "batch_files") as (records, reject_count):
        with cached(play_log.merge_batches(records)) as batch:
            merge_plays(batch, warehouse.table(PLAYS))
    return reject_count


def _insert_missing_plays(archive: DataFrame, table: Table) -> None:
    table.append(play_log.find_missing_plays(table.read_near(archive), archive))


def backfill_files(archive_files: DataFrame, warehouse: Warehouse) -> int:
    """Backfill missing plays from valid archive files and quarantine corrupt files."""
    validated = extracts.screen_archive(archive_files)
    with screening(validated, warehouse, "archive_files") as (records, reject_count):
        _insert_missing_plays(records, warehouse.table(PLAYS))
    return reject_count


def load_csv_folders(
    warehouse: Warehouse, archive: str | None = None, batches: str | None = None
) -> int:
    """Backfill from the ``archive`` folder, then upsert the ``batches`` folder.

    Each folder contains CSV files at any depth under ``<listener_id>/`` and is skipped if omitted
    or missing. Batch file names must follow :func:`playlog.sources.extracts.batch_file_name`.
    """
    reject_count = 0
    for folder, read, load in [
        (archive, extracts.read_listener_files, backfill_files),
        (batches, extracts.read_batch_files, load_play_batches),
    ]:
        if folder and files.exists(warehouse.spark, folder):
            reject_count += load(read(warehouse.spark, folder), warehouse)
        elif folder:
            log.warning("skipping %s, which does not exist", folder)
    return reject_count


def consolidate_imports(plays: Table, exclusions: Table) -> DataFrame:
    """Enrich imported plays that have only names, and exclude those that duplicate a polled play.

    Excluded plays stay in the log, so cursors are unaffected. Exclusions are written first, so an
    interrupted run is completed by the next one. Returns the enriched plays.
    """
    all_plays = plays.read()
    enriched = materialize(matching.enrich_imported_plays(all_plays))
    imported = all_plays.filter(col("source") == SOURCE_IMPORT).unionByName(enriched)
    title_duplicates = matching.find_cross_source_duplicates(all_plays).select(
        *PLAY_KEY
    )
    duplicates = matching.find_polled_track_duplicates(imported, all_plays).unionByName(
        title_duplicates
    )
    exclusions.append(
        duplicates.distinct().join(exclusions.read().distinct(), PLAY_KEY, "left_anti")
    )
    plays.upsert(enriched)
    return enriched


def replay_archive(folder: str, warehouse: Warehouse) -> None:
    """Backfill from a warehouse's dated archive, for example to rebuild its play log."""
    with cached(csv_folders.read_archive(warehouse.spark, folder)) as archive:
        _insert_missing_plays(archive, warehouse.table(PLAYS))


def refresh_genres(responses: DataFrame, warehouse: Warehouse, as_of: datetime) -> int:
    """Merge new artist lookups into the artist genres table."""
    table = warehouse.table(GENRES)
    with screening(screen_artists(responses), warehouse, "artist_responses") as (
        lookups,
        reject_count,
    ):
        replace_snapshot(artists.merge_genres(table.read(), lookups, as_of), table)
    return reject_count


def refresh_saved_tracks(responses: DataFrame, warehouse: Warehouse) -> int:
    """Replace each listener's saved tracks with their latest finished sync.

    Only the buckets containing those listeners are rewritten. Pages from denied and incomplete
    syncs are quarantined with the corresponding reason.
    """
    table = warehouse.table(SAVED_TRACKS)
    with (
        cached(libraries.validate_pages(responses)) as pages,
        cached(libraries.get_sync_outcomes(pages)) as syncs,
    ):

        def replace_libraries(existing: DataFrame) -> DataFrame:
            updated = materialize(libraries.apply_syncs(existing, pages, syncs))
            return enforce_key(updated, table.spec.key)

        reject_count, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.quarantine(
                "library_responses", libraries.rejects(pages, syncs)
            ),
            lambda: table.update(
                syncs.filter(col("outcome") != libraries.INCOMPLETE), replace_libraries
            ),
        )
    return reject_count

"""Streaming ingestion into the three base tables. Responses may arrive out of order."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from playlog.execution import cached, materialize, run_concurrently
from playlog.operators import artists, libraries, play_log
from playlog.operators.joins import join_skewed, union_by_name
from playlog.schemas import (
    BOOLEAN,
    INT,
    LIBRARY_PAYLOAD,
    LONG,
    PLAY_KEY,
    TIME,
    extend_schema,
    record,
)
from playlog.sources.csv_folders import append_archive
from playlog.sources.responses import parse_library_pages, screen_artists, screen_plays
from playlog.sources.screening import get_valid_rows, rejected
from playlog.sources.tables import TableSpec
from playlog.sources.warehouse import GENRES, PLAYS, SAVED_TRACKS, Warehouse
from playlog.streaming.runner import start

_PAGE_KEY_SCHEMA = record(listener_id=LONG, sync_started_at=TIME, page_no=INT)

PAGE_BODIES = TableSpec(
    "library_page_bodies",
    extend_schema(_PAGE_KEY_SCHEMA, body=LIBRARY_PAYLOAD),
    _PAGE_KEY_SCHEMA.names,
    "sync_started_at",
)
PAGE_SUMMARIES = TableSpec(
    "library_page_outlines",
    extend_schema(
        _PAGE_KEY_SCHEMA, is_usable=BOOLEAN, is_forbidden=BOOLEAN, is_last=BOOLEAN
    ),
    _PAGE_KEY_SCHEMA.names,
    "listener_id",
)
SAVED_TRACKS_BEFORE_STREAM = replace(SAVED_TRACKS, name="saved_tracks_before_stream")


def ingest_stream(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Archive polled plays and upsert them into the play log, including late-arriving plays.

    The log stores each play's poll timestamp, so an older poll never overwrites a newer one.
    """

    def upsert(polled: DataFrame) -> None:
        table = warehouse.table(PLAYS)
        fetched_at = col("last_updated_datetime_utc")
        with cached(
            play_log.get_existing_plays(table.read_near(polled), polled)
        ) as existing:
            poll_times = existing.select(
                *PLAY_KEY, "polled_at", lit(True).alias("is_known")
            )
            updates = (
                polled.join(poll_times, PLAY_KEY, "left")
                .filter(col("polled_at").isNull() | (col("polled_at") < fetched_at))
                .withColumn("polled_at", fetched_at)
            )
            partitions = table.partitions_of(updates.filter("is_known"))
            table.rewrite(
                partitions,
                play_log.upsert_plays(table.read(partitions), updates, existing),
            )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.quarantine("play_responses", rejected(batch_df))
        with cached(play_log.dedupe_polled_plays(get_valid_rows(batch_df))) as polled:
            if polled.count():
                archive = partial(append_archive, polled, warehouse.archive_path)
                run_concurrently(warehouse.spark, archive, partial(upsert, polled))

    return start(screen_plays(responses), warehouse, PLAYS.name, process_batch, every)


def stream_genres(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Merge lookups into the genres table, keeping each artist's earliest even if it is late."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.quarantine("artist_responses", rejected(batch_df))
        lookups = get_valid_rows(batch_df)
        table = warehouse.table(GENRES)
        table.update(
            lookups, lambda existing: artists.merge_late_lookups(existing, lookups)
        )

    return start(
        screen_artists(responses), warehouse, GENRES.name, process_batch, every
    )


def stream_saved_tracks(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Stage library pages and replace a listener's saved tracks once a sync is complete.

    A late page can reveal that a sync was actually incomplete. The listener then reverts to an
    earlier sync or to their library from before the stream started, so both are retained. Sync
    outcomes come from page summaries; page bodies are read only when a sync is applied.
    """
    baseline = warehouse.table(SAVED_TRACKS_BEFORE_STREAM)
    if not baseline.version:
        baseline.replace(warehouse.read(SAVED_TRACKS))

    def filter_by_listeners(
        df: DataFrame, listeners: DataFrame, how: str = "left_semi"
    ) -> DataFrame:
        return join_skewed(
            df, listeners.select("listener_id").distinct(), ["listener_id"], how
        )

    def get_latest_finished_syncs(summaries: DataFrame) -> DataFrame:
        syncs = libraries.get_outcomes_from_summaries(summaries)
        is_finished = col("outcome") != libraries.INCOMPLETE
        latest = F.max(when(is_finished, struct("sync_started_at", "outcome"))).alias(
            "sync"
        )
        return syncs.groupBy("listener_id").agg(latest).select("listener_id", "sync.*")

    def apply_syncs(existing: DataFrame, syncs: DataFrame) -> DataFrame:
        complete = syncs.filter(col("outcome") == libraries.COMPLETE)
        unfinished = syncs.filter(col("outcome").isNull())
        return union_by_name(
            filter_by_listeners(existing, syncs, "left_anti"),
            filter_by_listeners(baseline.read_near(unfinished), unfinished),
            libraries.fetched_libraries(
                warehouse.table(PAGE_BODIES).read_near(complete), complete
            ),
        )

    def process_batch(pages: DataFrame, _: int) -> None:
        warehouse.table(PAGE_BODIES).append(pages.filter(col("body").isNotNull()))
        summary_table = warehouse.table(PAGE_SUMMARIES)
        incoming = libraries.summarize_pages(pages)
        existing = filter_by_listeners(summary_table.read_near(pages), pages)
        changed = materialize(
            get_latest_finished_syncs(existing.union(incoming)).subtract(
                get_latest_finished_syncs(existing)
            )
        )
        warehouse.table(SAVED_TRACKS).update(
            changed, partial(apply_syncs, syncs=changed)
        )
        # Commit the summaries last so a batch replayed after a restart detects the same changes.
        summary_table.append(incoming)

    return start(
        parse_library_pages(responses),
        warehouse,
        SAVED_TRACKS.name,
        process_batch,
        every,
    )

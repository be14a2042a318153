"""Scheduled refresh job: load landed responses, rebuild the models and run data quality checks."""

import logging
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from playlog.execution import cached, run_concurrently
from playlog.functions.times import LOCAL_ZONE, as_local
from playlog.jobs import loading
from playlog.jobs.cursors import latest_plays
from playlog.jobs.deliveries import deliver_own_digest
from playlog.jobs.publishing import FACT, check_models, update_models
from playlog.operators import models, quality
from playlog.operators.joins import join_skewed, union_by_name
from playlog.schemas import PLAY_BATCH
from playlog.sources.csv_folders import has_new_rows, read_typed_csv
from playlog.sources.inputs import read_input, read_new_input
from playlog.sources.tables import VersionPointer
from playlog.sources.warehouse import (
    EXCLUDED_PLAYS,
    GENRES,
    PLAYS,
    SAVED_TRACKS,
    Warehouse,
)

log = logging.getLogger(__name__)

DIGEST_WEEKDAY, DIGEST_HOUR = 0, 9


@dataclass(frozen=True)
class RefreshResult:
    """Result of a refresh. Only ``batch`` and ``rejects`` are set if no models were rebuilt."""

    batch: DataFrame
    rejects: int
    models: dict[str, DataFrame] = field(default_factory=dict)
    report: DataFrame | None = None
    checks_passed: bool | None = None
    digest: DataFrame | None = None


def is_digest_run(as_of: datetime, zone: str = LOCAL_ZONE) -> bool:
    """Return whether ``as_of`` falls in the weekly digest hour (Monday 09:00 local time)."""
    local_time = as_local(as_of, zone)
    return (local_time.weekday(), local_time.hour) == (DIGEST_WEEKDAY, DIGEST_HOUR)


def refresh(
    landing: str, warehouse: Warehouse, as_of: datetime, zone: str = LOCAL_ZONE
) -> RefreshResult:
    """Incrementally load the responses in ``landing``, then rebuild and validate the models.

    Only poll and lookup files that have not been checkpointed are read, and cursors come from the
    cursor table. Without new plays, the load is skipped and only a pending rebuild is run.

    An interrupted run is recovered by the next one. Plays are merged last, so they still count as
    new after an earlier failure. The plays table also records its last merged batch, which is
    compared with the checkpoint to detect a pending rebuild.
    """
    spark = warehouse.spark
    checkpoint = VersionPointer(warehouse.spark, f"{warehouse.root}/refresh")
    processed_files = dict(checkpoint.record.get("files", {}))

    def read_new_files(feed: str) -> DataFrame:
        df, processed_files[feed] = read_new_input(
            spark, landing, feed, processed_files.get(feed, [])
        )
        return df

    polls_df = read_new_files("play_responses")
    latest_plays_df = latest_plays(warehouse)
    batch_path, reject_count = loading.extract_recent_plays(
        polls_df, latest_plays_df, warehouse, as_of
    )
    batch = read_typed_csv(spark, batch_path, PLAY_BATCH)
    if has_new_rows(spark, batch_path):
        with cached(batch):
            artist_responses_df = read_new_files("artist_responses")
            reject_count += _load_side_tables(
                landing, artist_responses_df, batch, warehouse, as_of
            )
            loading.merge_plays(batch, warehouse.table(PLAYS), last_batch=batch_path)
    if reject_count:
        log.warning("%d rejects went to %s/quarantine", reject_count, warehouse.root)

    result = RefreshResult(batch, reject_count)
    last_batch = warehouse.table(PLAYS).notes.get("last_batch")
    if last_batch == checkpoint.record.get("last_batch"):
        log.info("no new plays; tables and models stay as they are")
    else:
        rebuild = partial(_rebuild_models, result, warehouse, as_of, zone)
        result, _ = run_concurrently(spark, rebuild, lambda: latest_plays(warehouse))
    checkpoint.advance(last_batch=last_batch, files=processed_files)
    return result


def _load_side_tables(
    landing: str,
    artist_responses_df: DataFrame,
    batch: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
) -> int:
    # A library sync can span processed and new files, so read all pages for listeners in the batch.
    pages_df = read_input(
        warehouse.spark, landing, "library_responses", missing_ok=True
    )
    active_pages_df = join_skewed(
        pages_df, batch.select("listener_id").distinct(), ["listener_id"], "left_semi"
    )
    reject_counts = run_concurrently(
        warehouse.spark,
        lambda: loading.refresh_genres(artist_responses_df, warehouse, as_of),
        lambda: loading.refresh_saved_tracks(active_pages_df, warehouse),
    )
    return sum(reject_counts)


def _rebuild_models(
    loaded: RefreshResult, warehouse: Warehouse, as_of: datetime, zone: str
) -> RefreshResult:
    published_models = update_models(warehouse, as_of, zone)
    report_df = check_models(published_models, warehouse, as_of)
    checks_passed = quality.all_passed(report_df)
    digest_df = None
    if not checks_passed:
        log.warning("data checks failed; see %s", warehouse.delivered("quality_report"))
    elif is_digest_run(as_of, zone):
        digest_df = deliver_own_digest(warehouse, as_of, zone)
    return replace(
        loaded,
        models=published_models,
        report=report_df,
        checks_passed=checks_passed,
        digest=digest_df,
    )


def refresh_summary(result: RefreshResult, warehouse: Warehouse) -> DataFrame:
    """Return the new play count, table row counts and cursor for each listener with stored plays."""
    plays_df = warehouse.read(PLAYS)
    fact_df = result.models.get(FACT)
    if fact_df is None:
        activity_df = models.build_activity(plays_df, warehouse.read(EXCLUDED_PLAYS))
        fact_df = models.with_genre(activity_df, warehouse.read(GENRES))
    combined_df = union_by_name(
        result.batch.select("listener_id", lit(True).alias("is_new")),
        plays_df.select("listener_id", "played_at_utc"),
        fact_df.select(
            "listener_id", col("artist_genre").isNotNull().alias("has_genre")
        ),
        warehouse.read(SAVED_TRACKS).select("listener_id", lit(True).alias("is_saved")),
    )
    summary_df = combined_df.groupBy("listener_id").agg(
        count("is_new").alias("new_plays"),
        count("played_at_utc").alias("stored_plays"),
        F.max("played_at_utc").alias("cursor_at"),
        count("has_genre").alias("fact_rows"),
        count_if("has_genre").alias("rows_with_genre"),
        count("is_saved").alias("saved_count"),
    )
    return summary_df.filter(col("stored_plays") > 0)

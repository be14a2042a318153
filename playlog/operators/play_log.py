"""Idempotent transformations for loading plays into the play log."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, max_by, struct, when

from playlog.functions.times import epoch_seconds, time_literal
from playlog.operators.joins import join_skewed
from playlog.operators.ranking import first_per_key
from playlog.schemas import SOURCE_NATIVE, PLAY_BATCH, PLAY_KEY
from playlog.sources.slices import SLICE_COLUMN, Slices

LOOKBACK_DAYS = 90

# These columns are set on insert and never overwritten by later updates.
IMMUTABLE_COLUMNS = ["played_date_utc", "source"]


def ingest_cursor(
    plays: DataFrame,
    listeners: DataFrame,
    as_of: datetime,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the next polling cursor for each listener in ``plays`` or ``listeners``.

    The cursor is the listener's latest play time, or ``lookback_days`` before ``as_of`` if they
    have no plays. ``cursor_ms`` uses the music service's format: epoch milliseconds, truncated
    to whole seconds.
    """
    last_played_at = F.max("played_at_utc")
    first_run_start = time_literal(as_of - timedelta(days=lookback_days))
    cursor = coalesce(last_played_at, first_run_start)
    return (
        plays.select(*PLAY_KEY)
        .unionByName(listeners.select("listener_id"), allowMissingColumns=True)
        .groupBy("listener_id")
        .agg(
            cursor.alias("cursor_at"),
            (epoch_seconds(cursor) * 1000).alias("cursor_ms"),
            last_played_at.isNull().alias("is_first_run"),
        )
    )


def plays_after_cursor(batch: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return the plays strictly later than their listener's cursor."""
    joined = join_skewed(
        batch, cursors.select("listener_id", "cursor_at"), ["listener_id"]
    )
    return joined.filter(col("played_at_utc") > col("cursor_at")).drop("cursor_at")


def dedupe_polled_plays(polled_plays: DataFrame) -> DataFrame:
    """Deduplicate overlapping polls, keeping each play's first occurrence in its latest fetch."""
    order_by = [desc("last_updated_datetime_utc"), "position"]
    return first_per_key(polled_plays, PLAY_KEY, order_by).select(*PLAY_BATCH.names)


def merge_batches(records: DataFrame) -> DataFrame:
    """Merge batches into one that is equivalent to loading them in ``written_at`` order."""
    first_write = F.min(struct("written_at", "played_date_utc"))
    mutable_cols = [
        name for name in PLAY_BATCH.names if name not in (*PLAY_KEY, *IMMUTABLE_COLUMNS)
    ]
    return (
        records.groupBy(*PLAY_KEY)
        .agg(
            first_write.alias("first"),
            max_by(struct(*mutable_cols), "written_at").alias("last"),
            F.max("written_at").alias("batch_written_at"),
        )
        .select(*PLAY_KEY, "first.played_date_utc", "last.*", "batch_written_at")
    )


def conform_plays(batch: DataFrame, source: str = SOURCE_NATIVE) -> DataFrame:
    """Cast a batch to the play log's column types and add the ``source`` column."""
    cast_cols = {
        field.name: col(field.name).cast(field.dataType) for field in PLAY_BATCH
    }
    return batch.withColumns(cast_cols | {"source": lit(source)})


def get_existing_plays(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the ``target`` plays whose key is in ``batch``, without the columns it overwrites."""
    mutable_cols = set(PLAY_BATCH.names).difference(PLAY_KEY, IMMUTABLE_COLUMNS)
    return target.drop(*mutable_cols).join(batch, PLAY_KEY, "left_semi")


def upsert_plays(
    target: DataFrame,
    batch: DataFrame,
    existing: DataFrame | None = None,
    slices: Slices | None = None,
) -> DataFrame:
    """Upsert ``batch`` into ``target``. Keys must be unique within ``batch``.

    Matched rows take the batch's values, including nulls, except for immutable columns and columns
    missing from the batch. Pass the result of :func:`get_existing_plays` as ``existing`` to avoid
    repeating the lookup. If given, ``slices`` must cover the keys of both inputs and is used to
    partition the result.
    """
    incoming = conform_plays(batch)
    preserved_cols = [
        c for c in target.columns if c in IMMUTABLE_COLUMNS or c not in incoming.columns
    ]
    stored = col("_stored")

    def merge_column(name: str) -> Column:
        if name not in preserved_cols:
            return col(name)
        insert_value = col(name) if name in incoming.columns else None
        return (
            when(stored.isNotNull(), stored[name]).otherwise(insert_value).alias(name)
        )

    existing = get_existing_plays(target, batch) if existing is None else existing
    upserted = incoming.join(
        existing.select(*PLAY_KEY, struct(*preserved_cols).alias("_stored")),
        PLAY_KEY,
        "left",
    ).select(*map(merge_column, target.columns))
    if slices:
        return slices.deal_without(target, batch, plus=upserted).drop(SLICE_COLUMN)
    return target.join(batch, PLAY_KEY, "left_anti").unionByName(upserted)


def find_missing_plays(target: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the archived plays missing from ``target``, each with its ``archive_path``.

    Duplicates are resolved by keeping the first row by file path, then by ``position``. If there
    is no ``position`` column, the row values break ties.
    """
    tiebreakers = ["position"] if "position" in archive.columns else PLAY_BATCH.names
    deduped = first_per_key(archive, PLAY_KEY, ["file_path", *tiebreakers])
    missing = deduped.join(target, PLAY_KEY, "left_anti")
    return conform_plays(
        missing.select(*PLAY_BATCH.names, col("file_path").alias("archive_path"))
    )


def backfill_plays(target: DataFrame, archive: DataFrame) -> DataFrame:
    """Append missing archived plays to ``target``, leaving existing rows unchanged."""
    missing = find_missing_plays(target, archive)
    return target.unionByName(missing, allowMissingColumns=True).select(*target.columns)

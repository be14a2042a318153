"""Streaming listening metrics. Each converges to the same result as its batch report."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, sequence
from pyspark.sql.streaming import StreamingQuery

from playlog.execution import cached, materialize
from playlog.functions.times import interval_literal, time_bucket_start, time_bucket
from playlog.operators import sessions, streaks, trends
from playlog.operators.joins import join_skewed
from playlog.operators.ranking import build_descending_order, top_n
from playlog.schemas import DATE, DOUBLE, INT, LONG, PLAY_KEY, TEXT, TIME, record
from playlog.sources.responses import flatten_minimal_plays
from playlog.sources.tables import Table, TableSpec
from playlog.sources.warehouse import Warehouse
from playlog.streaming.runner import start_upsert_stream, start

TRENDING_PERIOD = timedelta(hours=24)
TRENDING_STEP = timedelta(hours=6)
TRENDING_SIZE = 20

DAILY_MINUTES = TableSpec(
    "daily_minutes",
    record(listener_id=LONG, played_date=DATE, play_count=LONG, minutes=DOUBLE),
    trends.DAY_KEY,
    "played_date",
)
STREAKS = TableSpec(
    "streaks",
    record(
        listener_id=LONG,
        streak_start=DATE,
        streak_end=DATE,
        streak_length=LONG,
        longest_streak=LONG,
        streak_count=LONG,
    ),
    ["listener_id"],
    "listener_id",
)
SESSIONS = TableSpec(
    "sessions",
    record(listener_id=LONG, started_at=TIME, last_played_at=TIME, play_count=LONG),
    ["listener_id", "started_at"],
    "last_played_at",
)
FIRST_LISTENS = TableSpec(
    "first_listens",
    record(
        listener_id=LONG,
        artist_id=TEXT,
        first_played_at=TIME,
        last_played_at=TIME,
        times_listened=LONG,
    ),
    ["listener_id", "artist_id"],
    "listener_id",
)
TRENDING_ARTISTS = TableSpec(
    "trending_artists",
    record(period_start=TIME, rank=INT, artist_id=TEXT, play_count=LONG),
    ["period_start", "rank"],
    "period_start",
)


def stream_daily_minutes(
    activity: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Aggregate a stream of counted plays into counts and minutes per listener and local day."""
    return start_upsert_stream(
        trends.daily_minutes(activity), warehouse, DAILY_MINUTES, every
    )


def stream_streaks(
    activity: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each listener's latest and longest streak from a stream of counted plays.

    The state is each listener's set of listening dates, bounded by the number of calendar days.
    Streaks are recomputed from it on every update, so a late play can merge two streaks.
    """

    def process_batch(updates: DataFrame, _: int) -> None:
        days = updates.select("listener_id", explode("days").alias("played_date"))
        recomputed = streaks.streak_summary(streaks.listening_streaks(days))
        warehouse.table(STREAKS).update(
            updates,
            lambda existing: existing.join(
                updates, "listener_id", "left_anti"
            ).unionByName(recomputed),
        )

    active_days = activity.groupBy("listener_id").agg(
        collect_set("played_date").alias("days")
    )
    return start(active_days, warehouse, STREAKS.name, process_batch, every)


def stream_sessions(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Sessionize plays from overlapping polls. A late play can merge two sessions.

    Each play is counted exactly once: Spark deduplicates the stream, and the table records the
    last committed batch ID so replayed batches are skipped.
    """

    def process_batch(plays: DataFrame, batch_id: int) -> None:
        table = warehouse.table(SESSIONS)
        if batch_id <= table.notes.get("batch", -1):
            return
        with cached(_read_mergeable_sessions(table, plays)) as mergeable:
            partitions = table.partitions_of(mergeable)
            unchanged = table.read(partitions).join(
                mergeable, SESSIONS.key, "left_anti"
            )
            merged = sessions.merge_spans(
                mergeable.unionByName(sessions.aggregate_play_spans(plays))
            )
            table.rewrite(partitions, unchanged.unionByName(merged), batch=batch_id)

    distinct_plays = flatten_minimal_plays(responses).select(*PLAY_KEY).distinct()
    return start(distinct_plays, warehouse, SESSIONS.name, process_batch, every)


def _read_mergeable_sessions(table: Table, plays: DataFrame) -> DataFrame:
    """Read the sessions within one session gap of the time range of each listener's new plays."""
    gap = interval_literal(sessions.SESSION_GAP)
    since = F.min("played_at_utc") - gap
    until = F.max("played_at_utc") + gap
    (min_partition,) = table.partitions_of(plays.agg(since.alias("last_played_at")))
    recent = table.read([name for name in table.folders if name >= min_partition])
    time_bounds = plays.groupBy("listener_id").agg(
        since.alias("since"), until.alias("until")
    )
    overlaps = (col("last_played_at") >= col("since")) & (
        col("started_at") <= col("until")
    )
    return (
        join_skewed(recent, time_bounds, ["listener_id"])
        .filter(overlaps)
        .select(*recent.columns)
    )


def stream_first_listens(
    responses: DataFrame,
    history: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Track each listener's polled artists that do not appear in their play ``history``."""
    known_artists = materialize(history.select(*FIRST_LISTENS.key).dropna().distinct())

    def process_batch(updates: DataFrame, _: int) -> None:
        with cached(
            updates.join(known_artists, FIRST_LISTENS.key, "left_anti")
        ) as new_artists:
            warehouse.table(FIRST_LISTENS).upsert(new_artists)

    listens = (
        flatten_minimal_plays(responses)
        .dropna()
        .distinct()
        .groupBy(*FIRST_LISTENS.key)
        .agg(
            F.min("played_at_utc").alias("first_played_at"),
            F.max("played_at_utc").alias("last_played_at"),
            count("*").alias("times_listened"),
        )
    )
    return start(listens, warehouse, FIRST_LISTENS.name, process_batch, every)


def stream_trending_artists(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the most played artists across all listeners per 24-hour sliding window.

    Counts only increase, so the new top N can be computed from the stored top N and updated counts.
    """
    key_cols = ["period_start", "artist_id"]

    def process_batch(updates: DataFrame, _: int) -> None:
        def rerank(existing: DataFrame) -> DataFrame:
            candidates = (
                existing.drop("rank")
                .join(updates, key_cols, "left_anti")
                .unionByName(updates)
            )
            order = build_descending_order("play_count", "artist_id")
            return top_n(candidates, ["period_start"], order, TRENDING_SIZE)

        warehouse.table(TRENDING_ARTISTS).update(updates, rerank)

    last_period = time_bucket(col("played_at_utc"), TRENDING_STEP)
    periods = sequence(
        last_period - (TRENDING_PERIOD // TRENDING_STEP - 1), last_period
    )
    counts = (
        flatten_minimal_plays(responses)
        .dropna()
        .distinct()
        .withColumn("period", explode(periods))
        .withColumn("period_start", time_bucket_start(col("period"), TRENDING_STEP))
        .groupBy(*key_cols)
        .agg(count("*").alias("play_count"))
    )
    return start(counts, warehouse, TRENDING_ARTISTS.name, process_batch, every)

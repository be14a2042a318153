"""Sessionization, skip detection and transitions between consecutive plays."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, least, lit, min_by, when

from playlog.functions.numbers import minutes
from playlog.functions.times import interval_literal, seconds_between, time_bucket
from playlog.operators.ranking import build_descending_order, top_n
from playlog.operators.sequences import assign_run_numbers, with_next_row
from playlog.schemas import SOURCE_NATIVE, PLAY_KEY

# Maximum time between the starts of consecutive plays in the same session.
SESSION_GAP = timedelta(minutes=30)
SKIP_SECONDS = 30
MAX_NEXT_TRACKS = 5


def listening_sessions(activity: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Number each listener's sessions in time order, with totals and the longest same-track run."""

    def is_same_session(previous: Column, current: Column) -> Column:
        return current["played_at_utc"] <= previous["played_at_utc"] + interval_literal(
            gap
        )

    def is_same_track(previous: Column, current: Column) -> Column:
        return current["track_id"] == previous["track_id"]

    numbered = assign_run_numbers(
        activity.select(*PLAY_KEY, "track_id", "artist_id", "song_duration_ms"),
        ["listener_id"],
        ["played_at_utc"],
        {"session_no": is_same_session, "repeat_no": is_same_track},
    )
    session_key = ["listener_id", "session_no"]
    subtotals = numbered.groupingSets(
        [[*session_key, "repeat_no", "track_id"], [*session_key, "artist_id"]],
        *session_key,
        "repeat_no",
        "track_id",
        "artist_id",
    ).agg(
        F.min("played_at_utc").alias("first_at"),
        F.max("played_at_utc").alias("last_at"),
        count("*").alias("plays"),
        F.sum("song_duration_ms").alias("duration_ms"),
    )

    def get_repeat_run_metric(name: str) -> Column:
        return when(col("repeat_no").isNotNull(), col(name))

    return subtotals.groupBy(*session_key).agg(
        F.min("first_at").alias("started_at"),
        F.max("last_at").alias("last_played_at"),
        F.sum(get_repeat_run_metric("plays")).alias("play_count"),
        count("artist_id").alias("artist_count"),
        minutes(F.sum(get_repeat_run_metric("duration_ms"))).alias("minutes"),
        min_by("track_id", "repeat_no").alias("first_track_id"),
        F.max(get_repeat_run_metric("plays")).alias("longest_repeat"),
    )


def aggregate_play_spans(plays: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate plays per listener and ``gap``-sized bucket, whose plays always share a session."""
    bucket = time_bucket(col("played_at_utc"), gap).alias("slot")
    spans = plays.groupBy("listener_id", bucket).agg(
        F.min("played_at_utc").alias("started_at"),
        F.max("played_at_utc").alias("last_played_at"),
        count("*").alias("play_count"),
    )
    return spans.drop("slot")


def merge_spans(spans: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge a listener's sessions and :func:`aggregate_play_spans` rows at most ``gap`` apart.

    A listener has at most one session and one span per ``gap`` interval, so the window partition
    size is bounded by the time range of the data.
    """
    listener_window = Window.partitionBy("listener_id").orderBy(
        "started_at", "last_played_at"
    )
    max_prior_end = F.max("last_played_at").over(
        listener_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start_flag = when(
        col("started_at") <= max_prior_end + interval_literal(gap), 0
    ).otherwise(1)
    return (
        spans.withColumn("starts", session_start_flag)
        .withColumn("session_no", F.sum("starts").over(listener_window))
        .groupBy("listener_id", "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_played_at").alias("last_played_at"),
            F.sum("play_count").alias("play_count"),
        )
        .drop("session_no")
    )


def with_time_heard(plays: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Add ``heard_share`` and ``skipped``, inferred from the time until the listener's next play.

    Both are null for a play that ends a session or has no positive duration.
    """
    elapsed_secs = seconds_between(col("played_at_utc"), col("next.played_at_utc"))
    is_measurable = col("next").isNotNull() & (col("song_duration_ms") > 0)
    duration_secs = col("song_duration_ms") / 1000
    return with_next_row(plays, ["listener_id"], "played_at_utc", gap).select(
        *plays.columns,
        when(is_measurable, least(elapsed_secs / duration_secs, lit(1.0))).alias(
            "heard_share"
        ),
        when(
            is_measurable,
            (elapsed_secs < SKIP_SECONDS) & (elapsed_secs < duration_secs),
        ).alias("skipped"),
    )


def track_skip_rates(activity: DataFrame) -> DataFrame:
    """Compute each track's skip rate and mean completion ratio from polled plays."""
    return (
        with_time_heard(activity.filter(col("source") == SOURCE_NATIVE))
        .filter(col("track_id").isNotNull() & col("heard_share").isNotNull())
        .groupBy("track_id")
        .agg(
            count("*").alias("judged_plays"),
            count_if("skipped").alias("skips"),
            (count_if("skipped") / count("*")).alias("skip_rate"),
            avg("heard_share").alias("mean_heard_share"),
        )
    )


def transitions(
    activity: DataFrame, column: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count ``source`` to ``target`` transitions between consecutive plays as ``weight``.

    ``source`` and ``target`` are different, non-null values of ``column`` within one session.
    Transitions are not counted across a play with a null value.
    """
    with_next = with_next_row(activity, ["listener_id"], "played_at_utc", gap, [column])
    return (
        with_next.select(
            col(column).alias("source"), col("next")[column].alias("target")
        )
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def track_transitions(activity: DataFrame, limit: int = MAX_NEXT_TRACKS) -> DataFrame:
    """Return each track's most frequent next tracks and their share of its outgoing transitions."""
    edges = transitions(activity, "track_id")
    totals = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    top_edges = top_n(
        edges, ["source"], build_descending_order("weight", "target"), limit
    )
    return top_edges.join(totals, "source").select(
        col("source").alias("track_id"),
        "rank",
        col("target").alias("next_track_id"),
        col("weight").alias("transitions"),
        (col("weight") / col("total")).alias("share"),
    )

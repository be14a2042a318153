"""Data quality audits for missing, duplicated and inconsistently counted plays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_size,
    bool_or,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    size,
    to_date,
    transform,
    trunc,
    when,
)

from playlog.execution import materialize
from playlog.functions.numbers import coalesce_zero
from playlog.functions.times import LOCAL_ZONE, parse_time, to_local
from playlog.operators.models import dedupe_exclusions
from playlog.operators.sequences import with_preceding_max
from playlog.schemas import PLAY_KEY, POLL_PAYLOAD
from playlog.sources.responses import (
    HTTP_OK,
    album_artist_name,
    parse_responses,
    parse_usable_polls,
)

# The music service returns at most this many plays per poll.
POLL_LIMIT = 50
POLL_KEY = ["listener_id", "fetched_at"]


def reconcile_archive(archive: DataFrame, plays: DataFrame) -> DataFrame:
    """Reconcile the archive with the play log for each listener and UTC date in the archive."""
    archive_counts = archive.groupBy(*PLAY_KEY, "song_name").agg(
        F.count("*").alias("records")
    )
    logged_plays = plays.select(*PLAY_KEY, "song_name", lit(0).alias("records"))
    title_counts = (
        archive_counts.unionByName(logged_plays)
        .repartition(*PLAY_KEY)
        .groupBy(*PLAY_KEY, "song_name")
        .agg(
            F.sum("records").alias("records"),
            bool_or(col("records") == 0).alias("in_log"),
        )
    )
    counts_per_play = title_counts.groupBy(*PLAY_KEY).agg(
        F.sum("records").alias("records"),
        bool_or("in_log").alias("in_log"),
        F.count("*").alias("titles"),
    )
    in_archive = col("records") > 0
    in_log = col("in_log")
    return (
        counts_per_play.groupBy(
            "listener_id", to_date("played_at_utc").alias("play_date")
        )
        .agg(
            F.sum("records").alias("archived_records"),
            count_if(in_archive).alias("archived_plays"),
            count_if(~in_log).alias("missing_in_log"),
            count_if(~in_archive).alias("missing_in_archive"),
            count_if(in_log & (col("titles") > 1)).alias("name_conflicts"),
        )
        .filter(col("archived_records") > 0)
    )


def reconcile_totals(
    plays: DataFrame, excluded_plays: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Reconcile each listener's raw monthly total (UTC) with the dashboard total (local time).

    Every row satisfies ``raw_plays - excluded - moved_out + moved_in = fact_plays``.
    """
    month_cols = {
        "raw_month": trunc("played_date_utc", "month"),
        "local_month": trunc(to_date(to_local("played_at_utc", zone)), "month"),
    }
    is_included = col("is_excluded").isNull()
    in_raw_month, in_local_month = (
        col(name).eqNullSafe(col("month_start")) for name in month_cols
    )
    play_months = array_distinct(
        array("raw_month", when(is_included, col("local_month")))
    )

    def count_plays_if(condition: Column) -> Column:
        return coalesce_zero(F.sum(when(condition, col("count"))))

    return (
        plays.join(dedupe_exclusions(excluded_plays), PLAY_KEY, "left")
        .withColumns(month_cols)
        .groupBy("listener_id", *month_cols, "is_excluded")
        .count()
        .withColumn("month_start", explode(play_months))
        .filter(col("month_start").isNotNull())
        .groupBy("listener_id", "month_start")
        .agg(
            count_plays_if(in_raw_month).alias("raw_plays"),
            count_plays_if(in_raw_month & ~is_included).alias("excluded"),
            count_plays_if(in_raw_month & is_included & ~in_local_month).alias(
                "moved_out"
            ),
            count_plays_if(in_local_month & is_included & ~in_raw_month).alias(
                "moved_in"
            ),
            count_plays_if(in_local_month & is_included).alias("fact_plays"),
        )
    )


def poll_gap_audit(responses: DataFrame) -> DataFrame:
    """Report each usable poll's overlap with earlier polls, late plays and possible data loss.

    A poll that reaches ``POLL_LIMIT`` with no overlap may have had older plays truncated.
    """
    play_times = transform("items", lambda item: parse_time(item["played_at"]))
    polls = materialize(
        parse_usable_polls(responses)
        .select(
            *POLL_KEY,
            size("items").cast("long").alias("item_count"),
            array_distinct(array_compact(play_times)).alias("times"),
        )
        .distinct()
    )
    # Each play is new in exactly one poll, so collect_list is bounded by the size of that poll.
    first_seen = (
        polls.select(*POLL_KEY, explode("times").alias("played_at_utc"))
        .groupBy(*PLAY_KEY)
        .agg(F.min("fetched_at").alias("fetched_at"))
        .groupBy(*POLL_KEY)
        .agg(collect_list("played_at_utc").alias("new_times"))
    )
    polls_with_watermark = with_preceding_max(
        polls.withColumn("newest", array_max("times")),
        "newest_earlier",
        ["listener_id"],
        "fetched_at",
        "newest",
    )
    new_count = coalesce_zero(array_size("new_times")).cast("long")
    late_times = F.filter("new_times", lambda time: time < col("newest_earlier"))
    seen_count = size("times") - new_count
    return polls_with_watermark.join(first_seen, POLL_KEY, "left").select(
        *POLL_KEY,
        "item_count",
        seen_count.alias("seen_plays"),
        new_count.alias("new_plays"),
        coalesce_zero(array_size(late_times)).cast("long").alias("late_plays"),
        ((col("item_count") >= POLL_LIMIT) & (seen_count == 0)).alias("possible_gap"),
    )


def poll_health(responses: DataFrame) -> DataFrame:
    """Return per-poll counters for failed, malformed, empty and incomplete responses."""

    def is_incomplete(item: Column) -> Column:
        is_missing_name = (
            item["track"]["name"].isNull() | album_artist_name(item).isNull()
        )
        return is_missing_name | parse_time(item["played_at"]).isNull()

    is_http_ok = col("http_status") == HTTP_OK
    is_parsed = col("body").isNotNull()
    item_count = coalesce_zero(array_size("body.items"))
    counts = {
        "responses": lit(1),
        "failed": ~is_http_ok,
        "malformed": is_http_ok & ~is_parsed,
        "idle": is_parsed & (item_count == 0),
        "item_count": item_count,
        "incomplete_items": coalesce_zero(
            array_size(F.filter("body.items", is_incomplete))
        ),
    }
    return parse_responses(responses, POLL_PAYLOAD).select(
        *POLL_KEY, *[count.cast("long").alias(name) for name, count in counts.items()]
    )

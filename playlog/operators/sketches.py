"""Approximate aggregations using mergeable, fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    trunc,
    when,
)

from playlog.execution import materialize_with_metrics
from playlog.functions.numbers import coalesce_zero
from playlog.operators.trends import daily_minutes

# 2**13 HyperLogLog registers: about 8 KB, and a standard error of about 1.2% after merging.
HLL_PRECISION = 13
ACTIVE_WINDOWS = (1, 7, 28)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_ONE_IN = 1_000
_MERGE_GROUPS = 256


def _listener_sketch() -> Column:
    return hll_sketch_agg("listener_id", HLL_PRECISION).alias("sketch")


def _estimate_cardinality(sketch: Column | str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch))


def approx_artist_audience(activity: DataFrame) -> DataFrame:
    """Count plays and estimate distinct listeners per artist and year. A null year is all time."""
    yearly_stats = (
        activity.filter(col("artist_id").isNotNull())
        .groupBy("artist_id", col("played_at_year").alias("year"))
        .agg(count("*").alias("play_count"), _listener_sketch())
    )
    return yearly_stats.groupingSets(
        [["artist_id", "year"], ["artist_id"]], "artist_id", "year"
    ).agg(
        F.sum("play_count").alias("play_count"),
        _estimate_cardinality("sketch").alias("listeners"),
    )


def daily_listener_sketches(activity: DataFrame) -> DataFrame:
    """Compute the play count and a HyperLogLog sketch of listeners for each local date."""
    by_date = activity.groupBy("played_date")
    return by_date.agg(count("*").alias("play_count"), _listener_sketch())


def active_listeners(
    sketches: DataFrame, window_days: Sequence[int] = ACTIVE_WINDOWS
) -> DataFrame:
    """Estimate distinct listeners over rolling calendar-day windows ending on each sketch date."""
    age_days = col("age")
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add("played_date", age_days).alias("played_date"))
        .agg(
            F.sum(when(age_days == 0, col("play_count"))).alias("play_count"),
            *[
                _estimate_cardinality(when(age_days < days, col("sketch"))).alias(
                    f"listeners_{days}d"
                )
                for days in window_days
            ],
        )
        .filter(col("play_count").isNotNull())
    )


def approx_minutes_quantiles(activity: DataFrame) -> DataFrame:
    """Estimate monthly quantiles of minutes per listener-day, with at most 0.01% rank error."""
    estimates = percentile_approx(
        "minutes", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        daily_minutes(activity.filter(col("song_duration_ms").isNotNull()))
        .groupBy(trunc("played_date", "month").alias("month_start"))
        .agg(
            count("*").alias("listener_days"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def approx_heavy_tracks(
    plays: DataFrame, share_denominator: int = HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Find heavy-hitter tracks with at least ``1 / share_denominator`` of all plays in one pass.

    Each task keeps a fixed-size frequent-items sketch. The sketches are merged in a fixed number
    of groups, whose counts are then summed. With 16 counters per possible heavy hitter, the count
    error is below 25% of the threshold. A cutoff at 75% of the threshold therefore includes every
    heavy hitter and excludes all tracks below 50% of the threshold.
    """
    num_counters = 16 * share_denominator
    frequent_items = expr(f"approx_top_k(track_id, {num_counters}, {num_counters})")
    summaries, totals = materialize_with_metrics(
        plays.filter(col("track_id").isNotNull())
        .select("track_id", (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(frequent_items.alias("frequent"), count("*").alias("plays")),
        plays=coalesce_zero(F.sum("plays")),
    )
    return (
        summaries.select(inline("frequent"))
        .groupBy(col("item").alias("track_id"))
        .agg(F.sum("count").alias("estimated_plays"))
        .filter(col("estimated_plays") >= 0.75 * totals["plays"] / share_denominator)
        .withColumn("total_plays", lit(totals["plays"]).cast("long"))
    )

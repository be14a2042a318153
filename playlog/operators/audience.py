"""Reports across all listeners: charts, genre shares, rollups and retention."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    inline,
    lag,
    lit,
    map_from_entries,
    sequence,
    struct,
    trunc,
    try_element_at,
    when,
)

from playlog.execution import materialize
from playlog.functions.numbers import minutes, coalesce_zero
from playlog.functions.text import null_if_empty
from playlog.functions.times import LOCAL_ZONE, as_local, month_index, time_literal
from playlog.operators.joins import join_skewed
from playlog.operators.ranking import first_per_key, build_descending_order, top_n
from playlog.schemas import SOURCE_NATIVE

CHART_SIZE = 20

ROLLUP_DIMENSIONS = ["year", "month", "genre"]
ROLLUP_LEVELS = {
    "all": [],
    "year": ["year"],
    "year_month": ["year", "month"],
    "genre": ["genre"],
    "year_genre": ["year", "genre"],
    "year_month_genre": ["year", "month", "genre"],
}


def monthly_genre_share(fact: DataFrame) -> DataFrame:
    """Compute each genre's share of monthly plays, per listener and across all listeners.

    Plays without a genre are grouped under a null genre.
    """
    listener_keys = ["listener_id", "month_start"]
    genre_keys = ["month_start", "genre"]
    counts = fact.groupBy(
        "listener_id",
        trunc("played_date", "month").alias("month_start"),
        null_if_empty(col("artist_genre")).alias("genre"),
    ).agg(count("*").alias("play_count"))

    def with_share(df: DataFrame, name: str, keys: list[str]) -> DataFrame:
        totals = df.groupBy(*keys).agg(F.sum("play_count").alias(name))
        return join_skewed(df, totals, keys).withColumn(
            name, col("play_count") / col(name)
        )

    overall_counts = counts.groupBy(*genre_keys).agg(
        F.sum("play_count").alias("play_count")
    )
    overall_shares = with_share(overall_counts, "overall_share", ["month_start"]).drop(
        "play_count"
    )
    return join_skewed(
        with_share(counts, "share", listener_keys), overall_shares, genre_keys
    )


def listening_rollup(fact: DataFrame) -> DataFrame:
    """Aggregate plays, minutes and exact distinct listener and track counts at every rollup level.

    Plays are pre-aggregated per listener and per track at the finest grain. Only those aggregates,
    not the raw plays, are exploded across the six levels.
    """
    id_cols = ["listener_id", "track_id"]
    plays = fact.withColumns(
        {
            "year": col("played_at_year"),
            "month": col("played_at_month"),
            "genre": null_if_empty(col("artist_genre")),
        }
    )
    pre_aggregated = plays.groupingSets(
        [[*ROLLUP_DIMENSIONS, id_col] for id_col in id_cols],
        *ROLLUP_DIMENSIONS,
        *id_cols
    ).agg(count("*").alias("plays"), F.sum("song_duration_ms").alias("duration_ms"))

    def build_grouping_key(level: str) -> Column:
        dimension_cols = [
            when(lit(name in ROLLUP_LEVELS[level]), col(name)).alias(name)
            for name in ROLLUP_DIMENSIONS
        ]
        return struct(lit(level).alias("level"), *dimension_cols)

    grouping_keys = inline(
        array(*[build_grouping_key(level) for level in ROLLUP_LEVELS])
    )
    is_listener_row = col("listener_id").isNotNull()
    return (
        pre_aggregated.select(grouping_keys, *id_cols, "plays", "duration_ms")
        .groupBy("level", *ROLLUP_DIMENSIONS, *id_cols)
        .agg(F.sum("plays").alias("plays"), F.sum("duration_ms").alias("duration_ms"))
        .groupBy("level", *ROLLUP_DIMENSIONS)
        .agg(
            F.sum(when(is_listener_row, col("plays"))).alias("play_count"),
            minutes(F.sum(when(is_listener_row, col("duration_ms")))).alias("minutes"),
            count("listener_id").alias("listeners"),
            count("track_id").alias("track_count"),
        )
    )


def weekly_artist_chart(activity: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Return the top artists for each Monday-to-Sunday week, with their chart history."""
    counts = (
        activity.filter(col("artist_id").isNotNull())
        .groupBy(trunc("played_date", "week").alias("week_start"), "artist_id")
        .agg(
            count("*").alias("play_count"),
            count_distinct("listener_id").alias("listeners"),
        )
    )
    order = [desc("play_count"), desc("listeners"), "artist_id"]
    artist_window = Window.partitionBy("artist_id").orderBy("week_start")
    is_consecutive_week = (
        datediff("week_start", lag("week_start").over(artist_window)) == 7
    )
    return top_n(counts, ["week_start"], order, size).select(
        "week_start",
        "rank",
        "artist_id",
        "play_count",
        "listeners",
        when(is_consecutive_week, lag("rank").over(artist_window)).alias(
            "previous_rank"
        ),
        count("*").over(artist_window).alias("weeks_on_chart"),
        F.min("rank").over(artist_window).alias("peak_rank"),
    )


def top_fans(activity: DataFrame) -> DataFrame:
    """Rank each listener among all listeners of their most-played artist in each year.

    To avoid sorting an artist's listeners, ranks are derived from a histogram of play counts. For
    an artist with n plays, the histogram has at most about sqrt(2 * n) rows.
    """
    artist_year_keys = ["year", "artist_id"]
    counts = materialize(
        activity.filter(col("artist_id").isNotNull())
        .groupBy("listener_id", col("played_at_year").alias("year"), "artist_id")
        .agg(count("*").alias("play_count"))
    )
    artist_window = Window.partitionBy(*artist_year_keys)
    cumulative_listeners = F.sum("count").over(
        artist_window.orderBy(desc("play_count"))
    )
    ranks = (
        counts.groupBy(*artist_year_keys, "play_count")
        .count()
        .withColumn("audience", F.sum("count").over(artist_window))
        .withColumn("fan_rank", cumulative_listeners - col("count") + 1)
        .withColumn("top_percent", col("fan_rank") * 100 / col("audience"))
        .drop("count")
    )
    top_artists = first_per_key(
        counts,
        ["listener_id", "year"],
        build_descending_order("play_count", "artist_id"),
    )
    return join_skewed(top_artists, ranks, [*artist_year_keys, "play_count"])


def listener_retention(
    activity: DataFrame, as_of: datetime, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute monthly retention for each cohort of new listeners, up to ``as_of``.

    Only polled plays count, because imported history predates a listener's signup.
    """
    is_eligible = (col("source") == SOURCE_NATIVE) & (
        col("played_at_utc") <= time_literal(as_of)
    )
    cohort_age = month_index("month") - month_index("cohort_month")
    active_counts = (
        activity.filter(is_eligible)
        .select("listener_id", trunc("played_date", "month").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("listener_id"))
        )
        .groupBy("cohort_month", cohort_age.alias("month_offset"))
        .count()
    )
    counts_by_offset = map_from_entries(collect_list(struct("month_offset", "count")))
    max_offset = month_index(lit(as_local(as_of, zone).date())) - month_index(
        "cohort_month"
    )
    counts = col("by_offset")
    offset = col("month_offset")
    return (
        active_counts.groupBy("cohort_month")
        .agg(counts_by_offset.alias("by_offset"))
        .withColumn("month_offset", explode(sequence(lit(0), max_offset)))
        .select(
            "cohort_month",
            offset,
            counts[0].alias("cohort_size"),
            coalesce_zero(try_element_at(counts, offset)).alias("active_listeners"),
        )
        .withColumn("retention", col("active_listeners") / col("cohort_size"))
    )

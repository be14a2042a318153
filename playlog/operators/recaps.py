"""Per-listener recaps that aggregate over several dimensions at once.

Each recap scans the activity once. Grouping sets aggregate by day, artist, track and genre in the
same pass, and a second aggregation rolls those results up into one row.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    dayofyear,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    trunc,
    when,
)

from playlog.functions.numbers import minutes, coalesce_zero
from playlog.functions.text import null_if_empty
from playlog.functions.times import LOCAL_ZONE, as_local, get_week_start

REVISIT_DAYS = 30


def _aggregate_by_facet(
    df: DataFrame, group_cols: Sequence[str], facets: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate plays and duration per facet value. Each row has at most one non-null facet."""
    return df.groupingSets(
        [[*group_cols, facet] for facet in facets], *group_cols, *facets
    ).agg(
        count("*").alias("plays"),
        F.sum("song_duration_ms").alias("duration_ms"),
        *extra_aggs,
    )


def _top_facet_value(facet: str) -> Column:
    sort_key = struct((-col("plays")).alias("order"), facet)
    return F.min(when(col(facet).isNotNull(), sort_key))[facet]


def year_in_review(fact: DataFrame) -> DataFrame:
    """Summarize each listener's years: totals, favourites, new artists, peak day, longest streak."""
    plays = fact.withColumns(
        {"year": col("played_at_year"), "genre": null_if_empty(col("artist_genre"))}
    )
    dimension_cols = ["artist_id", "track_id", "genre"]
    facet_stats = _aggregate_by_facet(
        plays, ["listener_id", "year"], ["played_date", *dimension_cols]
    )

    # Each partition holds a listener's daily rows, or yearly rows for one artist, track or genre.
    history_window = Window.partitionBy("listener_id", *dimension_cols).orderBy(
        "year", "played_date"
    )
    day = col("played_date")
    continues_streak = (datediff(day, lag(day).over(history_window)) == 1) & (
        dayofyear(day) > 1
    )
    with_streaks = (
        facet_stats.withColumn("is_first", row_number().over(history_window) == 1)
        .withColumn("streak_start", when(continues_streak, None).otherwise(day))
        .withColumn(
            "streak", datediff(day, F.max("streak_start").over(history_window)) + 1
        )
    )
    return with_streaks.groupBy("listener_id", "year").agg(
        F.sum(when(day.isNotNull(), col("plays"))).alias("play_count"),
        minutes(F.sum(when(day.isNotNull(), col("duration_ms")))).alias("minutes"),
        count(day).alias("active_days"),
        count("artist_id").alias("artist_count"),
        count(when(col("is_first"), col("artist_id"))).alias("new_artists"),
        _top_facet_value("artist_id").alias("top_artist_id"),
        _top_facet_value("track_id").alias("top_track_id"),
        _top_facet_value("genre").alias("top_genre"),
        _top_facet_value("played_date").alias("busiest_date"),
        F.max("streak").cast("long").alias("longest_streak"),
    )


def headline_metrics(
    fact: DataFrame, as_of: datetime, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute week-to-date, month-to-date, year-to-date and all-time dashboard metrics.

    All four periods end today, so an item was played in a period if and only if its latest play
    falls in that period. One aggregation therefore covers all four.
    """
    today = as_local(as_of, zone).date()
    period_starts = {
        "week": get_week_start(today),
        "month": today.replace(day=1),
        "year": today.replace(month=1, day=1),
        "all_time": None,
    }
    distinct_count_aliases = {
        "day": "active_days",
        "track_id": "track_count",
        "artist_id": "artist_count",
        "album_id": "album_count",
        "genre": "genre_count",
    }
    non_future_date = when(col("played_date") <= today, col("played_date"))
    plays = fact.withColumns(
        {"day": non_future_date, "genre": null_if_empty(col("artist_genre"))}
    )
    last_day = F.max(non_future_date).alias("last_day")
    facet_stats = _aggregate_by_facet(
        plays, ["listener_id"], list(distinct_count_aliases), last_day
    )

    def build_period_metrics(period: str, start: date | None) -> Column:
        in_period = col("last_day") >= start if start else col("last_day").isNotNull()
        is_day_in_period = in_period & col("day").isNotNull()
        return struct(
            lit(period).alias("period"),
            coalesce_zero(F.sum(when(is_day_in_period, col("plays")))).alias(
                "play_count"
            ),
            minutes(
                coalesce_zero(F.sum(when(is_day_in_period, col("duration_ms"))))
            ).alias("minutes"),
            *[
                count_if(in_period & col(facet).isNotNull()).alias(name)
                for facet, name in distinct_count_aliases.items()
            ],
        )

    period_metrics = array(
        *[
            build_period_metrics(period, start)
            for period, start in period_starts.items()
        ]
    )
    listener_metrics = facet_stats.groupBy("listener_id").agg(
        period_metrics.alias("periods")
    )
    return listener_metrics.select("listener_id", inline("periods"))


def discovery_history(
    activity: DataFrame, revisit_days: int = REVISIT_DAYS
) -> DataFrame:
    """Count distinct, new, revisited and cumulative artists per listener and month."""
    artist_window = Window.partitionBy("listener_id", "artist_id").orderBy(
        "played_date"
    )
    month = trunc("played_date", "month")
    is_new = col("previous_date").isNull()
    is_first_in_month = is_new | (col("previous_date") < month)
    is_revisited = datediff("next_date", "played_date") <= revisit_days
    listener_window = Window.partitionBy("listener_id").orderBy("month_start")
    return (
        activity.filter(col("artist_id").isNotNull())
        .select("listener_id", "artist_id", "played_date")
        .distinct()
        .withColumn("previous_date", lag("played_date").over(artist_window))
        .withColumn("next_date", lead("played_date").over(artist_window))
        .groupBy("listener_id", month.alias("month_start"))
        .agg(
            count_if(is_first_in_month).alias("artist_count"),
            count_if(is_new).alias("new_artists"),
            count_if(is_new & is_revisited).alias("revisited_artists"),
        )
        .withColumn("known_artists", F.sum("new_artists").over(listener_window))
    )

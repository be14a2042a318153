"""Daily, weekly and quarterly trends in listening minutes per listener.

Plays are aggregated by day or quarter first, so each listener's window partition holds at most
one row per calendar day.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    datediff,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    rint,
    sequence,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    year,
)

from playlog.functions.numbers import (
    MS_PER_MINUTE,
    hundredths,
    minutes,
    coalesce_zero,
    percent_change,
)
from playlog.functions.times import month_index

DAY_KEY = ["listener_id", "played_date"]
WEEK_DAYS = 7


def _listening_day_window() -> WindowSpec:
    return Window.partitionBy("listener_id").orderBy("played_date")


def daily_minutes(activity: DataFrame) -> DataFrame:
    """Aggregate plays and duration by listener and local date; all-null durations sum to null."""
    return (
        activity.groupBy(*DAY_KEY)
        .agg(
            count("*").alias("play_count"),
            F.sum("song_duration_ms").alias("duration_ms"),
        )
        .withColumn("minutes", minutes(col("duration_ms")))
    )


def day_over_day(daily: DataFrame) -> DataFrame:
    """Add the change since the previous listening day, regardless of any gap between the dates."""
    current_ms = col("duration_ms")
    previous_ms = col("_previous")
    return daily.withColumn(
        "_previous", lag(current_ms).over(_listening_day_window())
    ).select(
        *daily.columns,
        minutes(previous_ms).alias("previous_minutes"),
        minutes(current_ms - previous_ms).alias("change_in_mins"),
        percent_change(current_ms, previous_ms).alias("pct_change"),
    )


def rolling_average(daily: DataFrame, window_size: int = WEEK_DAYS) -> DataFrame:
    """Add the average minutes over the last ``window_size`` listening days, to two decimals."""
    window = _listening_day_window().rowsBetween(1 - window_size, Window.currentRow)
    totals = {
        "_ms": F.sum("duration_ms").over(window),
        "_days": count("duration_ms").over(window),
    }
    mean = hundredths(col("_ms"), col("_days") * MS_PER_MINUTE) / 100
    return daily.withColumns(totals).select(
        *daily.columns, mean.alias("rolling_minutes")
    )


def rolling_change(rolling: DataFrame) -> DataFrame:
    """Add the change in the rounded rolling average since the previous listening day."""
    mean = rint(col("rolling_minutes") * 100).cast("long")
    previous_mean = col("_previous")
    return rolling.withColumn(
        "_previous", lag(mean).over(_listening_day_window())
    ).select(
        *rolling.columns,
        ((mean - previous_mean) / 100).alias("rolling_change_in_mins"),
        percent_change(mean, previous_mean).alias("rolling_pct_change"),
    )


def listening_trends(activity: DataFrame) -> DataFrame:
    """Return two rows per listening day: minutes and rolling average, each with its change."""

    def build_trend_struct(
        granularity: str, total_col: str, change_col: str, pct_col: str
    ) -> Column:
        return struct(
            lit(granularity).alias("granularity"),
            col("played_date").alias("period_start_date"),
            col(total_col).alias("total_listening_mins"),
            col(change_col).alias("change_in_mins"),
            col(pct_col).alias("pct_change"),
        )

    trend_structs = array(
        build_trend_struct("daily", "minutes", "change_in_mins", "pct_change"),
        build_trend_struct(
            "rolling_7day",
            "rolling_minutes",
            "rolling_change_in_mins",
            "rolling_pct_change",
        ),
    )
    daily_metrics = rolling_change(
        rolling_average(day_over_day(daily_minutes(activity)))
    )
    return daily_metrics.select("listener_id", inline(trend_structs))


def week_over_week(activity: DataFrame) -> DataFrame:
    """Compare minutes in each non-empty window of seven calendar days with the previous seven."""
    days_until_next = datediff(
        lead("played_date").over(_listening_day_window()), "played_date"
    )
    is_listening_day = col("days_since") == 0
    # Fill in the inactive dates after each listening day whose trailing week still includes it.
    calendar = (
        daily_minutes(activity)
        .withColumn("covers", least(days_until_next, lit(WEEK_DAYS)))
        .withColumn("days_since", explode(sequence(lit(0), col("covers") - 1)))
        .select(
            "listener_id",
            (unix_date("played_date") + col("days_since")).alias("day"),
            when(is_listening_day, coalesce_zero("duration_ms")).alias("duration_ms"),
        )
    )
    day_window = Window.partitionBy("listener_id").orderBy("day")
    current_week = day_window.rangeBetween(1 - WEEK_DAYS, 0)
    previous_week = day_window.rangeBetween(1 - 2 * WEEK_DAYS, -WEEK_DAYS)
    change_ms = col("current") - col("previous")
    return calendar.select(
        "listener_id",
        date_from_unix_date("day").alias("end_date"),
        count("duration_ms").over(current_week).alias("active_days"),
        F.sum("duration_ms").over(current_week).alias("current"),
        coalesce_zero(F.sum("duration_ms").over(previous_week)).alias("previous"),
    ).select(
        "listener_id",
        "end_date",
        "active_days",
        minutes(col("current")).alias("minutes"),
        minutes(col("previous")).alias("previous_minutes"),
        minutes(change_ms).alias("change_in_mins"),
        try_divide(change_ms * 100.0, "previous").alias("pct_change"),
    )


def quarterly_trend(activity: DataFrame) -> DataFrame:
    """Aggregate by listener and quarter, with prior-quarter, year-ago and year-to-date minutes."""
    quarterly_totals = activity.groupBy(
        "listener_id", trunc("played_date", "quarter").alias("quarter_start")
    ).agg(
        count("*").alias("play_count"),
        count_distinct("artist_id").alias("artist_count"),
        coalesce_zero(F.sum("song_duration_ms")).alias("duration_ms"),
    )
    month_window = Window.orderBy(month_index("quarter_start"))

    def lag_minutes(months: int) -> Column:
        lag_window = month_window.partitionBy("listener_id").rangeBetween(
            -months, -months
        )
        return minutes(F.sum("duration_ms").over(lag_window))

    ytd_window = month_window.partitionBy("listener_id", year("quarter_start"))
    return (
        quarterly_totals.withColumn("minutes", minutes(col("duration_ms")))
        .withColumns(
            {
                "previous_quarter_minutes": lag_minutes(3),
                "year_ago_minutes": lag_minutes(12),
            }
        )
        .withColumn(
            "year_to_date_minutes", minutes(F.sum("duration_ms").over(ytd_window))
        )
        .drop("duration_ms")
    )

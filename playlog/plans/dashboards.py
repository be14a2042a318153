"""Dashboard queries, per listener and across all listeners."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playlog.functions.times import time_literal
from playlog.jobs.daily_totals import DAILY_TOTALS, refresh_days
from playlog.operators import audience, models, recaps, reports, streaks, trends
from playlog.plans.common import (
    AS_OF,
    read_activity,
    read_fact,
    create_scratch_warehouse,
)
from playlog.schemas import PLAY_KEY
from playlog.sources.inputs import read_input


def recently_listened(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listening history: non-excluded plays with local time, genre and minutes."""
    return reports.recently_listened(read_fact(spark, folder))


def hour_of_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listener's heat map of minutes by local weekday and hour."""
    return reports.hour_of_week(read_activity(spark, folder))


def song_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return all-time play counts per listener and song."""
    return reports.song_stats(read_fact(spark, folder))


def artist_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return all-time play counts per listener and artist."""
    return reports.artist_stats(read_activity(spark, folder))


def most_listened(spark: SparkSession, folder: str) -> DataFrame:
    """Return all-time play counts per listener and song, joined with the artist's counts."""
    return reports.most_listened(song_stats(spark, folder), artist_stats(spark, folder))


def month_artists(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the artists each listener played in the month of ``as_of``."""
    return reports.month_artists(read_activity(spark, folder), as_of)


def new_discoveries(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the artists each listener first played in the month of ``as_of``."""
    return reports.new_discoveries(read_activity(spark, folder), as_of)


def daily_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate plays and minutes by listener and local date."""
    return trends.daily_minutes(read_activity(spark, folder))


def day_over_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily minutes with the change since the previous listening day."""
    return trends.day_over_day(daily_minutes(spark, folder))


def rolling_average(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily minutes with a rolling average over the last seven listening days."""
    return trends.rolling_average(daily_minutes(spark, folder))


def rolling_change(spark: SparkSession, folder: str) -> DataFrame:
    """Return rolling average minutes with the change since the previous listening day."""
    return trends.rolling_change(rolling_average(spark, folder))


def listening_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily and rolling average minutes per listener as two series, each with its change."""
    return trends.listening_trends(read_activity(spark, folder))


def week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each listener's minutes over seven calendar days with the previous seven."""
    return trends.week_over_week(read_activity(spark, folder))


def quarterly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return quarterly totals per listener with prior-quarter and year-ago minutes."""
    return trends.quarterly_trend(read_activity(spark, folder))


def incremental_daily_minutes(
    spark: SparkSession, folder: str, built_at: datetime = datetime(2025, 4, 1)
) -> DataFrame:
    """Build daily totals as of ``built_at``, then apply later loads and exclusions incrementally."""
    plays, excluded = (
        read_input(spark, folder, name) for name in ("plays", "excluded_plays")
    )
    in_initial_load = (
        col("last_updated_datetime_utc") < time_literal(built_at)
    ).eqNullSafe(True)
    plays_to_remove = plays.join(
        models.dedupe_exclusions(excluded), PLAY_KEY, "left_semi"
    )
    warehouse = create_scratch_warehouse(spark, folder)
    refresh_days(
        warehouse,
        1,
        changed=plays.filter(in_initial_load),
        plays=plays.filter(in_initial_load),
    )
    refresh_days(warehouse, 2, changed=plays.filter(~in_initial_load), plays=plays)
    refresh_days(
        warehouse, 3, changed=plays_to_remove, plays=models.stg_songs(plays, excluded)
    )
    return warehouse.read(DAILY_TOTALS)


def listening_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return all streaks of consecutive listening days."""
    return streaks.listening_streaks(read_activity(spark, folder))


def latest_streak(spark: SparkSession, folder: str) -> DataFrame:
    """Return the streak ending on each listener's most recent listening day."""
    return streaks.latest_streak(listening_streaks(spark, folder))


def headline_metrics(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each listener's headline metrics for the current week, month, year and all time."""
    return recaps.headline_metrics(read_fact(spark, folder), as_of)


def year_in_review(spark: SparkSession, folder: str) -> DataFrame:
    """Return a recap per listener and year."""
    return recaps.year_in_review(read_fact(spark, folder))


def discovery_history(spark: SparkSession, folder: str) -> DataFrame:
    """Count the artists each listener discovered per month and how many they returned to."""
    return recaps.discovery_history(read_activity(spark, folder))


def monthly_genre_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listener's monthly genre shares alongside the shares across all listeners."""
    return audience.monthly_genre_share(read_fact(spark, folder))


def listening_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return plays, minutes and exact listener counts by year, month and genre, with subtotals."""
    return audience.listening_rollup(read_fact(spark, folder))


def weekly_artist_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top artists per week across all listeners."""
    return audience.weekly_artist_chart(read_activity(spark, folder))


def top_fans(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each listener among all listeners of their top artist of the year."""
    return audience.top_fans(read_activity(spark, folder))


def listener_retention(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute retention in later months for each monthly cohort of new listeners."""
    return audience.listener_retention(read_activity(spark, folder), as_of)

"""Streaks of consecutive listening days. Windows process at most one row per listener and date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lag, max_by, when


def listening_streaks(activity: DataFrame) -> DataFrame:
    """Return all streaks of consecutive local dates with a play, numbered from 1 per listener."""
    listener_window = Window.partitionBy("listener_id").orderBy("played_date")
    continues_streak = (
        datediff("played_date", lag("played_date").over(listener_window)) == 1
    )
    return (
        activity.select("listener_id", "played_date")
        .distinct()
        .withColumn("starts", when(continues_streak, 0).otherwise(1))
        .withColumn("streak_group", F.sum("starts").over(listener_window))
        .groupBy("listener_id", "streak_group")
        .agg(
            F.min("played_date").alias("streak_start"),
            F.max("played_date").alias("streak_end"),
            count("*").alias("streak_length"),
        )
    )


def streak_summary(streaks: DataFrame) -> DataFrame:
    """Return each listener's latest streak, longest streak length and streak count."""
    return streaks.groupBy("listener_id").agg(
        F.max("streak_start").alias("streak_start"),
        F.max("streak_end").alias("streak_end"),
        max_by("streak_length", "streak_group").alias("streak_length"),
        F.max("streak_length").alias("longest_streak"),
        F.max("streak_group").alias("streak_count"),
    )


def latest_streak(streaks: DataFrame) -> DataFrame:
    """Return each listener's most recent streak, even if it is no longer active."""
    return streak_summary(streaks).select(
        "listener_id",
        col("streak_count").alias("streak_group"),
        "streak_start",
        "streak_end",
        "streak_length",
    )

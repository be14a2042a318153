"""Predict which plays to exclude, using manually flagged plays as labels."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lag,
    lead,
    log,
    row_number,
    to_date,
    when,
)

from playlog.execution import materialize
from playlog.functions.times import (
    LOCAL_ZONE,
    epoch_seconds,
    interval_literal,
    time_literal,
    to_local,
)
from playlog.learning.linear import fit_logistic_regression
from playlog.operators.models import dedupe_exclusions
from playlog.operators.sessions import SESSION_GAP
from playlog.schemas import SOURCE_NATIVE, PLAY_KEY

_FULL_PLAY_TOLERANCE_SECONDS = 5


def predict_excluded_plays(
    plays: DataFrame,
    excluded_plays: DataFrame,
    cutoff: datetime,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Score polled plays at or after ``cutoff`` with a model trained on earlier exclusion flags.

    The features detect autoplay from the hour of day and long sessions of fully played tracks.
    """
    examples = materialize(
        _build_features(plays.filter(col("source") == SOURCE_NATIVE), zone)
        .join(dedupe_exclusions(excluded_plays), PLAY_KEY, "left")
        .fillna({"is_excluded": False})
    )
    features = [
        *[col("hour") == hour for hour in range(1, 24)],
        log("plays_before"),
        log("plays_after"),
        col("played_through"),
        col("played_through_share"),
    ]
    is_training = col("played_at_utc") < time_literal(cutoff)
    score = fit_logistic_regression(
        examples.filter(is_training), features, col("is_excluded")
    )
    return examples.filter(~is_training).select(
        *PLAY_KEY, "is_excluded", score.alias("score")
    )


def _build_features(plays: DataFrame, zone: str) -> DataFrame:
    """Build session features for each play, windowed by listener and night (local noon to noon)."""
    local_time = to_local("played_at_utc", zone)
    plays_with_time = plays.withColumns(
        {
            "hour": F.hour(local_time),
            "night": to_date(local_time - interval_literal(timedelta(hours=12))),
            "second": epoch_seconds(col("played_at_utc")),
        }
    )
    night_window = Window.partitionBy("listener_id", "night").orderBy("played_at_utc")
    session_window = Window.partitionBy("listener_id", "night", "stretch")
    epoch_secs = col("second")
    gap_secs = (
        lead(epoch_secs).over(night_window)
        - epoch_secs
        - col("song_duration_ms") / 1000
    )
    is_new_session = (
        epoch_secs - lag(epoch_secs).over(night_window) > SESSION_GAP.total_seconds()
    )
    position = row_number().over(session_window.orderBy("played_at_utc"))
    return (
        plays_with_time.withColumn(
            "played_through",
            _indicator(F.abs(gap_secs) <= _FULL_PLAY_TOLERANCE_SECONDS),
        )
        .withColumn("stretch", F.sum(_indicator(is_new_session)).over(night_window))
        .select(
            *PLAY_KEY,
            "hour",
            "played_through",
            position.alias("plays_before"),
            (count("*").over(session_window) - position + 1).alias("plays_after"),
            avg("played_through").over(session_window).alias("played_through_share"),
        )
    )


def _indicator(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)

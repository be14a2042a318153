"""Predict whether a listener will save a track from their play history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, log

from playlog.execution import materialize, materialize_with_metrics
from playlog.functions.numbers import coalesce_zero
from playlog.functions.times import time_literal
from playlog.learning.linear import fit_logistic_regression
from playlog.operators.joins import join_skewed
from playlog.operators.sessions import with_time_heard
from playlog.schemas import SOURCE_NATIVE, SAVED_TRACK_KEY

# Pseudo-count used to smooth each save rate towards the overall rate.
_PRIOR_EXAMPLES = 5


def predict_saved_tracks(
    activity: DataFrame, saved_tracks: DataFrame, cutoff: datetime
) -> DataFrame:
    """Score tracks a listener first played at or after ``cutoff``, training on earlier ones.

    Features cover play count, play completion, and the per-listener and per-track save rates.
    Both save rates are computed from the training examples only.
    """
    labels = saved_tracks.select(*SAVED_TRACK_KEY, lit(True).alias("is_saved"))
    is_training = col("is_past")
    is_saved = col("is_saved")
    listener_tracks, metrics = materialize_with_metrics(
        with_time_heard(activity.filter(col("source") == SOURCE_NATIVE))
        .filter(col("track_id").isNotNull())
        .groupBy(*SAVED_TRACK_KEY)
        .agg(
            (F.min("played_at_utc") < time_literal(cutoff)).alias("is_past"),
            count("*").alias("play_count"),
            count_if("skipped").alias("skips"),
            coalesce(avg("heard_share"), lit(1.0)).alias("heard_share"),
        )
        .join(labels, SAVED_TRACK_KEY, "left")
        .fillna({"is_saved": False}),
        rate=(count_if(is_training & is_saved) + 1) / (count_if(is_training) + 2),
    )

    examples = listener_tracks
    for key_col in SAVED_TRACK_KEY:
        history = listener_tracks.filter(is_training).groupBy(key_col)
        history = history.agg(
            count("*").alias("tried"), count_if(is_saved).alias("liked")
        )
        examples = (
            join_skewed(examples, history, [key_col], "left")
            .withColumn(f"{key_col}_odds", _leave_one_out_log_odds(metrics["rate"]))
            .drop("tried", "liked")
        )
    examples = materialize(examples)

    features = [
        log("play_count"),
        col("play_count") > 1,
        col("skips") / col("play_count"),
        col("heard_share"),
        *[col(f"{key_col}_odds") for key_col in SAVED_TRACK_KEY],
    ]
    score = fit_logistic_regression(
        examples.filter(is_training), features, is_saved
    ).alias("score")
    return examples.filter(~is_training).select(
        *SAVED_TRACK_KEY, "play_count", is_saved, score
    )


def _leave_one_out_log_odds(overall_rate: float) -> Column:
    """Return the smoothed log-odds of a save, excluding the current row to avoid target leakage."""
    self_count = col("is_past").cast("int")
    save_count = coalesce_zero("liked") - self_count * col("is_saved").cast("int")
    rate = (save_count + _PRIOR_EXAMPLES * overall_rate) / (
        coalesce_zero("tried") - self_count + _PRIOR_EXAMPLES
    )
    return log(rate / (1 - rate))

"""Forecast weekly play counts per listener."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from playlog.execution import materialize_with_metrics
from playlog.functions.numbers import coalesce_zero
from playlog.learning.linear import REGULARIZATION, fit_ridge_regression

HISTORY_WEEKS = 8
# Strength of the shrinkage towards the moving average, as an equivalent number of examples.
PRIOR_EXAMPLES = 50


def forecast_listening(activity: DataFrame, week_start: date) -> DataFrame:
    """Forecast plays in the seven days from ``week_start`` for listeners active in preceding weeks.

    A single ridge regression, trained on all listeners and earlier weeks, predicts a week's
    deviation from the mean of the previous eight. With less training data, the forecast shrinks
    further towards that mean.
    """
    week_end = week_start + timedelta(days=6)
    weeks_ago = floor(datediff(lit(week_end), "played_date") / 7).alias("weeks_ago")
    lags = sequence(lit(0), least("weeks_ago", lit(HISTORY_WEEKS)))
    is_training = col("weeks_ago") > 0

    def sum_plays_at_lag(lag: int) -> Column:
        return coalesce_zero(F.sum(when(col("lag") == lag, col("count")))).alias(
            f"lag_{lag}"
        )

    examples, metrics = materialize_with_metrics(
        activity.filter(col("played_date") <= week_end)
        .groupBy("listener_id", weeks_ago)
        .count()
        .withColumn("lag", explode(lags))
        .groupBy("listener_id", (col("weeks_ago") - col("lag")).alias("weeks_ago"))
        .agg(
            *map(sum_plays_at_lag, range(HISTORY_WEEKS + 1)),
            F.max("lag").alias("longest_lag"),
        )
        .filter(col("longest_lag") > 0),
        past=count_if(is_training),
    )

    actual, *lag_features = (col(f"lag_{lag}") for lag in range(HISTORY_WEEKS + 1))
    forecast = mean = sum(lag_features) / HISTORY_WEEKS
    if metrics["past"]:
        # Heavy listeners have higher variance; a few of them would dominate an unweighted fit.
        weight = 1 / (1 + mean)
        reg_param = REGULARIZATION + PRIOR_EXAMPLES / metrics["past"]
        training_set = examples.filter(is_training)
        forecast += fit_ridge_regression(
            training_set, lag_features, actual - mean, weight, reg_param
        )
    return examples.filter(~is_training).select(
        "listener_id",
        lag_features[0].alias("previous_plays"),
        actual.alias("actual_plays"),
        greatest(forecast, lit(0.0)).alias("forecast_plays"),
    )

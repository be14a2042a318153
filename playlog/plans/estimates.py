"""Approximations of cross-listener metrics that are too expensive to compute exactly."""

from pyspark.sql import DataFrame, SparkSession

from playlog.graphs.similar_listeners import similar_listeners
from playlog.operators import sketches
from playlog.plans.common import read_activity, create_scratch_warehouse
from playlog.sources.inputs import read_input


def approx_artist_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct listeners per artist, by year and over all time."""
    return sketches.approx_artist_audience(read_activity(spark, folder))


def approx_active_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, weekly and four-week active listeners from stored daily sketches."""
    daily_sketches = sketches.daily_listener_sketches(read_activity(spark, folder))
    stored_sketches = create_scratch_warehouse(spark, folder).deliver_rows(
        "daily_listeners", daily_sketches
    )
    return sketches.active_listeners(stored_sketches)


def approx_minutes_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of daily listening minutes for each month."""
    return sketches.approx_minutes_quantiles(read_activity(spark, folder))


def approx_heavy_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: tracks that account for at least 0.1% of all plays."""
    return sketches.approx_heavy_tracks(read_input(spark, folder, "plays"))


def approx_similar_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Find listener pairs with similar artist sets, avoiding an all-pairs comparison."""
    return similar_listeners(read_activity(spark, folder))

"""Queries that build, publish and validate the staging and analytical models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playlog.execution import materialize, new_scratch_path
from playlog.jobs import publishing
from playlog.operators import models, quality, trends
from playlog.plans.common import AS_OF, read_activity, create_scratch_warehouse
from playlog.schemas import SOURCE_NATIVE, PLAY_KEY
from playlog.sources.inputs import read_input
from playlog.sources.warehouse import BASE_TABLES


def stg_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Build the staging model of non-excluded plays."""
    plays, excluded = (
        read_input(spark, folder, name) for name in ("plays", "excluded_plays")
    )
    return models.stg_songs(plays, excluded)


def stg_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Build the staging model for the artist table."""
    return models.stg_genres(read_input(spark, folder, "genres"))


def stg_saved_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Build the staging model for saved tracks."""
    return models.stg_saved_tracks(read_input(spark, folder, "saved_tracks"))


def dim_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Return non-excluded plays with timestamps in the local time zone."""
    return models.dim_songs(stg_songs(spark, folder))


def dim_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Return the artist table with its load timestamp in the local time zone."""
    return models.dim_genres(stg_genres(spark, folder))


def listening_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table: non-excluded plays with local time, date parts, minutes and genre."""
    return models.listening_activity(
        dim_songs(spark, folder), dim_genres(spark, folder)
    )


def publish_models(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish the seven model tables and five reporting views, and list them with their sizes."""
    sources = {spec.name: read_input(spark, folder, spec.name) for spec in BASE_TABLES}
    published = publishing.publish_models(
        sources, create_scratch_warehouse(spark, folder), as_of
    )
    return publishing.model_inventory(published)


def dashboard_catalog(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Read reporting view totals from a separate dashboard session, before and after exclusions.

    The models are published twice, first without exclusions, and the views are read each time.
    """
    sources = {spec.name: read_input(spark, folder, spec.name) for spec in BASE_TABLES}
    unfiltered_sources = sources | {
        "excluded_plays": sources["excluded_plays"].limit(0)
    }
    warehouse = create_scratch_warehouse(spark, folder)
    dashboard_session = spark.newSession()
    totals_path = new_scratch_path(spark, "readings")
    for build_number, tables in enumerate([unfiltered_sources, sources], start=1):
        publishing.publish_models(tables, warehouse, as_of)
        totals = publishing.view_totals(dashboard_session).select(
            lit(build_number).alias("build"), "*"
        )
        totals.write.mode("append").parquet(totals_path)
    return spark.read.parquet(totals_path)


def quality_report(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rebuild the models without publishing them and count failures for all 24 quality checks."""
    placeholder_cols = dict.fromkeys(
        ["album_art_link", "album_id", "track_id"], lit("")
    )
    songs = materialize(dim_songs(spark, folder).withColumns(placeholder_cols))
    genres = dim_genres(spark, folder)
    activity = models.with_calendar(songs)
    fact = models.listening_activity(songs, genres)
    rebuilt_models = {
        "dim_songs": songs,
        "dim_genres": genres,
        publishing.FACT: fact,
        publishing.TRENDS: trends.listening_trends(activity),
        **publishing.reporting_models(fact, activity, as_of),
    }
    return quality.quality_report(rebuilt_models, as_of)


def quality_violations(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the plays that fail the fact table's quality checks."""
    return quality.quality_violations(read_activity(spark, folder), as_of)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate (listener, local timestamp) keys among non-excluded plays."""
    return quality.check_unique(
        dim_songs(spark, folder), ["listener_id", "played_at_ct"]
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return non-excluded polled plays with a null song name, artist name or duration."""
    required_cols = ["song_name", "artist_name", "song_duration_ms"]
    return quality.check_not_null(
        stg_songs(spark, folder), required_cols, col("source") == SOURCE_NATIVE
    )


def check_positive_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Return non-excluded plays with a zero or negative duration."""
    return quality.check_positive_duration(stg_songs(spark, folder))


def check_not_future(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return non-excluded plays with a timestamp after ``as_of``."""
    return quality.check_not_future(stg_songs(spark, folder), as_of)


def enforce_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the play log, enforcing a unique, non-null key and a non-null source."""
    return quality.enforce_key(
        read_input(spark, folder, "plays"), PLAY_KEY, required=["source"]
    )

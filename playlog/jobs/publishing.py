"""Rebuild the twelve models and register them in the Spark catalog.

The three play-level tables are partitioned like the play log and sorted by time. A rebuild writes
to a new directory, then commits all its tables and partitions through a single pointer file, so a
run that fails before the commit leaves the previous models in place.

Plays are shuffled once, and exclusions and genres are joined on that partitioning. The
``stg_songs`` files pass the genres to the fact table in a column omitted from the catalog schema.
"""

from collections.abc import Collection, Mapping
from datetime import datetime
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from playlog.execution import run_concurrently
from playlog.functions.times import LOCAL_ZONE, as_local
from playlog.jobs.reporting_views import MEASURES, VIEWS
from playlog.operators import models, quality, reports, streaks, trends
from playlog.operators.joins import join_skewed
from playlog.session import clone_session
from playlog.sources import catalog, files
from playlog.sources.slices import Slices
from playlog.sources.tables import (
    VersionPointer,
    Table,
    new_folder_name,
    write_partitions,
)
from playlog.sources.warehouse import BASE_TABLES, PLAYS, Warehouse

FACT = "fct_listening_activity"
TRENDS = "fct_listening_activity_trends"
TABLE_LAYERS = {
    "stg_songs": "staging",
    "stg_genres": "staging",
    "stg_saved_tracks": "staging",
    "dim_songs": "analytical",
    "dim_genres": "analytical",
    FACT: "analytical",
    TRENDS: "analytical",
}
VIEW_LAYER = "reporting"

# Keep splits small: each task sorts all its staged plays, which are much larger in memory.
_SORT_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "32m"}


def reporting_models(
    fact: DataFrame, activity: DataFrame, as_of: datetime, zone: str = LOCAL_ZONE
) -> dict[str, DataFrame]:
    """Build the five reporting models without a catalog. ``activity`` is ``fact`` minus genre."""
    songs = reports.song_stats(fact)
    artists = reports.artist_stats(activity)
    return {
        "rpt_hour_of_week": reports.hour_of_week(activity),
        "rpt_listening_streaks": streaks.latest_streak(
            streaks.listening_streaks(activity)
        ),
        "rpt_most_listened": reports.most_listened(songs, artists),
        "rpt_new_discovers": reports.new_discoveries(activity, as_of, zone),
        "rpt_recently_listened": reports.recently_listened(fact),
    }


def publish_models(
    sources: Mapping[str, DataFrame],
    warehouse: Warehouse,
    as_of: datetime,
    zone: str = LOCAL_ZONE,
) -> dict[str, DataFrame]:
    """Rebuild, publish and return all models from the four base tables in ``sources``."""
    _build_models(sources, warehouse, zone, kept_periods=[], built_from=None)
    return register_models(warehouse, as_of, zone)


def update_models(
    warehouse: Warehouse, as_of: datetime, zone: str = LOCAL_ZONE
) -> dict[str, DataFrame]:
    """Run the incremental equivalent of :func:`publish_models` on the warehouse's base tables.

    A partition is rebuilt only if its plays, its exclusions or its artists' genres have changed.
    """
    tables = {spec.name: warehouse.table(spec) for spec in BASE_TABLES}
    plays = tables["plays"]
    last_build = _get_models_pointer(warehouse).record
    stale = set(plays.folders)
    if last_build.get("built_from") and last_build["zone"] == zone:
        stale &= _find_changed_periods(tables, last_build["built_from"])
    sources = {
        name: table.read() for name, table in tables.items() if table is not plays
    }
    versions = {name: table.version for name, table in tables.items()}
    unchanged = plays.folders.keys() - stale
    _build_models(
        sources | {"plays": plays.read(stale)}, warehouse, zone, unchanged, versions
    )
    return register_models(warehouse, as_of, zone)


def _get_models_pointer(warehouse: Warehouse) -> VersionPointer:
    return VersionPointer(warehouse.spark, f"{warehouse.root}/models")


def _find_changed_periods(
    tables: Mapping[str, Table], versions: Mapping[str, int]
) -> set[str]:
    plays, exclusions, genres = (
        tables[name] for name in ("plays", "excluded_plays", "genres")
    )
    changed = plays.changed_partitions(versions["plays"])
    if exclusions.version != versions["excluded_plays"]:
        changed |= plays.partitions_of(
            exclusions.changes(versions["excluded_plays"], exclusions.spec.key)
        )
    genre_changes = genres.changes(versions["genres"], ["artist_id", "artist_genre"])
    if genres.version != versions["genres"] and not genre_changes.isEmpty():
        unchanged_plays = plays.read(plays.folders.keys() - changed)
        changed |= plays.partitions_of(
            join_skewed(unchanged_plays, genre_changes, ["artist_id"], "left_semi")
        )
    return changed


def _build_models(
    sources: Mapping[str, DataFrame],
    warehouse: Warehouse,
    zone: str,
    kept_periods: Collection[str],
    built_from: Mapping[str, int] | None,
) -> None:
    spark = warehouse.spark
    pointer = _get_models_pointer(warehouse)
    build_id = new_folder_name()
    partition_rule = warehouse.table(PLAYS).partition_rule
    reader = VersionPointer(clone_session(spark, _SORT_SPLIT_CONF), pointer.path)
    manifest: dict[str, dict[str, Any]] = {}

    def write_table(name: str, df: DataFrame) -> None:
        df.write.parquet(f"{pointer.path}/{build_id}/{name}")
        manifest[name] = {
            "schema": df.schema.jsonValue(),
            "folder": f"{build_id}/{name}",
        }

    def write_partitioned_table(name: str, df: DataFrame) -> Collection[str]:
        """Write ``df`` by period and return the new directories, excluding reused partitions."""
        folder = f"{build_id}/{name}"
        sort_cols = ["played_at_utc", "listener_id"]
        written = write_partitions(
            df, pointer.path, folder, partition_rule, sort_cols, regroup=False
        )
        previous = pointer.record["tables"][name]["periods"] if kept_periods else {}
        reused = {period: previous[period] for period in previous.keys() & kept_periods}
        schema = df.drop(models.MATCHED_GENRES_COLUMN).schema
        manifest[name] = {"schema": schema.jsonValue(), "periods": reused | written}
        return written.values()

    def stage_songs() -> DataFrame:
        slices = Slices(
            sources["plays"], partition_rule, PLAYS.key, alike_by="artist_id"
        )
        included_plays = models.stg_songs(
            sources["plays"], sources["excluded_plays"], slices
        )
        staged = models.prejoin_genres(included_plays, dim_genres, slices)
        return reader.read(write_partitioned_table("stg_songs", staged), staged.schema)

    genres = models.stg_genres(sources["genres"])
    dim_genres = models.dim_genres(genres, zone)
    songs, *_ = run_concurrently(
        spark,
        stage_songs,
        lambda: write_table("stg_genres", genres),
        lambda: write_table("dim_genres", dim_genres),
        lambda: write_table(
            "stg_saved_tracks", models.stg_saved_tracks(sources["saved_tracks"])
        ),
    )
    dim_songs = models.dim_songs(songs, zone)
    all_songs = pointer.read(manifest["stg_songs"]["periods"].values(), songs.schema)
    all_activity = models.with_calendar(models.dim_songs(all_songs, zone))
    run_concurrently(
        spark,
        lambda: write_partitioned_table(
            "dim_songs", dim_songs.drop(models.MATCHED_GENRES_COLUMN)
        ),
        lambda: write_partitioned_table(FACT, models.listening_activity(dim_songs)),
        lambda: write_table(TRENDS, trends.listening_trends(all_activity)),
    )
    pointer.advance(folder=build_id, tables=manifest, zone=zone, built_from=built_from)


def register_models(
    warehouse: Warehouse, as_of: datetime, zone: str = LOCAL_ZONE
) -> dict[str, DataFrame]:
    """Sync the catalog with the latest published models and return them.

    Tables and views are named ``<layer>.<name>`` and persist for the lifetime of the catalog.
    """
    spark = warehouse.spark
    pointer = _get_models_pointer(warehouse)
    if not pointer.record:
        raise FileNotFoundError(f"no models have been published in {warehouse.root}")
    for layer in {*TABLE_LAYERS.values(), VIEW_LAYER}:
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {layer} LOCATION ?",
            [f"{warehouse.root}/{layer}"],
        )
    root = files.qualify_path(spark, pointer.path)

    def register_table(name: str) -> DataFrame:
        metadata = pointer.record["tables"][name]
        table = f"{TABLE_LAYERS[name]}.{name}"
        schema = StructType.fromJson(metadata["schema"])
        if "periods" in metadata:
            return catalog.register_partitions(
                spark, table, schema, root, metadata["periods"]
            )
        return catalog.register_table(
            spark, table, schema, f"{root}/{metadata['folder']}"
        )

    def register_view(name: str) -> DataFrame:
        today = f"DATE '{as_local(as_of, zone).date()}'"
        query = VIEWS[name].format(fact=f"{TABLE_LAYERS[FACT]}.{FACT}", today=today)
        command = (
            "ALTER" if spark.catalog.tableExists(f"{VIEW_LAYER}.{name}") else "CREATE"
        )
        spark.sql(f"{command} VIEW {VIEW_LAYER}.{name} AS {query}")
        return spark.table(f"{VIEW_LAYER}.{name}")

    tables = run_concurrently(
        spark, *[partial(register_table, name) for name in TABLE_LAYERS]
    )
    views = run_concurrently(spark, *[partial(register_view, name) for name in VIEWS])
    return dict(zip([*TABLE_LAYERS, *VIEWS], tables + views))


def check_models(
    published: Mapping[str, DataFrame], warehouse: Warehouse, as_of: datetime
) -> DataFrame:
    """Run all quality checks, then write and return the report. Failures do not trigger rollback."""
    return warehouse.deliver_rows(
        "quality_report", quality.quality_report(published, as_of)
    )


def model_inventory(published: Mapping[str, DataFrame]) -> DataFrame:
    """Return the layer, kind (table or view) and row count of each published model."""
    counts = [
        df.groupBy()
        .count()
        .select(
            lit(name).alias("model"),
            lit(TABLE_LAYERS.get(name, VIEW_LAYER)).alias("layer"),
            lit("table" if name in TABLE_LAYERS else "view").alias("kind"),
            col("count").alias("row_count"),
        )
        for name, df in published.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def view_totals(spark: SparkSession) -> DataFrame:
    """Query each view by its catalog name and return row counts and measure totals per listener."""
    totals = [
        spark.table(f"{VIEW_LAYER}.{name}")
        .groupBy(lit(name).alias("view_name"), "listener_id")
        .agg(
            count("*").alias("row_count"), F.sum(measure).cast("double").alias("total")
        )
        for name, measure in MEASURES.items()
    ]
    return reduce(DataFrame.unionByName, totals)

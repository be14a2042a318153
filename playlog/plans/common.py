"""Default parameters and shared input helpers for the built-in queries."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playlog.execution import new_scratch_path, run_concurrently
from playlog.operators import models
from playlog.sources import files
from playlog.sources.inputs import input_path, read_input
from playlog.sources.tables import Layout, TableSpec
from playlog.sources.warehouse import Warehouse

# Defaults for time parameters. Time is always an argument so that results are reproducible.
AS_OF = datetime(2025, 4, 30, 17)
START_DATE = date(2024, 1, 1)
END_DATE = date(2024, 12, 31)


def read_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Read non-excluded plays in local time."""
    plays, excluded = (
        read_input(spark, folder, name) for name in ("plays", "excluded_plays")
    )
    return models.build_activity(plays, excluded)


def read_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Read non-excluded plays in local time, enriched with genre."""
    return models.with_genre(
        read_activity(spark, folder), read_input(spark, folder, "genres")
    )


def create_scratch_warehouse(
    spark: SparkSession, folder: str, *table_specs: TableSpec
) -> Warehouse:
    """Create a warehouse in the shared scratch folder with copies of the given input tables."""
    layout = Layout.for_size(files.size_in_bytes(spark, input_path(folder, "plays")))
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"), layout)

    def copy_table(spec: TableSpec) -> None:
        warehouse.table(spec).replace(
            read_input(spark, folder, spec.name, missing_ok=True)
        )

    run_concurrently(spark, *[partial(copy_table, spec) for spec in table_specs])
    return warehouse

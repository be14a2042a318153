"""Register Parquet directories as external tables. The catalog does not own their files."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PERIOD_COLUMN = "utc_period"

_FOLDERS_PROPERTY = "playlog.folders"


def register_table(
    spark: SparkSession, table: str, schema: StructType, path: str
) -> DataFrame:
    """Create the external table ``table`` at ``path``, or update its location if it exists."""
    if _table_exists(spark, table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION {_quote_sql_string(path)}")
    else:
        spark.catalog.createTable(table, path, "parquet", schema)
    return spark.table(table)


def register_partitions(
    spark: SparkSession,
    table: str,
    schema: StructType,
    root: str,
    folders: Mapping[str, str],
) -> DataFrame:
    """Sync the partitions of ``table`` with ``folders`` under ``root``, skipping unchanged ones.

    Filtering on ``utc_period`` enables partition pruning. Sessions fetch partitions from the
    catalog on every query, so they see changes without a ``REFRESH TABLE``.
    """
    if not _table_exists(spark, table):
        spark.sql(
            f"CREATE TABLE {table} ({schema.toNullable().toDDL()}, {PERIOD_COLUMN} string) USING parquet "
            f"PARTITIONED BY ({PERIOD_COLUMN}) LOCATION {_quote_sql_string(root)}"
        )

    def format_partition(period: str) -> str:
        return f"PARTITION ({PERIOD_COLUMN} = {_quote_sql_string(period)})"

    def format_location(period: str) -> str:
        return f"LOCATION {_quote_sql_string(f'{root}/{folders[period]}')}"

    def set_folders_property(registered: Mapping[str, str]) -> None:
        value = _quote_sql_string(json.dumps(registered))
        spark.sql(
            f"ALTER TABLE {table} SET TBLPROPERTIES ('{_FOLDERS_PROPERTY}' = {value})"
        )

    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect())
    unchanged = dict(
        json.loads(properties.get(_FOLDERS_PROPERTY, "{}")).items() & folders.items()
    )
    existing = {
        row[0].partition("=")[2]
        for row in spark.sql(f"SHOW PARTITIONS {table}").collect()
    }
    set_folders_property(unchanged)
    if add_clauses := [
        f"{format_partition(period)} {format_location(period)}"
        for period in folders.keys() - existing
    ]:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(add_clauses)}")
    for period in (existing & folders.keys()) - unchanged.keys():
        spark.sql(
            f"ALTER TABLE {table} {format_partition(period)} SET {format_location(period)}"
        )
    if stale_periods := existing - folders.keys():
        spark.sql(
            f"ALTER TABLE {table} DROP {', '.join(map(format_partition, stale_periods))}"
        )
    set_folders_property(folders)
    return spark.table(table).drop(PERIOD_COLUMN)


def _table_exists(spark: SparkSession, table: str) -> bool:
    if not spark.catalog.tableExists(table):
        return False
    if spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(f"{table} exists and is not an external table")
    return True


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

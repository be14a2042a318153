"""Read and write CSV directories of all listeners' plays: hourly batches and the daily archive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    month,
    raise_error,
    regexp_extract,
    to_date,
    when,
    year,
)
from pyspark.sql.types import StructField, StructType

from playlog.execution import repartition_for_write
from playlog.functions import csv_text
from playlog.functions.text import null_if_empty
from playlog.schemas import PLAY_BATCH, PLAY_KEY, TEXT, TIME, record
from playlog.sources import files

# Multiline CSV files are not splittable, so this caps the work of a single read task.
MAX_RECORDS_PER_FILE = 500_000

_DIALECT = {"header": "true", "escape": '"'}
_WRITE_OPTIONS = _DIALECT | {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": str(MAX_RECORDS_PER_FILE),
}
_READ_OPTIONS = _DIALECT | {
    "multiLine": "true",
    "mode": "FAILFAST",
    # By default the reader would drop NUL characters and turn a quoted empty string into null.
    "charToEscapeQuoteEscaping": '"',
    "nullValue": "\uffffnull\uffff",
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.csv",
}


def _cast_to_strings(rows: DataFrame) -> DataFrame:
    return rows.select(*[col(name).cast(TEXT) for name in rows.columns])


def _read_csv_as_strings(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    string_schema = record(**dict.fromkeys(schema.names, TEXT))
    return spark.read.schema(string_schema).options(**_READ_OPTIONS).csv(path)


def _require_parsed_value(name: str, raw: Column, parsed: Column) -> Column:
    parse_error = raise_error(concat(lit(f"unreadable {name}: "), raw))
    return when(raw.isNotNull(), coalesce(parsed, parse_error)).alias(name)


def _typed(field: StructField) -> Column:
    raw = col(field.name)
    return _require_parsed_value(
        field.name, raw, csv_text.parse_value(raw, field.dataType)
    )


def write_batch_csv(rows: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Write ``rows`` as CSV to a new directory. The header is written even if there are no rows."""
    output_df = rows.orderBy(*order_by) if order_by else rows
    _cast_to_strings(output_df).write.options(**_WRITE_OPTIONS).csv(path)


def read_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files at or under ``path``, matching columns by position. Fail on a bad record."""
    return _read_csv_as_strings(spark, path, schema).select(
        *[_typed(field) for field in schema]
    )


def has_new_rows(spark: SparkSession, path: str) -> bool:
    """Return whether a batch has data rows; False if it is missing, empty or header-only."""
    if not files.exists(spark, path):
        return False
    reader = spark.read.schema(record(first_field=TEXT)).options(**_READ_OPTIONS)
    return not reader.csv(path, mode="PERMISSIVE").isEmpty()


def append_archive(plays: DataFrame, root: str) -> None:
    """Append plays to the archive, partitioned by the UTC year, month and date they started."""
    play_date = to_date("played_at_utc")
    partition_cols = {
        "year": year(play_date),
        "month": month(play_date),
        "date": play_date,
    }
    partitioned_df = repartition_for_write(
        plays.select(*PLAY_BATCH.names).withColumns(partition_cols), "date"
    )
    sorted_df = _cast_to_strings(partitioned_df).sortWithinPartitions(
        *partition_cols, *PLAY_KEY
    )
    sorted_df.write.mode("append").partitionBy(*partition_cols).options(
        **_WRITE_OPTIONS
    ).csv(root)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Read the output of :func:`append_archive`, adding ``archive_date`` and ``file_path``.

    As in any replay, decimal durations are rounded and load timestamps are discarded.
    """
    duration = null_if_empty(col("song_duration_ms"))
    columns = {field.name: _typed(field) for field in PLAY_BATCH} | {
        "song_duration_ms": _require_parsed_value(
            "duration", duration, csv_text.parse_rounded_int(duration)
        ),
        "last_updated_datetime_utc": lit(None).cast(TIME),
        "archive_date": regexp_extract(
            "_metadata.file_path", r"/date=([^/]+)/[^/]+\z", 1
        ).try_cast("date"),
        "file_path": col("_metadata.file_path"),
    }
    raw_df = _read_csv_as_strings(spark, root, PLAY_BATCH)
    return raw_df.select(*[column.alias(name) for name, column in columns.items()])

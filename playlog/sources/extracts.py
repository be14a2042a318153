"""Read and validate per-listener CSV extracts. Each file is accepted or rejected as a whole.

Each file is one row with its text in ``content``. Parsing, casting and validation all happen
within that row, so no step here needs a shuffle.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_size,
    col,
    concat,
    exists,
    explode,
    isnull,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    translate,
    when,
)

from playlog.functions import csv_text
from playlog.functions.text import null_if_empty
from playlog.functions.times import parse_time
from playlog.schemas import PLAY_RECORD, TEXT
from playlog.session import clone_session
from playlog.sources import files
from playlog.sources.screening import rejection

CSV_SUFFIX = ".csv"

_FILE_OPEN_COST = "64k"
_LISTING_TASKS_PER_CORE = 2
_BATCH_FILE_NAME = r"(?s)\A.*(\d{4}-\d\d-\d\d)T(\d\d)-(\d\d)-(\d\d(?:\.\d+)?)\.csv\z"

# Maps a record's raw fields, keyed by name, to (text to validate, parsed value) pairs.
_RecordParser = Callable[[Mapping[str, Column]], dict[str, tuple[Column, Column]]]


def read_listener_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read the CSV files under ``root/<listener_id>/``, one row per file.

    Files outside a listener directory get a null ``listener_id``.
    """
    # Extracts are many small files. By default Spark launches one task per directory listed and
    # one per 32 files read, so task startup overhead exceeds the actual work.
    listing_parallelism = (
        _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    small_file_settings = {
        "spark.sql.files.openCostInBytes": _FILE_OPEN_COST,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
    }
    reader = clone_session(spark, small_file_settings).read.format("binaryFile")
    files_df = reader.load(
        root, recursiveFileLookup=True, pathGlobFilter=f"*{CSV_SUFFIX}"
    )
    relative_path = substr(
        "path", lit(len(files.qualify_path(spark, root).rstrip("/")) + 2)
    )
    listener_pattern = r"\A(\d+)/"
    return files_df.select(
        regexp_extract(relative_path, listener_pattern, 1)
        .try_cast("long")
        .alias("listener_id"),
        regexp_replace(relative_path, listener_pattern, "").alias("file_path"),
        col("content").cast(TEXT).alias("content"),
    )


def batch_file_name(written_at: Column) -> Column:
    """Build a batch file name from its timestamp, such as ``2025-04-30T17-00-00.25.csv``."""
    return concat(translate(written_at.cast(TEXT), " :", "T-"), lit(CSV_SUFFIX))


def read_batch_files(spark: SparkSession, root: str) -> DataFrame:
    """Read batches under ``root/<listener_id>/``. ``written_at`` is null for undated file names."""
    timestamp_str = regexp_replace("file_path", _BATCH_FILE_NAME, "$1 $2:$3:$4")
    files_df = read_listener_files(spark, root)
    return files_df.withColumn("written_at", parse_time(timestamp_str))


def has_records(content: Column) -> Column:
    """Return whether a file has any content after its header."""
    return csv_text.after_header(content) != ""


def _parse_batch_fields(raw: Mapping[str, Column]) -> dict[str, tuple[Column, Column]]:
    return {
        field.name: (
            raw[field.name],
            csv_text.parse_value(raw[field.name], field.dataType),
        )
        for field in PLAY_RECORD
    }


def _parse_archive_fields(
    raw: Mapping[str, Column],
) -> dict[str, tuple[Column, Column]]:
    """Parse fields, tolerating old archives' decimal durations and invalid load timestamps."""
    duration = null_if_empty(raw["song_duration_ms"])
    parsed = _parse_batch_fields(
        {**raw, "last_updated_datetime_utc": lit(None).cast(TEXT)}
    )
    return parsed | {
        "song_duration_ms": (duration, csv_text.parse_rounded_int(duration))
    }


def _with_parsed_records(extracts_df: DataFrame, parser: _RecordParser) -> DataFrame:
    """Add an array of typed ``records`` with ``unreadable`` flags; null for a malformed file."""

    def parse_record(fields: Column) -> Column:
        parsed = parser(
            {name: fields[index] for index, name in enumerate(PLAY_RECORD.names)}
        )
        parse_failures = [
            text.isNotNull() & value.isNull() for text, value in parsed.values()
        ]
        values = [value.alias(name) for name, (_, value) in parsed.items()]
        return struct(*values, reduce(or_, parse_failures).alias("unreadable"))

    body, lines = col("_body"), col("_lines")
    is_well_formed = octet_length(array_join(lines, "")) == octet_length(body)
    records = when(
        is_well_formed, transform(transform(lines, csv_text.split_fields), parse_record)
    )
    # The explode stops the optimizer from inlining the parsing into every downstream filter.
    return (
        extracts_df.withColumn("_body", csv_text.after_header(col("content")))
        .withColumn("_lines", csv_text.extract_leading_records(body, len(PLAY_RECORD)))
        .select(*extracts_df.columns, explode(array(records)).alias("records"))
    )


def _validation_status() -> Column:
    records = col("records")
    return (
        when(records.isNull(), "malformed")
        .when(size(records) == 0, "empty")
        .when(array_contains(records["unreadable"], True), "bad_value")
        .when(exists(records["played_at_utc"], isnull), "null_key")
        .when(col("listener_id").isNull(), "null_key")
    )


def _with_batch_status(batch_files: DataFrame) -> DataFrame:
    timestamps = col("records.played_at_utc")
    has_duplicates = size(array_distinct(timestamps)) < size(timestamps)
    is_undated = col("written_at").isNull()
    status = (
        _validation_status()
        .when(is_undated, "undated")
        .when(has_duplicates, "repeated_key")
        .otherwise("ok")
    )
    return _with_parsed_records(batch_files, _parse_batch_fields).withColumn(
        "status", status
    )


def _flag_rejected_files(validated_df: DataFrame, origin_col: str) -> DataFrame:
    status = col("status")
    reason = when(~status.isin("ok", "empty"), status)
    location_col = "file_path" if "file_path" in validated_df.columns else origin_col
    return (
        validated_df.select(
            "listener_id",
            origin_col,
            when(status == "ok", col("records")).alias("records"),
            rejection(reason, col(location_col), col("content")),
        )
        .select("*", posexplode_outer("records").alias("position", "record"))
        .filter(col("position").isNotNull() | col("rejection").isNotNull())
        .select("listener_id", "record.*", origin_col, "position", "rejection")
        .drop("unreadable")
    )


def check_batch_files(batch_files: DataFrame) -> DataFrame:
    """Return the validation status and record count of each pending batch.

    ``status`` is the first match among ``empty``, ``malformed``, ``bad_value``, ``null_key``,
    ``undated``, ``repeated_key`` and ``ok``.
    """
    record_count = array_size("records").cast("long").alias("record_count")
    return _with_batch_status(batch_files).select(
        "listener_id", "written_at", "status", record_count
    )


def screen_batches(batch_files: DataFrame) -> DataFrame:
    """Return the plays from valid batches, plus one rejected row per invalid, non-empty file."""
    return _flag_rejected_files(_with_batch_status(batch_files), "written_at")


def screen_archive(archive_files: DataFrame) -> DataFrame:
    """Return the plays from valid archive files, plus one rejected row per invalid file.

    Unlike a batch, an archive file may contain duplicate plays. Durations are rounded, load
    timestamps are discarded, and files that do not end in ``.csv`` are skipped.
    """
    csv_files_df = archive_files.filter(col("file_path").endswith(CSV_SUFFIX))
    validated_df = _with_parsed_records(csv_files_df, _parse_archive_fields).withColumn(
        "status", _validation_status().otherwise("ok")
    )
    return _flag_rejected_files(validated_df, "file_path")

"""Read input tables, each stored as a Parquet file or directory named ``<name>.parquet``."""

import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, unix_millis
from pyspark.sql.types import StructType

from playlog.schemas import INPUT_SCHEMAS
from playlog.sources import files

_DOCUMENT_COLUMNS = {"payload", "content"}
_GLOB_METACHARACTERS = re.compile(r"[*?\[\]{}\\]")
_MIN_BYTES_PER_TASK = 128 * 2**10
_SCAN_BYTES_PER_TASK = 4 * 2**20


def input_path(input_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return f"{str(input_dir).rstrip('/')}/{name}.parquet"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*null_cols).limit(0)


def read_input(
    spark: SparkSession, input_dir: str, name: str, missing_ok: bool = False
) -> DataFrame:
    """Read an input with its declared schema. With ``missing_ok``, a missing input is empty."""
    path = input_path(input_dir, name)
    if missing_ok and not files.exists(spark, path):
        return create_empty_df(spark, INPUT_SCHEMAS[name])
    return _repartition_documents(
        spark.read.schema(INPUT_SCHEMAS[name]).parquet(path), path
    )


def read_new_input(
    spark: SparkSession, input_dir: str, name: str, processed_ids: Collection[str]
) -> tuple[DataFrame, list[str]]:
    """Read an input incrementally: return rows from unprocessed files and all current file IDs.

    A file ID combines path, size and modification time, so a replaced file is processed again.
    """
    path = input_path(input_dir, name)
    if not files.exists(spark, path):
        return create_empty_df(spark, INPUT_SCHEMAS[name]), []
    file_id_col = concat_ws(" ", "path", "length", unix_millis("modificationTime"))
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    paths_by_id = dict(files_df.select(file_id_col, "path").collect())
    escaped_paths = [
        _GLOB_METACHARACTERS.sub(r"\\\g<0>", paths_by_id[file_id])
        for file_id in paths_by_id.keys() - set(processed_ids)
    ]
    if not escaped_paths:
        return create_empty_df(spark, INPUT_SCHEMAS[name]), sorted(paths_by_id)
    return _repartition_documents(
        spark.read.schema(INPUT_SCHEMAS[name]).parquet(*escaped_paths), path
    ), sorted(paths_by_id)


def stream_input(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input as a streaming file source."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob so the path can be a single file, a directory, or not exist yet.
    stream_df = reader.parquet(input_path(input_dir, f"{{{name}}}"))
    return _repartition_documents(stream_df, input_path(input_dir, name))


def _repartition_documents(df: DataFrame, path: str) -> DataFrame:
    """Repartition JSON and CSV documents when the input is too small for a parallel scan.

    They compress so well that one small file can take seconds to parse.
    """
    keys = [name for name in df.columns if name not in _DOCUMENT_COLUMNS]
    return df if keys == df.columns else repartition_if_small(df, path, *keys)


def repartition_if_small(df: DataFrame, path: str, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys`` if scanning its source ``path`` would leave cores idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = files.size_in_bytes(df.sparkSession, path)
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > size_bytes // _SCAN_BYTES_PER_TASK + 1
        else df
    )

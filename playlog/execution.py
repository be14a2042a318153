"""Materialization, caching and concurrency helpers that tolerate executor loss."""

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from playlog.session import is_single_process
from playlog.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Above 2,000 partitions Spark tracks only average block sizes and would miss a skewed partition.
_WRITE_SHUFFLE_PARTITIONS = 1999

_shipped_to: weakref.WeakSet = weakref.WeakSet()
_ship_lock = threading.Lock()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in the shared folder that ``spark.checkpoint.dir`` names.

    Only a single-process session may leave the setting unset; it gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_single_process(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = _get_local_temp_dir()
    return f"{checkpoint_dir.rstrip('/')}/playlog/{prefix}-{uuid.uuid4().hex}"


@cache
def _get_local_temp_dir() -> str:
    return Path(tempfile.mkdtemp(prefix="playlog-")).resolve().as_uri()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on executors, unless it was already submitted as an archive."""
    package_dir = Path(__file__).parent
    with _ship_lock:
        if spark.sparkContext in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = new_scratch_path(spark, "library") + ".zip"
        files.create_binary_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _shipped_to.add(spark.sparkContext)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as Parquet to the checkpoint directory and read them back.

    This truncates the lineage. Unlike a checkpoint, the result supports column pruning and has
    accurate size statistics, which Spark uses to decide whether to broadcast one side of a join.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the named aggregates over them in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def repartition_for_write(rows: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance ``rows`` for a write partitioned by ``partition_col``, limiting small files and skew.

    Nearly every partition value gets its own shuffle partition. AQE then coalesces the small ones
    and splits the large ones, without fragmenting the other output partitions.
    """
    return rows.hint("rebalance", _WRITE_SHUFFLE_PARTITIONS, partition_col)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        # Spark stores the query execution id in the local properties, which are copied once per
        # wrapper. Steps sharing a wrapper would overwrite and clear each other's ids.
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]

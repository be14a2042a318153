"""Helpers for starting a streaming query that maintains a warehouse table.

Plays can arrive years late and must still be counted, so these streams have no watermark. State
is stored in RocksDB or partitioned tables rather than on the heap. A micro-batch may be replayed
after a restart, so every batch handler must be idempotent.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playlog.execution import cached
from playlog.session import is_single_process
from playlog.sources.tables import TableSpec
from playlog.sources.warehouse import Warehouse

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_START_LOCK = Lock()


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session config keys while a stream starts."""
    defaults = dict(_STATE_STORE_SETTINGS)
    if is_single_process(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    handle: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each non-empty batch's new or updated rows and ID to ``handle``.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query runs until stopped.
    Otherwise it processes all available data and stops; the next run resumes from the checkpoint.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Unlike isEmpty(), count() evaluates every partition, so all state is committed.
            if batch_df.count():
                handle(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{name}")
        .trigger(**trigger)
    )
    with _STREAM_START_LOCK, _stream_defaults(stream.sparkSession):
        return writer.start()


def start_upsert_stream(
    stream: DataFrame, warehouse: Warehouse, spec: TableSpec, every: str | None = None
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation into the table defined by ``spec``."""
    return start(
        stream.select(*spec.schema.names),
        warehouse,
        spec.name,
        lambda batch_df, _: warehouse.table(spec).upsert(batch_df),
        every,
    )

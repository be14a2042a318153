"""Join wide rows and write them by partition while shuffling those rows only once."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    lit,
    pmod,
    when,
    xxhash64,
)

ROWS_PER_SLICE = 300_000
SLICE_COLUMN = "_slice"

_MIN_ROWS_PER_SLICE = 10_000
_EXTENTS_SCHEMA = pa.schema(
    {
        "_part": pa.string(),
        "_start": pa.int64(),
        "_rows": pa.int64(),
        "_heavy": pa.list_(pa.int64()),
    }
)


class Slices:
    """Skew-aware partitioner that splits ``rows`` into balanced shuffle partitions (slices).

    Each slice draws from one output partition of ``partition_expr``, or from a few small ones.
    Joined tables are co-partitioned by slice, so the rows stay in the tasks that write them.
    Rows are clustered by ``alike_by`` for better compression. A cluster is split by a hash of
    ``key`` only when it would fill most of a slice.

    ``rows`` is evaluated more than once, so it should be materialized or cheap to recompute.
    """

    def __init__(
        self, rows: DataFrame, partition_expr: str, key: Sequence[str], alike_by: str
    ) -> None:
        self._rows = rows
        self._rule = partition_expr
        self._key = list(key)
        self._kind = xxhash64(alike_by)
        spark = rows.sparkSession
        cluster_counts_df = rows.groupBy(
            expr(partition_expr).alias("_part"), self._kind.alias("_kind")
        ).count()
        skewed_hashes_agg = collect_list(
            when(col("count") > ROWS_PER_SLICE / 2, col("_kind"))
        )
        partition_stats = (
            cluster_counts_df.groupBy("_part")
            .agg(F.sum("count"), skewed_hashes_agg)
            .collect()
        )
        extents, total_rows = [], 0
        for partition, row_count, skewed_hashes in sorted(
            partition_stats, key=lambda row: row[0] or ""
        ):
            extents.append(
                dict(
                    zip(
                        _EXTENTS_SCHEMA.names,
                        (partition, total_rows, row_count, skewed_hashes),
                    )
                )
            )
            total_rows += row_count
        self._extents = spark.createDataFrame(
            pa.Table.from_pylist(extents, _EXTENTS_SCHEMA)
        )
        rows_per_core = total_rows // spark.sparkContext.defaultParallelism + 1
        self._size = min(ROWS_PER_SLICE, max(rows_per_core, _MIN_ROWS_PER_SLICE))
        self._count = total_rows // self._size + 1

    def deal(self, rows: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN`` and repartition to one task per slice.

        ``rows`` must come from the data the slices were computed for.
        """
        return self._to_tasks(self._numbered(rows))

    def deal_without(
        self,
        rows: DataFrame,
        excluded_keys_df: DataFrame,
        plus: DataFrame | None = None,
    ) -> DataFrame:
        """Anti join ``rows`` to ``excluded_keys_df`` and union ``plus``, partitioned by slice."""
        flagged_df = rows.withColumn("_stays", lit(False))
        if plus is not None:
            flagged_df = flagged_df.unionByName(plus.withColumn("_stays", lit(True)))
        matched_keys_df = (
            self._numbered(rows)
            .select(SLICE_COLUMN, *self._key)
            .join(excluded_keys_df, self._key, "left_semi")
        )
        exclusions_df = (
            self._to_tasks(matched_keys_df).distinct().withColumn("_listed", lit(True))
        )
        # Use a left join: Spark would push an anti join below the shuffle, shuffling rows twice.
        return (
            self.deal(flagged_df)
            .join(
                exclusions_df.hint("shuffle_hash"), [SLICE_COLUMN, *self._key], "left"
            )
            .filter(col("_stays") | col("_listed").isNull())
            .select(*rows.columns, SLICE_COLUMN)
        )

    def look_up(
        self, sliced_df: DataFrame, table: DataFrame, join_key: str
    ) -> DataFrame:
        """Left join ``sliced_df`` to ``table``, sending each slice only the rows it references."""
        key_slices_df = (
            self._numbered(self._rows)
            .groupBy(join_key)
            .agg(collect_set(SLICE_COLUMN).alias(SLICE_COLUMN))
        )
        lookup_df = table.join(key_slices_df.hint("merge"), join_key).withColumn(
            SLICE_COLUMN, explode(SLICE_COLUMN)
        )
        return sliced_df.join(
            self._to_tasks(lookup_df).hint("shuffle_hash"),
            [SLICE_COLUMN, join_key],
            "left",
        )

    def _numbered(self, rows: DataFrame) -> DataFrame:
        key_hash_if_skewed = when(
            array_contains("_heavy", self._kind), xxhash64(*self._key)
        )
        offset = pmod(key_hash_if_skewed.otherwise(self._kind), col("_rows"))
        slice_id = floor((col("_start") + offset) / self._size).cast("int")
        joined_df = rows.join(broadcast(self._extents), expr(f"{self._rule} <=> _part"))
        return joined_df.select(*rows.columns, slice_id.alias(SLICE_COLUMN))

    def _to_tasks(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._count, SLICE_COLUMN)

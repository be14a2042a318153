"""Exact maximum inner product search (MIPS).

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. Each
task searches one shard for one block with the threshold algorithm and emits only the top ``k``
per query, so the full cross join is never materialized. The algorithm scans less of a shard when
the dimensions are fewer or more correlated.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from playlog.execution import materialize_with_metrics, ship_library
from playlog.llm.threshold_algorithm import SortedLists
from playlog.operators.ranking import build_descending_order, top_n

QUANTIZATION_SCALE = 256
VALUES_PER_PART = 2**20

_MIN_SHARD_ROWS = 2048
_RESULT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)


def quantize(
    embeddings: DataFrame, scale: int = QUANTIZATION_SCALE, column: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of floor(scale * x), clamped to the long range.

    Null vectors and vectors with a null or non-finite component are dropped.
    """
    doubles = col(column).cast("array<double>")
    all_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    vector = transform(doubles, lambda x: floor(x * scale))
    return embeddings.filter(all_finite).select("vec_id", vector.alias("vector"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    values_per_part: int = VALUES_PER_PART,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are
    broken by ascending id, and a query with fewer than ``k`` candidates returns them all. Rows
    with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    smallest vector. Shorter vectors are zero-padded, and scores are clamped to the long range.
    ``values_per_part`` controls task size and does not affect the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = candidates.sparkSession
    ship_library(spark)
    queries, _, num_blocks = _stored(queries, values_per_part)
    candidates, num_rows, num_shards = _stored(candidates, values_per_part)
    num_shards = max(
        num_shards,
        min(spark.sparkContext.defaultParallelism, num_rows // _MIN_SHARD_ROWS),
    )

    def group_by_tile(
        vectors: DataFrame, num_partitions: int, stride: int, offsets: range
    ) -> DataFrame:
        offset_array = sequence(lit(0), lit(offsets[-1]), lit(offsets.step))
        tile_id = pmod(xxhash64("vec_id"), lit(num_partitions)) * stride + col("other")
        replicated = vectors.withColumn("other", explode(offset_array))
        return replicated.select(tile_id.alias("tile"), "vec_id", "vector").groupBy(
            "tile"
        )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, k, skip_own_id)

    local_top_k = (
        group_by_tile(queries, num_blocks, num_shards, range(num_shards))
        .cogroup(
            group_by_tile(
                candidates, num_shards, 1, range(0, num_blocks * num_shards, num_shards)
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    ranked = top_n(
        local_top_k, ["query_id"], build_descending_order("score", "vec_id"), k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _stored(vectors: DataFrame, values_per_part: int) -> tuple[DataFrame, int, int]:
    """Materialize valid, deduplicated vectors; also return their count and partitions needed."""
    valid_vectors, metrics = materialize_with_metrics(
        vectors.filter(col("vec_id").isNotNull() & forall("vector", isnotnull))
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(col("vector").cast("array<long>")).alias("vector")),
        rows=count("*"),
        width=greatest(F.max(size("vector")), lit(1)),
    )
    return (
        valid_vectors,
        metrics["rows"],
        max(1, math.ceil(metrics["rows"] * metrics["width"] / values_per_part)),
    )


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    if not len(block) or not len(shard):
        return _RESULT_SCHEMA.empty_table()
    shard = shard.sort_by("vec_id")
    dim = max(
        1, *[pc.max(pc.list_value_length(t["vector"])).as_py() for t in (block, shard)]
    )
    matches = SortedLists(_to_matrix(shard, dim)).top(
        _to_matrix(block, dim), k + skip_own_id
    )

    match_ids = shard["vec_id"].to_numpy()[matches.rows]
    query_ids = np.broadcast_to(block["vec_id"].to_numpy()[:, None], match_ids.shape)
    keep_mask = (match_ids != query_ids) | (not skip_own_id)
    keep_mask &= keep_mask.cumsum(axis=1) <= k
    scores = np.clip(matches.scores[keep_mask], -(2**63), 2**63 - 1).astype(np.int64)
    return pa.table(
        [query_ids[keep_mask], match_ids[keep_mask], scores], schema=_RESULT_SCHEMA
    )


def _to_matrix(vectors: pa.Table, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors["vector"]).to_numpy()
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(
        vectors["vector"]
    ).to_numpy()
    return matrix

"""Compute each artist's exact nearest neighbours by audience overlap.

The overlaps are the product of the listener-by-artist matrix with its transpose. Artists are
assigned to blocks by audience size, and each task multiplies one *tile* (a pair of blocks) and
emits only each artist's top neighbours. Artist pairs are only ever enumerated within a task.

A first pass over the same and adjacent blocks gives each artist a similarity threshold. Similarity
is bounded by the ratio of the two audience sizes, so a listener-artist row is replicated to a distant
tile only if that bound meets the threshold of the artist, or of one of the listener's artists in the
other block. Any pair that could rank in the top N therefore keeps all its listeners. Other pairs may
be undercounted, but would not rank in the top N anyway.
"""

import math
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    desc,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    shiftright,
)

from playlog.execution import materialize
from playlog.functions.numbers import coalesce_zero
from playlog.graphs import overlap_tile
from playlog.operators.joins import join_skewed
from playlog.operators.ranking import build_descending_order, top_n

NUM_NEIGHBOURS = 10
MIN_SHARED_LISTENERS = 3

TERMS_PER_TILE = 4_000_000
LISTENERS_PER_TILE = 500_000
_MIN_BLOCKS = 3


def get_listener_artists(activity: DataFrame) -> DataFrame:
    """Return the distinct listener-artist pairs with each artist's ``audience`` size."""
    listener_artists = activity.select("listener_id", "artist_id").dropna().distinct()
    audiences = listener_artists.groupBy("artist_id").agg(count("*").alias("audience"))
    return join_skewed(listener_artists, audiences, ["artist_id"])


def similar_artists(
    activity: DataFrame,
    limit: int = NUM_NEIGHBOURS,
    min_shared: int = MIN_SHARED_LISTENERS,
    terms_per_tile: int = TERMS_PER_TILE,
    listeners_per_tile: int = LISTENERS_PER_TILE,
) -> DataFrame:
    """Return each artist's top ``limit`` neighbours by Jaccard similarity of their audiences.

    A pair must share at least ``min_shared`` listeners. ``terms_per_tile`` and
    ``listeners_per_tile`` control task size and do not affect the result.
    """
    listener_artists = materialize(
        get_listener_artists(activity).filter(col("audience") >= min_shared)
    )
    num_listeners, num_terms = _estimate_workload(
        listener_artists, set_aside=min_shared - 1
    )
    blocks = max(_MIN_BLOCKS, math.ceil(math.sqrt(num_terms / terms_per_tile)))
    with_blocks = _assign_blocks(listener_artists, blocks)
    block_distance = F.abs(col("block") - col("other"))

    def score_pairs(artists: DataFrame, wanted: Column) -> DataFrame:
        tiles = _tiles(artists, wanted, max(num_listeners, 1) * listeners_per_tile)
        return _compute_overlaps(tiles, blocks, min_shared, limit)

    def select_top_n(pairs: DataFrame) -> DataFrame:
        return top_n(
            pairs,
            ["artist_id"],
            build_descending_order("similarity", "similar_artist_id"),
            limit,
        )

    nearby_pairs = materialize(
        select_top_n(
            score_pairs(
                with_blocks.withColumn("to_beat", lit(0.0)), block_distance <= 1
            )
        )
    )
    thresholds = nearby_pairs.filter(col("rank") == limit).select(
        "artist_id", "similarity"
    )
    with_thresholds = join_skewed(
        with_blocks, thresholds.toDF("artist_id", "to_beat"), ["artist_id"], "left"
    ).fillna(0.0)
    upper_bound = least("audience", "other_largest") / greatest(
        "audience", "other_smallest"
    )
    distant_pairs = score_pairs(
        with_thresholds,
        (block_distance > 1) & (upper_bound >= least("to_beat", "other_to_beat")),
    )
    return select_top_n(nearby_pairs.drop("rank").unionByName(distant_pairs)).select(
        "artist_id", "rank", "similar_artist_id", "shared_listeners", "similarity"
    )


def _compute_overlaps(
    tiles: DataFrame, blocks: int, min_shared: int, limit: int
) -> DataFrame:
    def multiply_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        if tile["shards"][0].as_py() > 1:
            return overlap_tile.shared_listeners(tile, min_shared=1, limit=None)
        return overlap_tile.shared_listeners(tile, min_shared, limit)

    # Assign tiles to partitions round-robin; with so few keys, hash partitioning would cause skew.
    tile_id = shiftright(col("column") * (col("column") + 1), 1) + col("row")
    shared = col("shared_listeners")
    return (
        tiles.withColumn("task", tile_id + col("shard"))
        .repartitionById(blocks * (blocks + 1) // 2, "task")
        .groupBy("task", "shard")
        .applyInArrow(multiply_tile, overlap_tile.SCHEMA)
        .groupBy("artist_id", "similar_artist_id", "both_audiences")
        .agg(F.sum(shared).alias("shared_listeners"))
        .filter(shared >= min_shared)
        .withColumn("similarity", shared / (col("both_audiences") - shared))
    )


def _estimate_workload(
    listener_artists: DataFrame, set_aside: int
) -> tuple[int, float]:
    """Return the number of listeners and the number of terms in the matrix product.

    The term count excludes the ``set_aside`` listeners with the most artists.
    """
    listener_terms = listener_artists.groupBy("listener_id").agg(
        F.pow(count("*"), 2).alias("terms")
    )
    num_listeners, num_terms = listener_terms.agg(
        count("*"), coalesce_zero(F.sum("terms"))
    ).first()
    heavy_listeners = listener_terms.orderBy(desc("terms")).take(set_aside)
    return num_listeners, max(
        num_terms - sum(row["terms"] for row in heavy_listeners), 0
    )


def _assign_blocks(listener_artists: DataFrame, blocks: int) -> DataFrame:
    """Add a ``block`` index that increases with audience size, roughly balancing rows per block.

    Audience sizes fall into at most 128 log-scale buckets. Within a bucket, artists are distributed
    across its blocks by hash.
    """
    size_bucket = floor(2 * log2("audience")).cast("int")
    counts_by_bucket = dict(listener_artists.groupBy(size_bucket).count().collect())
    row_counts = [
        counts_by_bucket.get(bucket, 0)
        for bucket in range(max(counts_by_bucket, default=0) + 1)
    ]
    bounds = lit(
        [
            blocks * offset / max(sum(row_counts), 1)
            for offset in accumulate(row_counts, initial=0)
        ]
    )
    hash_fraction = pmod(F.hash("artist_id"), lit(2**20)) / 2**20
    position = bounds[size_bucket] + hash_fraction * (
        bounds[size_bucket + 1] - bounds[size_bucket]
    )
    return listener_artists.withColumn("block", floor(position).cast("int"))


def _tiles(placed: DataFrame, wanted: Column, reach_per_shard: int) -> DataFrame:
    """Replicate listener-artist rows to the tiles that satisfy the ``wanted`` predicate.

    A row goes to a tile only if its listener has artists in both blocks. Large tiles are sharded by
    listener, and the partial counts are summed afterwards. Tile size is estimated from the number
    of distinct listeners in each block (``reach``).
    """
    block_reach = materialize(
        placed.groupBy("block").agg(
            count_distinct("listener_id").cast("double").alias("reach")
        )
    )
    listener_block_stats = placed.groupBy(
        "listener_id", col("block").alias("other")
    ).agg(
        F.min("audience").alias("other_smallest"),
        F.max("audience").alias("other_largest"),
        F.min("to_beat").alias("other_to_beat"),
    )
    other_blocks = join_skewed(
        listener_block_stats, block_reach.toDF("other", "other_reach"), ["other"]
    )
    num_shards = ceil(col("reach") * col("other_reach") / reach_per_shard)
    replicated = join_skewed(
        join_skewed(placed, block_reach, ["block"]), other_blocks, ["listener_id"]
    ).filter(wanted)
    return replicated.select(
        *placed.drop("to_beat").columns,
        least("block", "other").alias("row"),
        greatest("block", "other").alias("column"),
        num_shards.cast("int").alias("shards"),
        pmod(F.hash("listener_id"), num_shards).cast("int").alias("shard"),
    )

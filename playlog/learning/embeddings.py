"""Track embeddings for radio and similar-track search, learned from play order alone."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sqrt,
    transform,
    xxhash64,
)

from playlog.execution import materialize, materialize_with_metrics
from playlog.functions.numbers import coalesce_zero
from playlog.graphs.edges import to_undirected
from playlog.operators.joins import join_skewed
from playlog.operators.sessions import transitions

DIMENSIONS = 32
MIN_PLAYS = 5
SMOOTHING_STEPS = 3
EDGES_PER_BLOCK = 2_500_000
_SELF_WEIGHT = 0.5


def track_embeddings(
    activity: DataFrame, dimensions: int = DIMENSIONS, min_plays: int = MIN_PLAYS
) -> DataFrame:
    """Return a unit vector for each track with at least ``min_plays`` plays.

    Uses iterated random projection: each vector is initialized pseudo-randomly, then repeatedly
    averaged with its neighbours in play order, so tracks played together get similar vectors.
    Vectors stay distributed, whereas word2vec would hold the whole catalogue on one machine.

    Tracks are partitioned into blocks, one per task. Each vector is shuffled once per block that
    contains a neighbour of its track, rather than once per neighbour.
    """
    track_plays = activity.select("track_id").dropna()
    counts = track_plays.groupBy("track_id").agg(count("*").alias("play_count"))
    tracks = materialize(counts.withColumn("source", monotonically_increasing_id()))
    timeline = activity.select("listener_id", "played_at_utc", "track_id")
    indexed_plays = join_skewed(
        timeline, tracks.drop("play_count"), ["track_id"], "left"
    )
    edges, edge_metrics = materialize_with_metrics(
        to_undirected(transitions(indexed_plays, "source")), links=count("*")
    )
    parallelism = activity.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        parallelism, (edge_metrics["links"] + tracks.count()) // EDGES_PER_BLOCK + 1
    )
    routing_table, routing_metrics = materialize_with_metrics(
        _build_routing_table(tracks, edges, num_blocks),
        degree=coalesce_zero(F.max("degree")),
    )
    adjacency = edges.union(
        routing_table.select("source", "source", _SELF_WEIGHT * col("strength"))
    )
    # All edges to a track are in one block. If there are too many, only a sort-merge join can spill.
    join_hint = (
        "shuffle_hash" if routing_metrics["degree"] <= EDGES_PER_BLOCK else "merge"
    )

    def build_vector(coordinate_fn: Callable[[int], Column]) -> Column:
        return array(*map(coordinate_fn, range(dimensions))).alias("vector")

    def partition_by_block(df: DataFrame, track_col: str) -> DataFrame:
        with_block = df.withColumn("block", _block_id(track_col, num_blocks))
        return with_block.repartitionById(num_blocks, "block").hint(join_hint)

    def replicate_to_blocks(df: DataFrame, payload_col: str) -> DataFrame:
        replicas = df.select(
            explode("blocks").alias("block"), "source", "strength", payload_col
        )
        return replicas.repartitionById(num_blocks, "block")

    def aggregate_neighbours(
        messages: DataFrame, target_tracks: DataFrame
    ) -> DataFrame:
        # Downweight popular source tracks. The target's own strength cancels in L2 normalization.
        scaled_weight = (col("weight") / sqrt("strength")).alias("pull")
        weighted_sum = build_vector(lambda dim: F.sum(col("vector")[dim] * col("pull")))
        return _l2_normalize(
            messages.join(partition_by_block(adjacency, "target"), ["block", "source"])
            .select("block", col("target").alias("source"), "vector", scaled_weight)
            .groupBy("block", "source")
            .agg(weighted_sum)
            .join(partition_by_block(target_tracks, "source"), ["block", "source"])
        )

    # Initial vectors depend only on the track ID, so compute them after the shuffle.
    initial_vector = build_vector(
        lambda dim: xxhash64("track_id", lit(dim)).cast("double")
    )
    messages = _l2_normalize(
        replicate_to_blocks(routing_table, "track_id").select("*", initial_vector)
    )
    for _ in range(SMOOTHING_STEPS - 1):
        messages = replicate_to_blocks(
            aggregate_neighbours(messages, routing_table), "vector"
        )

    frequent_tracks = tracks.filter(col("play_count") >= min_plays)
    return aggregate_neighbours(messages, frequent_tracks).select(
        "track_id", "play_count", "vector"
    )


def _block_id(track_col: str, num_blocks: int) -> Column:
    return pmod(xxhash64(track_col), lit(num_blocks)).cast("int")


def _build_routing_table(
    tracks: DataFrame, edges: DataFrame, num_blocks: int
) -> DataFrame:
    """Return each track with its total edge weight (``strength``) and destination ``blocks``."""
    edge_stats = edges.groupBy("source").agg(
        count("*").alias("degree"),
        F.sum("weight").alias("strength"),
        collect_set(_block_id("target", num_blocks)).alias("blocks"),
    )
    source_block = array(_block_id("source", num_blocks))
    return tracks.join(edge_stats, "source", "left").withColumns(
        {
            "strength": coalesce("strength", lit(1)),
            "blocks": coalesce(array_union("blocks", source_block), source_block),
        }
    )


def _l2_normalize(vectors: DataFrame) -> DataFrame:
    unit_vector = aggregate(
        "vector",
        lit(0.0),
        lambda acc, x: acc + x * x,
        lambda sum_squares: transform("vector", lambda x: x / sqrt(sum_squares)),
    )
    return vectors.withColumn("vector", unit_vector)

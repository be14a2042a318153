"""Entity resolution for track ids that refer to the same song."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    xxhash64,
)

from playlog.execution import materialize, materialize_with_metrics
from playlog.functions.text import null_if_empty, normalize_name
from playlog.graphs.edges import add_reverse_edges
from playlog.operators.joins import join_skewed


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` connected to another node to the representative node of its ``component``.

    Each iteration contracts every node into the lowest-hash node among itself and its neighbours.
    The hash seed changes each iteration, so the graph shrinks by a constant factor regardless of
    topology, and even a long chain needs only a logarithmic number of iterations.
    """
    mappings = []
    for seed in count():
        non_loop_edges = edges.filter(col("source") != col("target"))
        canonical_edges = non_loop_edges.select(
            least("source", "target").alias("source"),
            greatest("source", "target").alias("target"),
        )
        edges, metrics = materialize_with_metrics(
            canonical_edges.distinct(), edges=F.count("*")
        )
        if mappings and not metrics["edges"]:
            break
        mappings.append(materialize(_find_min_neighbour(edges, seed)))
        edges = _relabel_nodes(
            _relabel_nodes(edges, "source", mappings[-1]), "target", mappings[-1]
        )

    components = mappings.pop()
    while mappings:
        components = _relabel_nodes(mappings.pop(), "component", components)
    return components


def _find_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("node"))
        for endpoint in ("source", "target")
    ]
    by_node = add_reverse_edges(edges).groupBy(col("source").alias("node"))
    return by_node.agg(F.min(least(*hashed_endpoints))["node"].alias("component"))


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its mapped component, leaving unmapped nodes unchanged."""
    lookup = mapping.select(
        col("node").alias(node_col), col("component").alias("_into")
    )
    joined = join_skewed(df, lookup, [node_col], "left")
    return joined.withColumn(node_col, coalesce("_into", node_col)).drop("_into")


def song_identity_groups(plays: DataFrame) -> DataFrame:
    """Group track ids that match on song link, or on artist and title, directly or transitively.

    Tracks sharing a match key are linked to a single representative track rather than pairwise.
    """
    variants = materialize(
        plays.filter(col("track_id").isNotNull())
        .groupBy("track_id", "song_link", "artist_id", "song_name")
        .count()
    )
    match_keys = array(
        array(null_if_empty(col("song_link"))),
        array("artist_id", normalize_name("song_name")),
    )
    track_keys = variants.select(
        col("track_id").alias("source"), explode(match_keys).alias("clue")
    )
    track_keys = track_keys.filter(forall("clue", isnotnull))
    representatives = track_keys.groupBy("clue").agg(F.min("source").alias("target"))
    components = connected_components(
        join_skewed(track_keys, representatives, ["clue"])
    )

    tracks = variants.groupBy("track_id").agg(F.sum("count").alias("plays"))
    track_components = materialize(
        _relabel_nodes(
            tracks.withColumn("component", col("track_id")), "component", components
        )
    )
    songs = track_components.groupBy("component").agg(
        F.min("track_id").alias("song_id"),
        F.count("*").alias("group_tracks"),
        F.sum("plays").alias("group_plays"),
    )
    return join_skewed(track_components, songs, ["component"]).drop(
        "component", "plays"
    )

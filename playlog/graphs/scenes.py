"""Detect scenes: communities of artists played back to back more often than expected by chance.

Uses the Louvain method (Blondel et al., 2008). Nodes move between scenes while the weighted
modularity improves. Each scene is then contracted into a single node, and the process repeats.
"""

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from playlog.execution import materialize, materialize_with_metrics
from playlog.functions.numbers import coalesce_zero
from playlog.graphs.edges import to_undirected
from playlog.operators.joins import join_skewed
from playlog.operators.named_queries import get_non_empty_genres
from playlog.operators.sessions import transitions

log = logging.getLogger(__name__)

# A level has converged when the total modularity gain of all candidate moves is below this value.
TOLERANCE = 0.002
MIN_GAIN_OVER_GENRE_BASELINE = 0.05

_MOVE_FRACTION = 0.8


def artist_scenes(
    activity: DataFrame, genres: DataFrame, min_gain: float = TOLERANCE
) -> DataFrame:
    """Cluster the artists that have transitions into scenes by optimizing weighted modularity.

    The result is compared with a baseline that groups artists by genre. If it does not beat the
    baseline by ``MIN_GAIN_OVER_GENRE_BASELINE``, detection is rerun starting from the genre groups.
    A warning is logged if neither run reaches that margin.
    """
    edges = materialize(to_undirected(transitions(activity, "artist_id")))
    artists = edges.groupBy("source").agg(F.sum("weight").alias("strength"))
    memberships, modularity = detect_communities(edges, min_gain)

    artist_genres = artists.join(
        get_non_empty_genres(genres).toDF("source", "genre"), "source", "left"
    )
    genre_label = coalesce(
        concat(lit("genre "), "genre"), concat(lit("artist "), "source")
    )
    genre_memberships = artist_genres.select("source", genre_label.alias("scene"))
    genre_edges = _contract_graph(edges, genre_memberships)
    target_modularity = (
        _compute_singleton_modularity(genre_edges) + MIN_GAIN_OVER_GENRE_BASELINE
    )
    if modularity < target_modularity:
        parent_scenes, seeded_modularity = detect_communities(
            materialize(genre_edges), min_gain
        )
        if seeded_modularity > modularity:
            memberships = _compose_memberships(genre_memberships, parent_scenes)
            modularity = seeded_modularity
        if modularity < target_modularity:
            log.warning(
                "the scenes, at modularity %.3f, add little to the genres", modularity
            )

    scenes = memberships.groupBy("scene").agg(
        F.min("source").alias("scene_id"), F.count("*").alias("scene_size")
    )
    return join_skewed(memberships.join(artists, "source"), scenes, ["scene"]).select(
        col("source").alias("artist_id"), "strength", "scene_id", "scene_size"
    )


def detect_communities(
    edges: DataFrame, min_gain: float = TOLERANCE
) -> tuple[DataFrame, float]:
    """Return the ``scene`` of each ``source`` node and the resulting modularity.

    ``edges`` must be materialized and symmetric.
    """
    memberships, modularity, has_merged = _run_local_moving(edges, min_gain)
    if not has_merged:
        return memberships, modularity
    parent_scenes, modularity = detect_communities(
        materialize(_contract_graph(edges, memberships)), min_gain
    )
    return materialize(_compose_memberships(memberships, parent_scenes)), modularity


def _run_local_moving(
    edges: DataFrame, min_gain: float
) -> tuple[DataFrame, float, bool]:
    """Run the local moving phase of one Louvain level, from singleton scenes to convergence.

    Simultaneous moves can cancel out, so only a sample of nodes moves in each iteration. An
    iteration is accepted only if modularity increases; otherwise it is retried with fewer moves.
    """
    is_self_loop = col("source") == col("target")
    nodes = edges.groupBy("target").agg(
        F.sum("weight").alias("strength"),
        coalesce_zero(F.sum(when(is_self_loop, col("weight")))).alias("weight"),
    )
    self_loops = nodes.withColumn("source", col("target"))
    enriched_edges, graph_metrics = materialize_with_metrics(
        join_skewed(
            edges.filter(~is_self_loop), nodes.drop("weight"), ["target"]
        ).unionByName(self_loops),
        weight=coalesce(F.sum("weight"), lit(1)),
    )
    singletons = enriched_edges.filter(is_self_loop).withColumn("scene", col("source"))
    memberships, metrics = _score_moves(
        singletons, enriched_edges, graph_metrics["weight"]
    )

    move_fraction = _MOVE_FRACTION
    initial_modularity = metrics["modularity"]
    for iteration in count():
        if metrics["gain"] < min_gain or move_fraction * metrics["movers"] < 0.1:
            break
        sample_hash = pmod(xxhash64(lit(iteration), "source"), lit(2**32)) / 2**32
        scene = when(sample_hash < move_fraction, col("best_scene")).otherwise(
            col("scene")
        )
        new_memberships, new_metrics = _score_moves(
            memberships.withColumn("scene", scene),
            enriched_edges,
            graph_metrics["weight"],
        )
        if new_metrics["modularity"] > metrics["modularity"]:
            memberships = new_memberships
            metrics = new_metrics
        else:
            move_fraction *= _MOVE_FRACTION
    return (
        memberships.select("source", "scene"),
        metrics["modularity"],
        metrics["modularity"] > initial_modularity,
    )


def _score_moves(
    memberships: DataFrame, edges: DataFrame, total_weight: int
) -> tuple[DataFrame, dict]:
    """Add each node's ``best_scene`` and compute the current ``modularity`` and potential ``gain``.

    Each edge carries its target's ``strength`` and makes its source's scene a candidate for that
    target. A node's self-loop makes its current scene a candidate and holds its internal weight.
    """
    scene_strengths = memberships.groupBy("scene").agg(
        F.sum("strength").alias("scene_strength")
    )
    node_scenes = join_skewed(
        memberships.select("source", "scene"), scene_strengths, ["scene"]
    )
    is_self_loop = col("source") == col("target")
    candidates = (
        join_skewed(edges, node_scenes, ["source"])
        .groupBy("target", "strength", "scene", "scene_strength")
        .agg(
            F.sum("weight").alias("weight"),
            F.sum(when(is_self_loop, col("weight"))).alias("loop"),
        )
    )
    is_current = col("loop").isNotNull()
    strength = col("strength")
    excess_weight = col("weight") - strength * (col("scene_strength") / total_weight)
    score = excess_weight - coalesce_zero(
        col("loop") - strength * (strength / total_weight)
    )
    candidate = struct(score.alias("fit"), is_current.alias("is_home"), "scene")
    best = F.max(candidate)
    current = F.max(when(is_current, candidate))
    scored_nodes = candidates.groupBy(col("target").alias("source"), "strength").agg(
        current["scene"].alias("scene"),
        best["scene"].alias("best_scene"),
        ((best["fit"] - current["fit"]) * 2 / total_weight).alias("gain"),
        (F.sum(when(is_current, excess_weight)) / total_weight).alias("modularity"),
    )
    metric_exprs = {name: coalesce_zero(F.sum(name)) for name in ("gain", "modularity")}
    return materialize_with_metrics(
        scored_nodes, movers=count_if(col("gain") > 0), **metric_exprs
    )


def _contract_graph(edges: DataFrame, memberships: DataFrame) -> DataFrame:
    """Contract each scene into a single node. Edges within a scene become a self-loop."""
    for endpoint in ("source", "target"):
        scenes = memberships.select(col("source").alias(endpoint), "scene")
        edges = (
            join_skewed(edges, scenes, [endpoint])
            .drop(endpoint)
            .withColumnRenamed("scene", endpoint)
        )
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _compose_memberships(memberships: DataFrame, parent_scenes: DataFrame) -> DataFrame:
    """Map each node to the parent scene that its current scene was merged into."""
    with_parents = join_skewed(
        memberships, parent_scenes.toDF("scene", "larger"), ["scene"]
    )
    return with_parents.select("source", col("larger").alias("scene"))


def _compute_singleton_modularity(edges: DataFrame) -> float:
    loop_weight = when(col("source") == col("target"), col("weight"))
    nodes = edges.groupBy("source").agg(
        F.sum("weight").alias("all"), F.sum(loop_weight).alias("inside")
    )
    total_weight, internal_weight, sum_of_squares = nodes.agg(
        F.sum("all"), coalesce_zero(F.sum("inside")), F.sum(F.pow("all", 2))
    ).first()
    return (
        internal_weight / total_weight - sum_of_squares / total_weight**2
        if total_weight
        else 0.0
    )

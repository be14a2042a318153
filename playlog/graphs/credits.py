"""Collaboration graph of artists credited on the same track."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_sort,
    col,
    explode,
    lit,
    sha2,
    struct,
    to_json,
    when,
)

from playlog.execution import materialize, materialize_with_metrics
from playlog.operators.joins import join_skewed, join_salted
from playlog.operators.named_queries import get_non_empty_genres
from playlog.operators.ranking import build_descending_order
from playlog.sources.responses import parse_usable_polls

_CHECKPOINT_INTERVAL = 3


def build_collaboration_edges(responses: DataFrame) -> DataFrame:
    """Build edges between artists who share a track, plus a self-loop for every credited artist.

    Credit lists are deduplicated before exploding, so repeated polls of a track are expanded once.
    The self-join is salted to spread very long credit lists across several tasks.
    """
    artist_ids = array_sort(array_distinct(array_compact("item.track.artists.id")))
    artist_credits = materialize(
        parse_usable_polls(responses)
        .select(explode("items").alias("item"))
        .select(artist_ids.alias("credited"))
        .distinct()
        .withColumn("credits", sha2(to_json("credited"), 256))
        .select("credits", explode("credited").alias("source"))
    )
    pairs = join_salted(
        artist_credits, artist_credits.toDF("credits", "target"), ["credits"]
    )
    return pairs.select("source", "target").distinct()


def propagate_labels(edges: DataFrame, seeds: DataFrame, message: Column) -> DataFrame:
    """Propagate labels breadth-first from ``seeds`` (``source``, ``label``) to all reachable nodes.

    Nodes visited in one step send ``message`` to their neighbours in the next. Each node records the
    ``step`` of its first visit and takes that step's most frequent message as its ``label``,
    breaking ties by smallest value. ``edges`` must include a self-loop for every node.
    """
    visited = seeds.select("source", "label", lit(0).alias("step"))
    is_self_loop = col("source") == col("target")
    best_candidate = F.min(struct("step", (-col("count")).alias("order"), "label"))
    for step in count(1):
        visited = (
            join_skewed(visited, edges, ["source"])
            .filter(is_self_loop | (col("step") == step - 1))
            .groupBy(
                "target",
                when(is_self_loop, col("step")).otherwise(step).alias("step"),
                when(is_self_loop, col("label")).otherwise(message).alias("label"),
            )
            .count()
            .groupBy(col("target").alias("source"))
            .agg(
                best_candidate["label"].alias("label"),
                best_candidate["step"].alias("step"),
            )
        )
        if step % _CHECKPOINT_INTERVAL == 0:
            visited, metrics = materialize_with_metrics(
                visited, last_step=F.max("step")
            )
            if metrics["last_step"] != step:
                break
    return visited


def propagate_genres(responses: DataFrame, genres: DataFrame) -> DataFrame:
    """Fill in missing artist genres with the most frequent genre among their nearest collaborators."""
    edges = materialize(build_collaboration_edges(responses))
    artists = edges.filter(col("source") == col("target")).select("source")
    seeds = get_non_empty_genres(genres).toDF("source", "label")
    labelled = artists.join(
        propagate_labels(edges, seeds, col("label")), "source", "left"
    )
    return labelled.toDF("artist_id", "genre", "assigned_round")


def collaboration_distance(responses: DataFrame) -> DataFrame:
    """Return each artist's shortest-path distance and next hop to the highest-degree artist."""
    edges = materialize(build_collaboration_edges(responses))
    artists = edges.groupBy("source").agg((F.count("*") - 1).alias("collaborators"))
    hub = artists.orderBy(*build_descending_order("collaborators", "source")).limit(1)
    distances = propagate_labels(
        edges, hub.withColumn("label", lit(None).cast("string")), col("source")
    )
    return artists.join(distances, "source", "left").select(
        col("source").alias("artist_id"),
        "collaborators",
        col("step").alias("distance"),
        col("label").alias("via_artist_id"),
    )

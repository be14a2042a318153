"""Recommend unplayed artists from the scenes (artist communities) in a listener's history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, sequence

from playlog.execution import materialize, materialize_with_metrics, run_concurrently
from playlog.functions.times import time_literal
from playlog.graphs.edges import to_undirected
from playlog.graphs.scenes import detect_communities
from playlog.operators.joins import join_skewed
from playlog.operators.ranking import (
    build_descending_order,
    add_row_numbers_by_range,
    top_n,
)
from playlog.operators.sessions import transitions

NUM_RECOMMENDATIONS = 10

_LISTENER_ARTIST_KEY = ["listener_id", "artist_id"]
_RANKS_PER_ROW = 1024


def recommend_artists(
    activity: DataFrame, cutoff: datetime, limit: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Recommend up to ``limit`` artists per listener that they had not played before ``cutoff``.

    Scenes are communities in the artist transition graph. The score is the probability that a
    listener plays an artist next, under an equal mixture of two distributions weighted by audience
    size: one over the listener's own scenes and one over all artists.

    Artist rankings within a scene are the same for all listeners, so the exact top results come
    from the top of the per-scene and global rankings, without scoring the whole catalogue.
    """
    history = activity.filter(col("played_at_utc") < time_literal(cutoff))
    (interactions, metrics), (scenes, _) = run_concurrently(
        activity.sparkSession,
        lambda: materialize_with_metrics(
            history.select(*_LISTENER_ARTIST_KEY).dropna().distinct(), rows=count("*")
        ),
        lambda: detect_communities(
            materialize(to_undirected(transitions(history, "artist_id")))
        ),
    )
    audiences = interactions.groupBy("artist_id").agg(count("*").alias("audience"))
    scene_artists = audiences.join(scenes.toDF("artist_id", "scene"), "artist_id")
    scene_totals = scene_artists.groupBy("scene").agg(
        F.sum("audience").alias("scene_audience")
    )
    scene_artists = join_skewed(scene_artists, scene_totals, ["scene"])
    scene_candidates, global_candidates = run_concurrently(
        activity.sparkSession,
        lambda: _get_top_unplayed_artists(
            interactions, scene_artists, ["scene"], limit
        ),
        lambda: _get_top_unplayed_artists(interactions, audiences, [], limit),
    )

    global_score = col("audience") / max(metrics["rows"], 1)
    scene_score = col("heard") / col("count") * col("audience") / col("scene_audience")
    candidates = (
        join_skewed(
            scene_candidates,
            interactions.groupBy("listener_id").count(),
            ["listener_id"],
        )
        .select(*_LISTENER_ARTIST_KEY, (global_score + scene_score).alias("score"))
        .unionByName(
            global_candidates.select(*_LISTENER_ARTIST_KEY, global_score.alias("score"))
        )
        .groupBy(*_LISTENER_ARTIST_KEY)
        .agg((F.max("score") / 2).alias("score"))
    )
    top_artists = top_n(
        candidates, ["listener_id"], build_descending_order("score", "artist_id"), limit
    )
    return top_artists.select("listener_id", "rank", "artist_id", "score")


def _get_top_unplayed_artists(
    interactions: DataFrame, artists: DataFrame, group_cols: Sequence[str], limit: int
) -> DataFrame:
    """Return the top-ranked unplayed artists in each group where a listener has played an artist.

    If a listener has played n artists in a group, only the top n + ``limit`` ranks are needed.
    """
    rankings = materialize(
        add_row_numbers_by_range(
            artists,
            "place",
            group_cols,
            build_descending_order("audience", "artist_id"),
        )
    )
    played_artist_counts = (
        join_skewed(interactions, rankings, ["artist_id"])
        .groupBy("listener_id", *group_cols)
        .agg(count("*").alias("heard"))
    )
    chunk_start = col("first")
    max_rank = col("heard") + limit
    candidate_ranks = played_artist_counts.withColumn(
        "first", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW)))
    ).withColumn(
        "place",
        explode(
            sequence(chunk_start, least(chunk_start + _RANKS_PER_ROW - 1, max_rank))
        ),
    )
    return join_skewed(candidate_ranks, rankings, [*group_cols, "place"]).join(
        interactions, _LISTENER_ARTIST_KEY, "left_anti"
    )

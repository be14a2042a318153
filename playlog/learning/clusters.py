"""Cluster listeners by their genre distribution.

Runs k-means on the sparse table of (listener, genre) shares. Centroids are also a DataFrame, with
one row per genre, so it scales to any number of genres without building dense profile vectors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    bit_xor,
    col,
    count_if,
    desc,
    get,
    greatest,
    lit,
    sqrt,
    struct,
    when,
    xxhash64,
)

from playlog.execution import materialize, materialize_with_metrics
from playlog.functions.numbers import coalesce_zero
from playlog.operators.joins import join_skewed
from playlog.operators.named_queries import count_plays_by_genre
from playlog.operators.ranking import top_n

NUM_CLUSTERS = 8
# The fit converges once at most this fraction of listeners is closer to another centroid.
MAX_MISASSIGNED_FRACTION = 0.02

_EPSILON = 1e-12


def genre_profiles(activity: DataFrame, genres: DataFrame) -> DataFrame:
    """Return each genre's ``share`` of a listener's plays, ignoring plays without a genre."""
    counts = count_plays_by_genre(activity, genres)
    totals = counts.groupBy("listener_id").agg(F.sum("play_count").alias("total"))
    share = (col("play_count") / col("total")).alias("share")
    return join_skewed(counts, totals, ["listener_id"]).select(
        "listener_id", "genre", share
    )


def taste_clusters(
    activity: DataFrame, genres: DataFrame, clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return each listener's cluster, top genre and distance to the cluster centroid.

    Iterates until few listeners are misassigned and clusters are empty only if there are too few
    distinct profiles. Each iteration lowers the sum of squared distances, so the loop terminates.
    """
    profiles = materialize(genre_profiles(activity, genres))
    listeners = materialize(
        profiles.groupBy("listener_id").agg(
            F.min(struct(-col("share"), "genre"))["genre"].alias("top_genre"),
            F.sum(F.pow("share", 2)).alias("norm"),
            bit_xor(xxhash64("genre", "share")).alias("profile"),
        )
    )
    profiles = materialize(join_skewed(profiles, listeners, ["listener_id"]))
    seeds = _seeds(listeners, clusters)
    seed_index = array_position(lit(seeds).cast("array<long>"), col("listener_id")) - 1
    members = listeners.select("listener_id", seed_index.cast("int").alias("cluster"))
    sizes = [1] * max(len(seeds), 1)

    while True:
        assignments, next_sizes, num_misassigned = _find_nearest_centroids(
            join_skewed(profiles, members, ["listener_id"]), sizes
        )
        if not all(sizes):
            farthest = assignments.orderBy(desc("squared"), "listener_id").first()
            if farthest.squared > _EPSILON:
                members, sizes = _reseed_empty_cluster(
                    assignments, sizes, farthest.profile, farthest.cluster
                )
                continue
        all_assigned = sum(sizes) >= sum(next_sizes)
        if all_assigned and num_misassigned <= MAX_MISASSIGNED_FRACTION * sum(sizes):
            distance = sqrt(greatest(F.round("squared", 14), lit(0.0))).alias(
                "distance"
            )
            return assignments.select("listener_id", "top_genre", "cluster", distance)
        members = assignments.select("listener_id", col("nearest").alias("cluster"))
        sizes = next_sizes


def _seeds(listeners: DataFrame, clusters: int) -> list[int]:
    """Select seed listeners with distinct profiles, preferring different, popular top genres."""
    distinct = listeners.groupBy("top_genre", "profile").agg(
        F.min("listener_id").alias("seed")
    )
    candidates = top_n(distinct, ["top_genre"], ["profile"], clusters)
    ranked = join_skewed(
        candidates, listeners.groupBy("top_genre").count(), ["top_genre"]
    )
    return [
        row.seed for row in ranked.orderBy("rank", desc("count"), "seed").take(clusters)
    ]


def _find_nearest_centroids(
    shares: DataFrame, sizes: list[int]
) -> tuple[DataFrame, list[int], int]:
    """Find each listener's ``nearest`` centroid and ``squared`` distance to their current one.

    Also returns the cluster sizes after reassignment and the number of misassigned listeners.
    """
    share = col("share")
    cluster = col("cluster")
    cluster_ids = range(len(sizes))
    centroid_cols = [f"centre_{i}" for i in cluster_ids]

    def mean_share(cluster_id: int) -> Column:
        return coalesce_zero(F.sum(when(cluster == cluster_id, share))) / max(
            sizes[cluster_id], 1
        )

    centroids, squared_norms = materialize_with_metrics(
        shares.groupBy("genre").agg(
            *[mean_share(i).alias(centroid_cols[i]) for i in cluster_ids]
        ),
        **{name: coalesce_zero(F.sum(F.pow(name, 2))) for name in centroid_cols},
    )
    dot_products = [F.sum(share * col(name)).alias(name) for name in centroid_cols]
    sq_distances = array(
        *[
            when(lit(size > 0), col("norm") - 2 * col(name) + squared_norms[name])
            for name, size in zip(centroid_cols, sizes)
        ]
    )
    current_sq_distance = get("squares", cluster)
    min_sq_distance = array_min("squares")
    nearest = when(
        current_sq_distance <= min_sq_distance + _EPSILON, cluster
    ).otherwise((array_position("squares", min_sq_distance) - 1).cast("int"))
    listener_cols = ["listener_id", "top_genre", "profile", "cluster"]
    assignments, counts = materialize_with_metrics(
        join_skewed(shares, centroids, ["genre"])
        .groupBy(*listener_cols, "norm")
        .agg(*dot_products)
        .withColumn("squares", sq_distances)
        .select(
            *listener_cols,
            nearest.alias("nearest"),
            current_sq_distance.alias("squared"),
        ),
        misplaced=count_if(col("nearest") != cluster),
        **{centroid_cols[i]: count_if(col("nearest") == i) for i in cluster_ids},
    )
    return assignments, [counts[name] for name in centroid_cols], counts["misplaced"]


def _reseed_empty_cluster(
    assignments: DataFrame, sizes: list[int], profile_hash: int, cluster_id: int
) -> tuple[DataFrame, list[int]]:
    """Reassign listeners with ``profile_hash`` from ``cluster_id`` to the first empty cluster."""
    should_reassign = (col("profile") == profile_hash) & (col("cluster") == cluster_id)
    empty_cluster, sizes = sizes.index(0), list(sizes)
    sizes[empty_cluster] = assignments.filter(should_reassign).count()
    sizes[cluster_id] -= sizes[empty_cluster]
    new_cluster = (
        when(should_reassign, empty_cluster).otherwise(col("cluster")).alias("cluster")
    )
    return assignments.select("listener_id", new_cluster), sizes

"""PageRank over the artist transition graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from playlog.execution import materialize, materialize_with_metrics
from playlog.functions.numbers import coalesce_zero
from playlog.operators.joins import join_skewed, union_by_name
from playlog.operators.sessions import transitions

DAMPING = 0.85
TOLERANCE = 0.001
_CHECKPOINT_INTERVAL = 5


def artist_flow_rank(
    activity: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute each artist's in/out transition counts and PageRank, within a relative ``tolerance``.

    Scores are proportional to the expected ``visits`` when one random walk starts at each artist and
    continues with probability ``damping``. This formulation needs no special case for dangling nodes.
    If further iterations change no artist's visits by more than some fraction of the lower bound
    given by the first iteration, then every artist is within that fraction of their converged value.
    """
    transition_counts = materialize(transitions(activity, "artist_id"))
    out_degrees = transition_counts.groupBy("source").agg(
        F.sum("weight").alias("transitions_out")
    )
    probability = (col("weight") * damping / col("transitions_out")).alias("chance")
    edges = materialize(
        join_skewed(transition_counts, out_degrees, ["source"]).select(
            *transition_counts.columns, probability
        )
    )
    artists = materialize(_build_artist_nodes(activity, edges))

    visits = artists.select("source", col("sure_visits").alias("visits"))
    while True:
        visits, metrics = _run_power_iterations(visits, artists, edges, damping)
        if not metrics["artists"] or metrics["moved"] <= tolerance / (2 + tolerance):
            break
        # At convergence as many walks end as start. Rescaling to match removes the slowest-decaying error.
        visits = visits.withColumn(
            "visits", col("visits") * (metrics["artists"] / metrics["ending"])
        )

    return visits.select(
        col("source").alias("artist_id"),
        "transitions_in",
        "transitions_out",
        (col("visits") / lit(metrics["total"])).alias("score"),
    )


def _build_artist_nodes(activity: DataFrame, edges: DataFrame) -> DataFrame:
    played_artists = activity.select(col("artist_id").alias("source")).dropna()
    in_edges = edges.select(
        col("target").alias("source"), col("weight").alias("in"), "chance"
    )
    out_edges = edges.select("source", col("weight").alias("out"))
    return (
        union_by_name(played_artists, in_edges, out_edges)
        .groupBy("source")
        .agg(
            coalesce_zero(F.sum("in")).alias("transitions_in"),
            coalesce_zero(F.sum("out")).alias("transitions_out"),
            (coalesce_zero(F.sum("chance")) + 1).alias("sure_visits"),
        )
    )


def _run_power_iterations(
    initial_visits: DataFrame, artists: DataFrame, edges: DataFrame, damping: float
) -> tuple[DataFrame, dict[str, float]]:
    """Run ``_CHECKPOINT_INTERVAL`` power iterations and return the visits and convergence metrics."""
    base_visits = artists.select("source", lit(1.0).alias("visits"))
    visits = initial_visits.select("source", "visits")
    for _ in range(_CHECKPOINT_INTERVAL):
        contributions = join_skewed(edges, visits, ["source"]).select(
            col("target").alias("source"),
            (col("visits") * col("chance")).alias("visits"),
        )
        visits = (
            contributions.union(base_visits)
            .groupBy("source")
            .agg(F.sum("visits").alias("visits"))
        )

    previous_visits = initial_visits.select("source", col("visits").alias("before"))
    stop_probability = when(col("transitions_out") > 0, 1 - damping).otherwise(1.0)
    return materialize_with_metrics(
        visits.join(artists, "source").join(previous_visits, "source"),
        artists=count("*"),
        total=F.sum("visits"),
        ending=F.sum(col("visits") * stop_probability),
        moved=F.max(F.abs(col("visits") - col("before")) / col("sure_visits")),
    )

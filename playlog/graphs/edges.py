"""Helpers for edge lists: DataFrames with ``source`` and ``target`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse in a single pass over ``edges``."""
    reverse_edge = struct(col("target").alias("source"), col("source").alias("target"))
    attribute_cols = [
        name for name in edges.columns if name not in ("source", "target")
    ]
    return edges.select(
        inline(array(struct("source", "target"), reverse_edge)), *attribute_cols
    )


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return a symmetric edge list, with ``weight`` summed over both directions."""
    return (
        add_reverse_edges(edges)
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )

"""Ranking within groups without sorting a whole group in one task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from playlog.execution import materialize

MAX_PUSHDOWN_LIMIT = 1000
NUM_SALT_BUCKETS = 256


def build_descending_order(measure: str, *tiebreakers: str) -> list[Column]:
    """Build a sort order: ``measure`` descending, then ``tiebreakers`` ascending, nulls last."""
    return [desc(measure), *[asc_nulls_last(name) for name in tiebreakers]]


def top_n(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered in a ``rank`` column.

    Spark pushes a constant limit of up to ``MAX_PUSHDOWN_LIMIT`` below the shuffle, so a skewed
    group shuffles at most ``limit`` rows per task. Larger limits use salted two-stage ranking.
    """
    if limit > MAX_PUSHDOWN_LIMIT:
        return top_n_with_group_limits(df, group_cols, order_by, lit(limit))
    return _rank_and_limit(df, group_cols, order_by, limit)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``key_cols``, keeping the first row according to ``order_by``."""
    return top_n(df, key_cols, order_by, 1).drop("rank")


def top_n_with_group_limits(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: Column,
    max_limit: float = math.inf,
) -> DataFrame:
    """Return the top rows like :func:`top_n`, with a separate limit for each group.

    Spark can only push down the limits if all are known to be small. Otherwise, rows are ranked
    within salt buckets first, and each bucket's top rows are then ranked across the group.
    """
    if max_limit <= MAX_PUSHDOWN_LIMIT:
        return top_n(df, group_cols, order_by, int(max_limit)).filter(
            col("rank") <= limit
        )

    salt = pmod(xxhash64(*df.columns), lit(NUM_SALT_BUCKETS))
    return _rank_and_limit(
        _rank_and_limit(df, [*group_cols, salt], order_by, limit),
        group_cols,
        order_by,
        limit,
    )


def _rank_and_limit(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: Column | int,
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def add_row_numbers_by_block(
    df: DataFrame,
    name: str,
    group_cols: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add 1-based row numbers per group, ordered by ``block`` ascending and then ``order_by``.

    Each block is sorted independently. Block offsets come from a per-group window over the block
    sizes alone, so ``block`` must have bounded cardinality within each group.
    The columns in ``group_cols`` must not be null.
    """
    block_key = [*group_cols, "_block"]
    block_size = col("_size")
    block_row_number = F.row_number().over(
        Window.partitionBy(*block_key).orderBy(*order_by)
    )
    # Both sides of the join reuse one shuffle only if their optimized subplans match. Wrapping the
    # block in a struct avoids a null filter, and reading sizes from whole rows prevents pruning.
    numbered = df.withColumn("_block", struct(block)).withColumn(name, block_row_number)
    last_row = F.max(struct(name, *df.columns))
    cumulative_size = F.sum(block_size).over(
        Window.partitionBy(*group_cols).orderBy("_block")
    )
    block_offsets = (
        numbered.groupBy(*block_key)
        .agg(last_row[name].alias("_size"))
        .select(*block_key, (cumulative_size - block_size).alias("_start"))
    )
    row_number = (col("_start") + col(name)).alias(name)
    return numbered.join(block_offsets, block_key).select(*df.columns, row_number)


def add_row_numbers_by_range(
    df: DataFrame,
    name: str,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add row numbers like :func:`add_row_numbers_by_block` when there is no natural block column.

    Spark's balanced range partitions serve as blocks, so there is at most one per task. They are
    materialized first because the range boundaries could change on recomputation.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    return add_row_numbers_by_block(
        materialize(partitioned), name, group_cols, col("_range"), order_by
    ).drop("_range")

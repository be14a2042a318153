"""Skew-resistant window operations on time-ordered data.

One listener or artist can account for a large share of rows, so no window sorts all of a group's
rows in one task. Rows are partitioned into time blocks that are sorted independently. Boundaries
are handled by replicating nearby rows or by using one summary row per block. The number of blocks
is bounded by the time range of the data.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from playlog.functions.times import interval_literal, time_bucket

BLOCK_DURATION = timedelta(hours=6)

RunRule = Callable[[Column, Column], Column]


def _get_time_block(timestamp: Column) -> Column:
    """Return a non-null block id, since a null filter on one join side prevents shuffle reuse."""
    return coalesce(time_bucket(timestamp, BLOCK_DURATION), lit(-1))


def with_next_row(
    df: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    tolerance: timedelta,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Add a ``next`` struct with the timestamp and ``columns`` of the next row in the group.

    The struct is null if there is no next row within ``tolerance``, inclusive.
    """
    timestamp = col(time_col)
    max_gap = interval_literal(tolerance)
    source_block = _get_time_block(timestamp)
    target_blocks = sequence(_get_time_block(timestamp - max_gap), source_block)
    block_window = Window.partitionBy(*group_cols, "_block").orderBy(time_col)
    return (
        df.withColumn("_block", explode(target_blocks))
        .withColumn("next", lead(struct(time_col, *columns)).over(block_window))
        .filter(col("_block") == source_block)
        .withColumn(
            "next", when(col("next")[time_col] <= timestamp + max_gap, col("next"))
        )
        .drop("_block")
    )


def with_nearest_events(
    df: DataFrame,
    events: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Perform a backward and forward as-of join using a union and sort instead of a range join.

    Adds ``before`` and ``after``: the group's last event at or before each row and its first at
    or after it, as structs of the events' other columns. Each is null if outside ``tolerance``.
    """
    timestamp = col(time_col)
    max_gap = interval_literal(tolerance)
    value_cols = [
        name for name in events.columns if name not in (*group_cols, time_col)
    ]
    target_blocks = sequence(
        _get_time_block(timestamp - max_gap), _get_time_block(timestamp + max_gap)
    )
    combined = df.withColumn("_block", _get_time_block(timestamp)).unionByName(
        events.select(
            *group_cols,
            time_col,
            struct(time_col, *value_cols).alias("_event"),
            explode(target_blocks).alias("_block"),
        ),
        allowMissingColumns=True,
    )
    block_window = Window.partitionBy(*group_cols, "_block")
    before, after = col("before"), col("after")
    return (
        combined.withColumn(
            "before", F.max("_event").over(block_window.orderBy(timestamp))
        )
        .withColumn(
            "after", F.min("_event").over(block_window.orderBy(timestamp.desc()))
        )
        .filter(col("_event").isNull())
        .select(
            *df.columns,
            when(before[time_col] >= timestamp - max_gap, before).alias("before"),
            when(after[time_col] <= timestamp + max_gap, after).alias("after"),
        )
    )


def with_preceding_max(
    df: DataFrame, name: str, group_cols: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Add the maximum of ``value_col`` over the group's earlier rows, or null if there are none."""
    block_key = [*group_cols, "_block"]
    with_blocks = df.withColumn("_block", _get_time_block(col(time_col)))
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    prior_blocks_max = F.max(value_col).over(
        preceding_frame.partitionBy(*group_cols).orderBy("_block")
    )
    in_block_max = F.max(value_col).over(
        preceding_frame.partitionBy(*block_key).orderBy(time_col)
    )
    prior_max_by_block = (
        with_blocks.groupBy(*block_key)
        .agg(F.max(value_col).alias(value_col))
        .select(*block_key, prior_blocks_max.alias(name))
    )
    return with_blocks.join(prior_max_by_block, block_key).select(
        *df.columns, greatest(name, in_block_max).alias(name)
    )


def assign_run_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    rules: Mapping[str, RunRule],
) -> DataFrame:
    """Number each group's runs of consecutive rows from 1 (gaps and islands), once per rule.

    ``order_by`` must start with a timestamp column and be unique within a group. Each rule takes
    the previous and current rows as structs and returns whether the run continues; null is treated
    as false. The rule's name is used for the output column containing the run number.
    """
    block_key = [*group_cols, "_block"]
    cumulative_frame = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    block_window = Window.partitionBy(*block_key).orderBy(*order_by)
    group_window = Window.partitionBy(*group_cols).orderBy("_block")
    value_cols = [name for name in df.columns if name not in (*group_cols, *order_by)]
    previous = col("_previous")
    current = col("_row")

    def flag_run_start(rule: RunRule) -> Column:
        return when(previous.isNotNull() & rule(previous, current), 0).otherwise(1)

    def get_run_index_in_block(rule: RunRule) -> Column:
        run_start_flag = when(previous.isNull(), 0).otherwise(flag_run_start(rule))
        return F.sum(run_start_flag).over(
            cumulative_frame.partitionBy(*block_key).orderBy(*order_by)
        )

    def get_first_run_number(name: str, rule: RunRule) -> Column:
        cumulative_runs = F.sum(flag_run_start(rule) + col(name)).over(
            cumulative_frame.partitionBy(*group_cols).orderBy("_block")
        )
        return (cumulative_runs - col(name)).alias(f"_first_{name}")

    numbered = (
        df.withColumn("_block", _get_time_block(col(order_by[0])))
        .withColumn("_previous", lag(struct(*order_by, *value_cols)).over(block_window))
        .withColumn("_row", struct(*order_by, *value_cols))
        .withColumns(
            {name: get_run_index_in_block(rule) for name, rule in rules.items()}
        )
    )
    block_offsets = (
        numbered.groupBy(*block_key)
        .agg(
            F.min(current).alias("_row"),
            F.max(current).alias("_last"),
            *[F.max(name).alias(name) for name in rules],
        )
        .withColumn("_previous", lag("_last").over(group_window))
        .select(
            *block_key,
            *[get_first_run_number(name, rule) for name, rule in rules.items()],
        )
    )
    return numbered.join(block_offsets, block_key).select(
        *df.columns,
        *[(col(f"_first_{name}") + col(name)).alias(name) for name in rules],
    )

"""Join and union helpers for tables with skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from playlog.execution import materialize_with_metrics
from playlog.functions.numbers import coalesce_zero

PAIRS_PER_SLICE = 2_000_000
PAIRS_PER_TASK = 500_000
TASK_COLUMN = "_task"

_MAX_TASKS = 100_000
_FILTER_BUCKETS = 2**20


def join_skewed(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns in a way that lets Spark split a hot key across tasks.

    Adaptive query execution (AQE) splits a skewed join only if both sides are shuffled for that
    join alone. With plain equality, an adjacent aggregation on the same key shares the join's
    shuffle, and the hot key stays in one task. Null-safe equality partitions on derived keys, so
    the join always gets its own shuffles. It also lets null keys match.
    """
    key_aliases = {name: f"_other_{name}" for name in on}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(other.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_salted(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join with salting, for keys that may be skewed on both sides. Null keys do not match.

    AQE sizes tasks by their input, so it cannot anticipate many-to-many fan-out. This measures the
    output size per key, salts the ``rows`` of each hot key, and replicates the matching ``other``
    rows for every salt. Both sides are read twice, so they should be materialized or cheap.
    """
    one = lit(1)
    tagged_keys = union_by_name(
        rows.select(*on, one.alias("_row")), other.select(*on, one.alias("_other"))
    )
    pair_count = count("_row").cast("double") * count("_other")
    hot_keys, metrics = materialize_with_metrics(
        tagged_keys.groupBy(*on)
        .agg(least(ceil(pair_count / PAIRS_PER_SLICE), count("_row")).alias("_slices"))
        .filter(col("_slices") > 1),
        slices=F.sum("_slices"),
    )
    if not metrics["slices"]:
        return rows.join(other, list(on))

    num_salts = coalesce("_slices", lit(1))
    salted_key = [*on, "_slice"]
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = shuffle_partitions + min(metrics["slices"], _MAX_TASKS)

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = join_skewed(df, hot_keys, on, "left").withColumn("_slice", salt)
        return salted.drop("_slices").repartition(num_partitions, *salted_key)

    salted_rows = salt_and_repartition(rows, pmod(xxhash64(*rows.columns), num_salts))
    replicated_other = salt_and_repartition(
        other, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_other, salted_key).drop("_slice")


def join_for_aggregation(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    group_key: Sequence[str],
    item_key: Sequence[str],
) -> DataFrame:
    """Join like :func:`join_salted`, co-locating the output for each group and item in one task.

    Aggregations and windows whose keys include ``TASK_COLUMN`` then run without shuffling the join
    output. ``group_key`` is a subset of ``on``, and ``item_key`` lists columns of ``rows``. A hot
    group is salted by item across several tasks, each with a copy of the group's ``other`` rows.
    """
    one = lit(1)
    tagged_keys = union_by_name(
        rows.select(*on, one.alias("_row")), other.select(*on, one.alias("_other"))
    )
    load = count("_row") / PAIRS_PER_TASK * count("_other")
    key_loads = tagged_keys.groupBy(*on).agg(load.alias("_load"))
    group_loads, metrics = materialize_with_metrics(
        key_loads.groupBy(*group_key).agg(F.sum("_load").alias("_load")),
        tasks=coalesce_zero(ceil(F.sum("_load"))),
    )
    num_tasks = rows.sparkSession.sparkContext.defaultParallelism + min(
        metrics["tasks"], _MAX_TASKS
    )
    hot_groups = broadcast(group_loads.filter(col("_load") > 1))
    num_salts = least(ceil(coalesce("_load", one)), lit(num_tasks))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = join_skewed(df, hot_groups, group_key, "left").withColumn(
            "_slice", salt
        )
        task_id = pmod(F.hash(*group_key) + col("_slice"), lit(num_tasks)).cast("int")
        return salted.select(*df.columns, task_id.alias(TASK_COLUMN)).repartitionById(
            num_tasks, TASK_COLUMN
        )

    salted_rows = salt_and_repartition(rows, pmod(xxhash64(*item_key), num_salts))
    replicated_other = salt_and_repartition(
        other, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_other.hint("merge"), [TASK_COLUMN, *on])


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Filter ``rows`` to those matching ``keys`` without a shuffle, allowing false positives.

    Only the keys' hash buckets are broadcast, so the fixed bucket count bounds the broadcast size.
    """
    bucket = pmod(xxhash64(*on), lit(_FILTER_BUCKETS))
    cast_keys = keys.select(
        *[col(name).cast(rows.schema[name].dataType) for name in on]
    )
    key_buckets = broadcast(cast_keys.select(bucket.alias("_slot")).distinct())
    return rows.join(key_buckets, bucket == col("_slot"), "left_semi")


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls.

    Aggregating the union can replace several outer joins with one shuffle of partial aggregates.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)

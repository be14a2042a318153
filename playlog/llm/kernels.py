"""Helpers for running Arrow kernels as Spark UDFs over size-bounded slices of a column."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from playlog.execution import ship_library

SLICE_BYTES = 2 * 2**20

Kernel = Callable[[pa.Array], pa.Array]


def make_arrow_udf(
    spark: SparkSession, kernel: Kernel, result: str
) -> Callable[..., Column]:
    """Wrap ``kernel`` in an Arrow UDF over a non-null string or binary column.

    The kernel is broadcast together with its bound model, so the model's size must be bounded.
    Each worker deserializes it once and reuses it across tasks. Only the input column is sent to
    Python.
    """
    ship_library(spark)
    broadcast_kernel = spark.sparkContext.broadcast(kernel)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(broadcast_kernel.value, _slices(batch))

    # Nondeterministic, so the optimizer cannot duplicate the call across filters and projections.
    return arrow_udf(apply, result).asNondeterministic()


def _slices(values: pa.Array) -> Iterator[pa.Array]:
    slice_ids = np.cumsum(pc.binary_length(values).to_numpy()) // SLICE_BYTES
    boundaries = np.flatnonzero(np.diff(slice_ids)) + 1
    return (values[start:end] for start, end in pairwise([0, *boundaries, len(values)]))


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(name), lit(""))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the raw bytes of each text without decoding them."""
    return texts.cast(pa.large_binary()).to_pylist()


def with_struct_fields(rows: DataFrame, struct_col: Column, *names: str) -> DataFrame:
    """Add the named fields of a struct as columns, computing the struct once."""
    tmp_col = names[0]
    return rows.withColumn(tmp_col, struct_col).withColumns(
        {n: col(tmp_col)[n] for n in names}
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name

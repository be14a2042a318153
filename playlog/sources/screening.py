"""Shared helpers for quarantining invalid input without parsing it twice.

A *screened* DataFrame contains both valid and invalid rows. Its ``rejection`` column is null for
valid rows; for invalid rows it holds the origin, the rejection reason and the raw input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from playlog.schemas import LONG, TEXT, record

REJECTS = record(listener_id=LONG, origin=TEXT, reason=TEXT, evidence=TEXT)


def rejection(reason: Column, origin: Column, raw_input: Column) -> Column:
    """Build the ``rejection`` struct column, which is null when ``reason`` is null."""
    details = struct(
        origin.cast(TEXT).alias("origin"),
        reason.alias("reason"),
        raw_input.alias("evidence"),
    )
    return when(reason.isNotNull(), details).alias("rejection")


def get_valid_rows(screened_df: DataFrame) -> DataFrame:
    """Return the valid rows of a screened DataFrame."""
    return screened_df.filter(col("rejection").isNull()).drop("rejection")


def rejected(screened_df: DataFrame) -> DataFrame:
    """Return the rejected rows of a screened DataFrame, using the quarantine schema."""
    return screened_df.filter(col("rejection").isNotNull()).select(
        "listener_id", "rejection.*"
    )

"""Exact arithmetic on durations, which are summed as integer milliseconds before any division."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when

MS_PER_MINUTE = 60_000


def minutes(milliseconds: Column) -> Column:
    """Convert milliseconds to minutes without rounding."""
    return milliseconds / MS_PER_MINUTE


def coalesce_zero(value: Column | str) -> Column:
    """Return ``value``, or zero if it is null."""
    return coalesce(value, lit(0))


def hundredths(numerator: Column, denominator: Column, scale: int = 1) -> Column:
    """Return ``scale * numerator / denominator`` in integer hundredths, rounding half away from zero.

    The operands and all intermediate values are integers, so floating-point error never affects
    rounding. Returns null if the denominator is zero.
    """
    scaled_numerator = F.abs(numerator).cast("decimal(20,0)") * (200 * scale)
    abs_denominator = when(denominator != 0, F.abs(denominator).cast("decimal(20,0)"))
    magnitude = call_function(
        "div", scaled_numerator + abs_denominator, abs_denominator * 2
    )
    return when((numerator < 0) != (denominator < 0), -magnitude).otherwise(magnitude)


def percent_change(value: Column, previous: Column) -> Column:
    """Return the percent change between integers to two decimals; null if ``previous`` is zero or null."""
    return hundredths(value - previous, previous, scale=100) / 100

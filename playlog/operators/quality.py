"""Data quality checks. The ``check_`` functions return violations, so an empty result passes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from playlog.functions.numbers import coalesce_zero
from playlog.functions.times import time_literal
from playlog.schemas import SOURCE_NATIVE, PLAY_KEY


class KeyViolation(ValueError):
    """Raised when a key is null or duplicated, or a required column is null."""


def _any_null(columns: Sequence[str]) -> Column:
    return reduce(or_, [col(name).isNull() for name in columns])


def _has_non_positive_duration() -> Column:
    return col("song_duration_ms") <= 0


def _is_played_after(as_of: datetime) -> Column:
    return col("played_at_utc") > time_literal(as_of)


def check_unique(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``occurrences`` count, ignoring null keys."""
    counts = (
        df.filter(~_any_null(key_cols))
        .groupBy(*key_cols)
        .agg(count("*").alias("occurrences"))
    )
    return counts.filter(col("occurrences") > 1)


def check_not_null(
    df: DataFrame, columns: Sequence[str], where: Column | None = None
) -> DataFrame:
    """Return rows with a null in any of ``columns``, optionally filtered by ``where``."""
    return (df if where is None else df.filter(where)).filter(_any_null(columns))


def check_positive_duration(activity: DataFrame) -> DataFrame:
    """Return plays with a zero or negative duration. Null durations pass."""
    return activity.filter(_has_non_positive_duration())


def check_not_future(activity: DataFrame, as_of: datetime) -> DataFrame:
    """Return plays later than ``as_of``, compared in UTC."""
    return activity.filter(_is_played_after(as_of))


def enforce_key(
    df: DataFrame, key_cols: Sequence[str], required: Sequence[str] = ()
) -> DataFrame:
    """Return ``df``, or raise if a key is null or duplicated or a ``required`` column is null."""
    null_count = count_if(_any_null([*key_cols, *required]))
    key_counts = df.groupBy(*key_cols).agg(
        count("*").alias("_rows"), null_count.alias("_nulls")
    )
    num_null_rows, num_duplicate_keys = key_counts.agg(
        coalesce_zero(F.sum("_nulls")),
        count_if((col("_rows") > 1) & ~_any_null(key_cols)),
    ).first()
    if num_null_rows or num_duplicate_keys:
        raise KeyViolation(
            f"{num_duplicate_keys} repeated keys ({', '.join(key_cols)}) and "
            f"{num_null_rows} rows with a null in {', '.join([*key_cols, *required])}"
        )
    return df


@dataclass(frozen=True)
class ModelChecks:
    """Constraints for one model: a non-null key (unique by default) and row-level checks.

    ``projections`` lists models with the same rows and key, which reuse both key check results.
    """

    key: list[str]
    failing_rows: dict[str, Column] = field(default_factory=dict)
    unique: bool = True
    projections: tuple[str, ...] = ()


def build_model_checks(as_of: datetime) -> dict[str, ModelChecks]:
    """Build the 24 checks that run after every rebuild, keyed by model name."""
    name_checks = {
        "song_name_not_null": col("song_name").isNull(),
        "artist_name_not_null": col("artist_name").isNull(),
    }
    # Imported history has no durations for the tracks that could not be identified.
    measure_checks = {
        "duration_not_null": col("song_duration_ms").isNull()
        & (col("source") == SOURCE_NATIVE),
        "duration_positive": _has_non_positive_duration(),
        "not_future": _is_played_after(as_of),
    }
    return {
        "dim_songs": ModelChecks(["listener_id", "played_at_ct"], name_checks),
        "dim_genres": ModelChecks(["artist_id"]),
        "fct_listening_activity": ModelChecks(
            ["listener_id", "played_at"],
            name_checks | measure_checks,
            projections=("rpt_recently_listened",),
        ),
        "fct_listening_activity_trends": ModelChecks(
            ["listener_id", "granularity", "period_start_date"]
        ),
        "rpt_hour_of_week": ModelChecks(
            ["listener_id", "played_at_day_of_week", "played_at_hour"]
        ),
        "rpt_listening_streaks": ModelChecks(["listener_id", "streak_group"]),
        "rpt_most_listened": ModelChecks(
            ["listener_id", "artist_name", "song_name", "song_link"]
        ),
        "rpt_new_discovers": ModelChecks(
            ["listener_id", "artist_id", "current_week"], unique=False
        ),
    }


def quality_report(models: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Return the failure count for each model and check, scanning each model once."""
    reports = [
        _count_failures(name, models[name], checks)
        for name, checks in build_model_checks(as_of).items()
    ]
    return reduce(DataFrame.unionByName, reports).withColumn(
        "passed", col("failures") == 0
    )


def _count_failures(
    model_name: str, model: DataFrame, checks: ModelChecks
) -> DataFrame:
    failure_rules = {"key_not_null": _any_null(checks.key), **checks.failing_rows}
    failure_counts = [
        count_if(rule).alias(name) for name, rule in failure_rules.items()
    ]
    if checks.unique:
        is_duplicate = (col("rows") > 1) & (col("key_not_null") == 0)
        key_counts = model.groupBy(*checks.key).agg(
            count("*").alias("rows"), *failure_counts
        )
        totals = key_counts.agg(
            count_if(is_duplicate).alias("key_unique"),
            *[coalesce_zero(F.sum(name)).alias(name) for name in failure_rules],
        )
    else:
        totals = model.agg(*failure_counts)
    applicable_models = when(
        col("check_name").startswith("key_"), lit([model_name, *checks.projections])
    ).otherwise(lit([model_name]))
    failures = totals.unpivot([], totals.columns, "check_name", "failures")
    return failures.select(explode(applicable_models).alias("model"), "*")


def all_passed(report: DataFrame) -> bool:
    """Return whether every check in a :func:`quality_report` passed."""
    return report.filter(~col("passed")).isEmpty()


def quality_violations(activity: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row per play and failed fact-table check, so plays can be repaired or excluded."""
    checks = build_model_checks(as_of)["fct_listening_activity"]
    failed_checks = array(
        *[when(rule, name) for name, rule in checks.failing_rows.items()]
    )
    is_duplicate = count("*").over(Window.partitionBy(*checks.key)) > 1
    return (
        activity.withColumn("failed", array_compact(failed_checks))
        .withColumn("failed", array_append("failed", when(is_duplicate, "key_unique")))
        .select(*PLAY_KEY, explode("failed").alias("check_name"), "played_at", "source")
        .filter(col("check_name").isNotNull())
    )

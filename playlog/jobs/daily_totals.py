"""Incrementally update the daily totals table for late-arriving plays and new exclusions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, to_date

from playlog.execution import cached
from playlog.functions.times import LOCAL_ZONE, to_local
from playlog.operators.models import build_utc_pushdown_filter
from playlog.operators.trends import DAY_KEY, daily_minutes
from playlog.schemas import DATE, DOUBLE, INT, LONG, record
from playlog.sources.tables import TableSpec
from playlog.sources.warehouse import Warehouse

DAILY_TOTALS = TableSpec(
    "daily_totals",
    record(
        listener_id=LONG,
        played_date=DATE,
        play_count=LONG,
        minutes=DOUBLE,
        last_step=INT,
    ),
    DAY_KEY,
    "played_date",
)


def refresh_days(
    warehouse: Warehouse,
    step: int,
    changed: DataFrame,
    plays: DataFrame,
    zone: str = LOCAL_ZONE,
) -> None:
    """Recompute the daily totals affected by ``changed``, the plays that ``step`` added or removed.

    ``plays`` holds all non-excluded plays after the step. Days with no remaining plays are deleted.
    Step numbers increase monotonically, and steps that were already applied are skipped.
    """
    table = warehouse.table(DAILY_TOTALS)
    if step <= table.notes.get("step", 0):
        return
    local_date = to_date(to_local("played_at_utc", zone)).alias("played_date")
    with cached(changed.select("listener_id", local_date).distinct()) as affected_days:

        def recompute_totals(existing: DataFrame) -> DataFrame:
            dates = affected_days.select("played_date").distinct().collect()
            pruned_plays = plays.filter(
                build_utc_pushdown_filter((day, day) for (day,) in dates)
            )
            totals = daily_minutes(
                pruned_plays.select("*", local_date).join(
                    affected_days, DAY_KEY, "left_semi"
                )
            )
            updates = totals.withColumn("last_step", lit(step)).select(
                *existing.columns
            )
            return existing.join(affected_days, DAY_KEY, "left_anti").unionByName(
                updates
            )

        table.update(affected_days, recompute_totals, step=step)

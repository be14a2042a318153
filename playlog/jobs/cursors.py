"""Track each listener's latest play in a separate table so polling avoids scanning the play log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.execution import cached
from playlog.schemas import LONG, PLAY_KEY, TIME, record
from playlog.sources.tables import TableSpec
from playlog.sources.warehouse import PLAYS, Warehouse

LATEST_PLAYS = TableSpec(
    "latest_plays",
    record(listener_id=LONG, played_at_utc=TIME),
    ["listener_id"],
    "listener_id",
)


def latest_plays(warehouse: Warehouse) -> DataFrame:
    """Refresh the cursor table and return the key of each listener's latest play.

    The table records the last play log version it processed and is refreshed from the partitions
    that any job has written since. This is sufficient because plays are never deleted.
    """
    plays = warehouse.table(PLAYS)
    cursors = warehouse.table(LATEST_PLAYS)
    changed_partitions = plays.changed_partitions(cursors.notes.get("plays_version", 0))
    if changed_partitions and changed_partitions >= plays.folders.keys():
        cursors.rewrite(
            cursors.folders,
            _get_latest_play_times(plays.read()),
            plays_version=plays.version,
        )
    elif changed_partitions:
        with cached(_get_latest_play_times(plays.read(changed_partitions))) as updates:
            cursors.update(
                updates,
                lambda existing: _get_latest_play_times(existing.union(updates)),
                plays_version=plays.version,
            )
    return cursors.read()


def _get_latest_play_times(plays: DataFrame) -> DataFrame:
    return plays.groupBy("listener_id").agg(F.max("played_at_utc")).toDF(*PLAY_KEY)

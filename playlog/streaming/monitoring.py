"""Streaming jobs that monitor the input feeds."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from playlog.execution import cached, materialize
from playlog.functions.times import interval_literal, time_bucket_start, time_bucket
from playlog.operators.artists import LOOKUP_DELAY, match_lookups
from playlog.operators.audits import POLL_KEY, poll_health
from playlog.operators.joins import join_skewed
from playlog.schemas import LONG, TEXT, TIME, record
from playlog.sources.responses import extract_lookup_genres, extract_polled_artists
from playlog.sources.tables import Table, TableSpec
from playlog.sources.warehouse import Warehouse
from playlog.streaming.runner import start_upsert_stream, start

_HOUR = timedelta(hours=1)
_POLLED_ARTIST_KEY = [*POLL_KEY, "artist_id"]
_LOOKUP_JOIN_KEY = ["listener_id", "artist_id"]

FEED_HEALTH = TableSpec(
    "feed_health",
    record(
        hour_start=TIME,
        responses=LONG,
        failed=LONG,
        malformed=LONG,
        idle=LONG,
        item_count=LONG,
        incomplete_items=LONG,
    ),
    ["hour_start"],
    "hour_start",
)
LOOKUPS = TableSpec(
    "lookups",
    record(listener_id=LONG, fetched_at=TIME, artist_id=TEXT, artist_genre=TEXT),
    POLL_KEY,
    "fetched_at",
)
LOOKUP_MATCHES = TableSpec(
    "lookup_matches",
    record(
        listener_id=LONG,
        fetched_at=TIME,
        artist_id=TEXT,
        looked_up_at=TIME,
        artist_genre=TEXT,
    ),
    _POLLED_ARTIST_KEY,
    "fetched_at",
)


def stream_feed_health(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts of failed, malformed and empty polls and of incomplete plays."""
    polls = poll_health(responses).dropDuplicates(POLL_KEY)
    hour = time_bucket_start(time_bucket(col("fetched_at"), _HOUR), _HOUR).alias(
        "hour_start"
    )
    counts = [F.sum(name).alias(name) for name in polls.columns if name not in POLL_KEY]
    return start_upsert_stream(
        polls.groupBy(hour).agg(*counts), warehouse, FEED_HEALTH, every
    )


def stream_lookup_match(
    polls: DataFrame, lookups: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Match each poll's artists to subsequent lookups, regardless of arrival order.

    An artist is written as unmatched immediately and updated when a lookup arrives. A stream-stream
    outer join would emit unmatched rows only after the watermark had cut off late lookups. Only
    the listener-artist pairs in a batch are rematched, and only actual changes are written.
    """
    fetched_at = col("fetched_at")
    max_delay = interval_literal(LOOKUP_DELAY)

    def process_batch(events: DataFrame, _: int) -> None:
        lookup_table = warehouse.table(LOOKUPS)
        lookup_table.append(events.filter("is_lookup"))
        batch_keys = events.select(*_LOOKUP_JOIN_KEY).distinct()

        def read_affected_rows(
            table: Table, df: DataFrame, time_bound: Column
        ) -> DataFrame:
            bounds = df.select(
                explode(array(fetched_at, time_bound)).alias("fetched_at")
            )
            return join_skewed(
                table.read_near(bounds), batch_keys, _LOOKUP_JOIN_KEY, "left_semi"
            )

        match_table = warehouse.table(LOOKUP_MATCHES)
        with cached(
            read_affected_rows(match_table, events, fetched_at - max_delay)
        ) as existing:
            incoming = events.filter(~col("is_lookup")).select(*_POLLED_ARTIST_KEY)
            polled = existing.select(*_POLLED_ARTIST_KEY).unionByName(incoming)
            rematched = match_lookups(
                polled.distinct(),
                read_affected_rows(lookup_table, polled, fetched_at + max_delay),
            )
            changed = materialize(rematched.subtract(existing))
            partitions = match_table.partitions_of(
                changed.join(existing, _POLLED_ARTIST_KEY, "left_semi")
            )
        unchanged = match_table.read(partitions).join(
            changed, _POLLED_ARTIST_KEY, "left_anti"
        )
        match_table.rewrite(partitions, unchanged.unionByName(changed))

    combined_stream = (
        extract_lookup_genres(lookups)
        .withColumn("is_lookup", lit(True))
        .unionByName(extract_polled_artists(polls), allowMissingColumns=True)
        .fillna({"is_lookup": False})
    )
    return start(combined_stream, warehouse, LOOKUP_MATCHES.name, process_batch, every)

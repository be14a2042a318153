"""Validate input feeds, report quarantined input and monitor feed outages."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    regexp_replace,
    struct,
    when,
)

from playlog.execution import cached, run_concurrently
from playlog.operators import libraries, outages
from playlog.operators.joins import union_by_name
from playlog.sources import extracts, responses
from playlog.sources.inputs import read_input
from playlog.sources.screening import rejected
from playlog.sources.warehouse import Warehouse

RESPONSE_FEEDS = ("play_responses", "artist_responses", "library_responses")
FILE_FEEDS = ("batch_files", "archive_files")

_FEED_VALIDATORS = {
    "play_responses": responses.screen_plays,
    "artist_responses": responses.screen_artists,
    "batch_files": extracts.screen_batches,
    "archive_files": extracts.screen_archive,
}
# Maps each reject reason to its reported (unit, category). File-level reasons are reported as is.
_REJECT_CATEGORIES = {
    "http": ("response", "http_error"),
    "malformed_body": ("response", "malformed"),
    "missing_id": ("response", "no_id"),
    "unreadable_time": ("item", "bad_time"),
    "missing_track_id": ("item", "no_id"),
    "denied_sync": ("sync", "denied"),
    "incomplete_sync": ("sync", "incomplete"),
}


class FeedStatus(NamedTuple):
    """All feed outages, with counts of the open outages by severity."""

    outages: DataFrame
    errors: int
    warnings: int


def validate_feeds(landing_dir: str, warehouse: Warehouse) -> bool:
    """Quarantine invalid input without loading the feeds. Return whether anything was rejected."""

    def validate_feed(feed: str) -> int:
        raw_input = read_input(warehouse.spark, landing_dir, feed, missing_ok=True)
        if feed in _FEED_VALIDATORS:
            return warehouse.quarantine(
                feed, rejected(_FEED_VALIDATORS[feed](raw_input))
            )
        with cached(libraries.validate_pages(raw_input)) as pages:
            rejects = libraries.rejects(pages, libraries.get_sync_outcomes(pages))
            return warehouse.quarantine(feed, rejects)

    tasks = [partial(validate_feed, feed) for feed in RESPONSE_FEEDS + FILE_FEEDS]
    return any(run_concurrently(warehouse.spark, *tasks))


def quarantine_report(warehouse: Warehouse) -> DataFrame:
    """Count the quarantined responses, items, syncs and files by feed and reason.

    Input that was submitted more than once is deduplicated. Groups with no rejects are omitted.
    """
    feeds = RESPONSE_FEEDS + FILE_FEEDS
    rejects = union_by_name(
        *[warehouse.quarantined(f).withColumn("feed", lit(f)) for f in feeds]
    )

    def build_category(unit: str, reason: Column | str) -> Column:
        return struct(lit(unit).alias("unit"), lit(reason).alias("reason"))

    base_reason = regexp_replace("reason", r"_-?\d+\z", "")
    category_cases = [
        when(base_reason == reason, build_category(*labels))
        for reason, labels in _REJECT_CATEGORIES.items()
    ]
    # Deduplication keys: a failed sync has one row per page, and the items of a response are
    # distinguished by their evidence.
    unit = col("heading.unit")
    origin = when(
        unit == "sync", libraries.extract_sync_origin(col("origin"))
    ).otherwise(col("origin"))
    item_key = when(unit == "item", col("evidence"))
    return (
        rejects.withColumn(
            "heading", coalesce(*category_cases, build_category("file", col("reason")))
        )
        .select(
            "feed",
            "heading.*",
            "listener_id",
            origin.alias("origin"),
            item_key.alias("item"),
        )
        .distinct()
        .groupBy("feed", "unit", "reason")
        .agg(
            count("*").alias("rejected"),
            count_distinct("listener_id").alias("listeners"),
        )
    )


def monitor_feeds(landing_dir: str, warehouse: Warehouse) -> FeedStatus:
    """Detect outages in the landed feeds and deliver one alert per open outage."""
    feeds = {
        f: read_input(warehouse.spark, landing_dir, f, missing_ok=True)
        for f in RESPONSE_FEEDS
    }
    detected_outages = outages.feed_outages(feeds)
    alerts = warehouse.deliver_rows("alerts", outages.alerts(detected_outages))
    severity_counts = dict(alerts.groupBy("severity").count().collect())
    return FeedStatus(
        detected_outages,
        severity_counts.get("error", 0),
        severity_counts.get("warning", 0),
    )

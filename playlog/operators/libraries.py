"""Saved-track libraries, which are fetched in paginated *syncs* and replaced in full."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    desc,
    lit,
    max_by,
    posexplode,
    struct,
    substring_index,
    when,
)

from playlog.functions.json_text import to_json_object
from playlog.functions.times import time_literal
from playlog.operators.joins import join_skewed, union_by_name
from playlog.operators.ranking import first_per_key
from playlog.schemas import LIBRARY_PAYLOAD, SAVED_TRACK_KEY, SAVED_TRACKS
from playlog.sources.responses import (
    HTTP_FORBIDDEN,
    flatten_saved_tracks,
    parse_responses,
    get_rejection_reason,
)
from playlog.sources.screening import rejected, rejection

SYNC_KEY = ["listener_id", "sync_started_at"]
COMPLETE = "complete"
DENIED = "denied"
INCOMPLETE = "incomplete"

_PAGE_SEPARATOR = " page "


def validate_pages(responses: DataFrame) -> DataFrame:
    """Parse each page into ``body``, keeping the raw payload for the quarantine."""
    return parse_responses(responses, LIBRARY_PAYLOAD)


def summarize_pages(pages: DataFrame) -> DataFrame:
    """Return the per-page flags that determine a sync's outcome: usable, forbidden and last."""
    return pages.select(
        *SYNC_KEY,
        "page_no",
        col("body").isNotNull().alias("is_usable"),
        (col("http_status") == HTTP_FORBIDDEN).alias("is_forbidden"),
        col("body.next").isNull().alias("is_last"),
    )


def get_sync_outcomes(pages: DataFrame) -> DataFrame:
    """Return the ``outcome`` of each sync. Duplicate pages count once.

    A sync is denied if any page was forbidden. It is complete if all pages are usable, they are
    numbered from 1 without gaps, and the last has no next-page link.
    """
    return get_outcomes_from_summaries(summarize_pages(pages))


def get_outcomes_from_summaries(summaries: DataFrame) -> DataFrame:
    """Compute the result of :func:`get_sync_outcomes` from :func:`summarize_pages` output."""
    is_complete = (
        bool_and("is_usable")
        & (F.min("page_no") == 1)
        & (F.max("page_no") == count_distinct("page_no"))
        & max_by("is_last", "page_no")
    )
    outcome = (
        when(bool_or("is_forbidden"), DENIED)
        .when(is_complete, COMPLETE)
        .otherwise(INCOMPLETE)
    )
    return summaries.groupBy(*SYNC_KEY).agg(outcome.alias("outcome"))


def get_latest_syncs(syncs: DataFrame, *outcomes: str) -> DataFrame:
    """Return each listener's latest sync among those with one of ``outcomes``."""
    matching_syncs = syncs.filter(col("outcome").isin(*outcomes))
    return matching_syncs.groupBy("listener_id").agg(
        F.max("sync_started_at").alias("sync_started_at")
    )


def rejects(pages: DataFrame, syncs: DataFrame) -> DataFrame:
    """Return the rejected records from :func:`validate_pages` in the quarantine schema.

    These are unusable pages, items without a track id, and all pages of a failed sync.
    """
    origin = concat_ws(_PAGE_SEPARATOR, "sync_started_at", "page_no")

    def build_rejects(df: DataFrame, reason: Column, payload: Column) -> DataFrame:
        return rejected(df.select("listener_id", rejection(reason, origin, payload)))

    failed_sync_pages = join_skewed(
        pages, syncs.filter(col("outcome") != COMPLETE), SYNC_KEY
    )
    items = pages.select(
        *SYNC_KEY, "page_no", posexplode("body.items").alias("position", "item")
    )
    missing_id_reason = when(col("item.track.id").isNull(), "missing_track_id")
    return union_by_name(
        build_rejects(pages, get_rejection_reason(), col("payload")),
        build_rejects(items, missing_id_reason, to_json_object("position", "item")),
        build_rejects(
            failed_sync_pages, concat("outcome", lit("_sync")), col("payload")
        ),
    )


def extract_sync_origin(origin: Column) -> Column:
    """Extract the prefix of a rejected record's origin that all pages of its sync share."""
    return substring_index(origin, _PAGE_SEPARATOR, 1)


def dedupe_saved_tracks(
    items: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Keep the last fetched item per listener and track. ``loaded_at`` defaults to sync start."""
    fetch_order = [desc("sync_started_at"), desc("page_no"), desc("position")]
    updated_at = time_literal(loaded_at) if loaded_at else col("sync_started_at")
    latest_items = first_per_key(
        items.filter(col("track_id").isNotNull()), SAVED_TRACK_KEY, fetch_order
    )
    return latest_items.withColumn("last_updated_datetime_utc", updated_at).select(
        *SAVED_TRACKS.names
    )


def fetched_libraries(pages: DataFrame, chosen: DataFrame) -> DataFrame:
    """Return the deduplicated saved tracks from the ``chosen`` syncs."""
    return dedupe_saved_tracks(
        flatten_saved_tracks(join_skewed(pages, chosen, SYNC_KEY, "left_semi"))
    )


def apply_syncs(stored: DataFrame, pages: DataFrame, syncs: DataFrame) -> DataFrame:
    """Replace each listener's library with their latest complete or denied sync, if any.

    A denied sync means that access was revoked, so it clears the library.
    """
    latest_syncs = get_latest_syncs(syncs, COMPLETE, DENIED)
    complete_syncs = latest_syncs.join(
        syncs.filter(col("outcome") == COMPLETE), SYNC_KEY, "left_semi"
    )
    unchanged = join_skewed(stored, latest_syncs, ["listener_id"], "left_anti")
    return unchanged.unionByName(fetched_libraries(pages, complete_syncs))


def diff_libraries(stored: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the tracks that the latest complete sync adds, removes or changes in ``stored``."""
    latest_syncs = get_latest_syncs(get_sync_outcomes(pages), COMPLETE)

    def nest_details(library: DataFrame, name: str) -> DataFrame:
        details = struct("song_name", "artist_name", "album_name", "added_at_utc")
        return library.select(*SAVED_TRACK_KEY, details.alias(name))

    def get_latest_value(name: str) -> Column:
        return coalesce(new, old)[name].alias(name)

    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        nest_details(
            join_skewed(stored, latest_syncs, ["listener_id"], "left_semi"), "old"
        )
        .join(
            nest_details(fetched_libraries(pages, latest_syncs), "new"),
            SAVED_TRACK_KEY,
            "full",
        )
        .filter(~old.eqNullSafe(new))
        .withColumn("change", change_type)
        .select(
            *SAVED_TRACK_KEY,
            "change",
            get_latest_value("song_name"),
            get_latest_value("added_at_utc"),
        )
    )

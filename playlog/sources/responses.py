"""Parse and flatten raw API responses. All functions support batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    format_string,
    get,
    posexplode,
    posexplode_outer,
    to_date,
    transform,
    when,
)
from pyspark.sql.types import StructType

from playlog.functions.json_text import to_json_object, with_json_object
from playlog.functions.times import parse_time
from playlog.schemas import (
    ARTIST_PAYLOAD,
    LIBRARY_PAYLOAD,
    MINIMAL_POLL_PAYLOAD,
    POLL_PAYLOAD,
)
from playlog.sources.screening import get_valid_rows, rejection

HTTP_OK = 200
HTTP_UNAUTHORIZED = 401
HTTP_FORBIDDEN = 403


def parse_responses(responses: DataFrame, schema: StructType) -> DataFrame:
    """Add ``body``: the parsed payload, null unless the status is 200 and it is a JSON object."""
    ok_payload = when(col("http_status") == HTTP_OK, col("payload"))
    return with_json_object(responses, "body", ok_payload, schema)


def parse_usable_polls(responses: DataFrame) -> DataFrame:
    """Return valid polls with their ``items``, parsing only timestamps and artist credits."""
    return (
        parse_responses(responses, MINIMAL_POLL_PAYLOAD)
        .filter(col("body").isNotNull())
        .select(
            "listener_id", "fetched_at", coalesce("body.items", array()).alias("items")
        )
    )


def lead_artist_id(item: Column) -> Column:
    """Return the ID of the first artist credited on a poll item's track."""
    return get(item["track"]["artists"], 0)["id"]


def album_artist_name(item: Column) -> Column:
    """Return the name of a poll item's first album artist, under which the play is logged."""
    return get(item["track"]["album"]["artists"], 0)["name"]


def get_rejection_reason() -> Column:
    """Return the rejection reason for a parsed response, or null if it is valid."""
    status = col("http_status")
    return when(status != HTTP_OK, format_string("http_%d", status)).when(
        col("body").isNull(), "malformed_body"
    )


def screen_plays(responses: DataFrame) -> DataFrame:
    """Validate polls and explode them into one play per item, with its ``position`` in the poll.

    Invalid responses and items without a parseable timestamp are rejected; other missing values
    become null. The fetch time is used as the load timestamp, so replays are deterministic.
    """
    item, track = col("item"), col("item.track")
    items_df = (
        parse_responses(responses, POLL_PAYLOAD)
        .select(
            "listener_id",
            "fetched_at",
            "body.items",
            rejection(get_rejection_reason(), col("fetched_at"), col("payload")),
        )
        .select("*", posexplode_outer("items").alias("position", "item"))
        .filter(col("position").isNotNull() | col("rejection").isNotNull())
        .withColumn("played_at_utc", parse_time(item["played_at"]))
    )
    item_reason = when(col("played_at_utc").isNull(), "unreadable_time")
    item_rejection = rejection(
        item_reason, col("fetched_at"), to_json_object("position", "item")
    )
    return items_df.select(
        "listener_id",
        "played_at_utc",
        to_date("played_at_utc").alias("played_date_utc"),
        track["name"].alias("song_name"),
        album_artist_name(item).alias("artist_name"),
        track["duration_ms"].alias("song_duration_ms"),
        track["external_urls"]["web"].alias("song_link"),
        get(track["album"]["images"], 1)["url"].alias("album_art_link"),
        track["album"]["name"].alias("album_name"),
        track["album"]["id"].alias("album_id"),
        lead_artist_id(item).alias("artist_id"),
        track["id"].alias("track_id"),
        col("fetched_at").alias("last_updated_datetime_utc"),
        "position",
        coalesce("rejection", item_rejection).alias("rejection"),
    )


def flatten_plays(responses: DataFrame) -> DataFrame:
    """Return all valid plays from valid polls, without deduplicating across overlapping polls."""
    return get_valid_rows(screen_plays(responses))


def flatten_minimal_plays(responses: DataFrame) -> DataFrame:
    """Return only each play's listener, time and artist. Cheaper than :func:`flatten_plays`."""
    item = col("item")
    return (
        parse_usable_polls(responses)
        .select("listener_id", explode("items").alias("item"))
        .select(
            "listener_id",
            parse_time(item["played_at"]).alias("played_at_utc"),
            lead_artist_id(item).alias("artist_id"),
        )
        .filter(col("played_at_utc").isNotNull())
    )


def extract_polled_artists(responses: DataFrame) -> DataFrame:
    """Return the distinct lead artists of each valid poll, including those of rejected plays."""
    artist_ids = array_distinct(transform("items", lead_artist_id))
    return (
        parse_usable_polls(responses)
        .select("listener_id", "fetched_at", explode(artist_ids).alias("artist_id"))
        .filter(col("artist_id").isNotNull())
    )


def screen_artists(responses: DataFrame) -> DataFrame:
    """Extract the ID, name and first genre from each artist lookup. Reject bodies without an ID."""
    reason = get_rejection_reason().when(col("body.id").isNull(), "missing_id")
    return parse_responses(responses, ARTIST_PAYLOAD).select(
        "listener_id",
        "fetched_at",
        col("body.id").alias("artist_id"),
        col("body.name").alias("artist_name"),
        get("body.genres", 0).alias("artist_genre"),
        rejection(reason, col("fetched_at"), col("payload")),
    )


def flatten_artists(responses: DataFrame) -> DataFrame:
    """Return one artist record per valid artist lookup."""
    return get_valid_rows(screen_artists(responses))


def extract_lookup_genres(responses: DataFrame) -> DataFrame:
    """Return the first genre of each valid lookup, keyed by the requested ``artist_id``."""
    return (
        parse_responses(responses, ARTIST_PAYLOAD)
        .filter(col("body").isNotNull() & col("requested_id").isNotNull())
        .select(
            "listener_id",
            "fetched_at",
            col("requested_id").alias("artist_id"),
            get("body.genres", 0).alias("artist_genre"),
        )
    )


def parse_library_pages(responses: DataFrame) -> DataFrame:
    """Parse each page of saved tracks, replacing ``payload`` with ``body``."""
    return parse_responses(responses, LIBRARY_PAYLOAD).drop("payload")


def flatten_saved_tracks(pages_df: DataFrame) -> DataFrame:
    """Explode valid :func:`parse_library_pages` rows into tracks with their page and position."""
    track = col("item.track")
    return pages_df.select(
        "*", posexplode("body.items").alias("position", "item")
    ).select(
        "listener_id",
        "sync_started_at",
        "page_no",
        "position",
        track["id"].alias("track_id"),
        track["name"].alias("song_name"),
        get(track["artists"], 0)["name"].alias("artist_name"),
        track["album"]["name"].alias("album_name"),
        parse_time(col("item.added_at")).alias("added_at_utc"),
    )

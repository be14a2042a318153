"""Explicit schemas for all stored tables, raw inputs and API payloads. No schema is inferred."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()

# Values of plays.source: polled from the music service, or imported from another service.
SOURCE_NATIVE = "native"
SOURCE_IMPORT = "import"

PLAY_KEY = ["listener_id", "played_at_utc"]
SAVED_TRACK_KEY = ["listener_id", "track_id"]


def record(**fields: DataType) -> StructType:
    """Build a struct type from the given fields, in order. All fields are nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(base: StructType, **fields: DataType) -> StructType:
    """Return a new schema with ``fields`` appended to ``base``."""
    return StructType([*base, *record(**fields)])


# The twelve fields of a play, in CSV column order.
PLAY_RECORD = record(
    played_at_utc=TIME,
    played_date_utc=DATE,
    song_name=TEXT,
    artist_name=TEXT,
    song_duration_ms=INT,
    song_link=TEXT,
    album_art_link=TEXT,
    album_name=TEXT,
    album_id=TEXT,
    artist_id=TEXT,
    track_id=TEXT,
    last_updated_datetime_utc=TIME,
)
PLAY_BATCH = StructType([*record(listener_id=LONG), *PLAY_RECORD])
PLAYS = extend_schema(PLAY_BATCH, source=TEXT)

GENRES = record(
    artist_id=TEXT, artist_name=TEXT, artist_genre=TEXT, last_updated_datetime_utc=TIME
)
SAVED_TRACKS = record(
    listener_id=LONG,
    track_id=TEXT,
    song_name=TEXT,
    artist_name=TEXT,
    album_name=TEXT,
    added_at_utc=TIME,
    last_updated_datetime_utc=TIME,
)
EXCLUDED_PLAYS = record(listener_id=LONG, played_at_utc=TIME)

INPUT_SCHEMAS = {
    "plays": PLAYS,
    "genres": GENRES,
    "saved_tracks": SAVED_TRACKS,
    "excluded_plays": EXCLUDED_PLAYS,
    "play_responses": record(
        listener_id=LONG, fetched_at=TIME, http_status=INT, payload=TEXT
    ),
    "artist_responses": record(
        listener_id=LONG,
        fetched_at=TIME,
        requested_id=TEXT,
        http_status=INT,
        payload=TEXT,
    ),
    "library_responses": record(
        listener_id=LONG,
        sync_started_at=TIME,
        page_no=INT,
        http_status=INT,
        payload=TEXT,
    ),
    "batch_files": record(listener_id=LONG, written_at=TIME, content=TEXT),
    "archive_files": record(listener_id=LONG, file_path=TEXT, content=TEXT),
    "query_requests": record(
        request_id=LONG,
        listener_id=LONG,
        asked_at=TIME,
        query_name=TEXT,
        arguments=TEXT,
    ),
}

# Payload schemas declare only the fields in use; the JSON reader skips the rest.
_NAME_STRUCT = record(name=TEXT)
_ARTIST_CREDITS = ArrayType(record(id=TEXT))
_PLAYED_TRACK = record(
    id=TEXT,
    name=TEXT,
    duration_ms=INT,
    external_urls=record(web=TEXT),
    artists=_ARTIST_CREDITS,
    album=record(
        id=TEXT,
        name=TEXT,
        artists=ArrayType(_NAME_STRUCT),
        images=ArrayType(record(url=TEXT)),
    ),
)
_LIKED_TRACK = record(
    id=TEXT, name=TEXT, artists=ArrayType(_NAME_STRUCT), album=_NAME_STRUCT
)

POLL_PAYLOAD = record(items=ArrayType(record(played_at=TEXT, track=_PLAYED_TRACK)))
MINIMAL_POLL_PAYLOAD = record(
    items=ArrayType(record(played_at=TEXT, track=record(artists=_ARTIST_CREDITS)))
)
ARTIST_PAYLOAD = record(id=TEXT, name=TEXT, genres=ArrayType(TEXT))
LIBRARY_PAYLOAD = record(
    items=ArrayType(record(added_at=TEXT, track=_LIKED_TRACK)), next=TEXT
)

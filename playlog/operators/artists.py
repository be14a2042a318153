"""Transformations that maintain the artist table from artist lookups."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from playlog.functions.times import time_literal
from playlog.operators.joins import join_skewed
from playlog.operators.ranking import first_per_key
from playlog.operators.sequences import assign_run_numbers, with_nearest_events

# Maximum time after a poll within which a lookup is attributed to it.
LOOKUP_DELAY = timedelta(minutes=10)


def distinct_artists(polled: DataFrame) -> DataFrame:
    """Return one row per polled artist, with their listener count and first-seen timestamp."""
    return polled.groupBy("artist_id").agg(
        count_distinct("listener_id").alias("listeners"),
        F.min("fetched_at").alias("first_seen_at"),
    )


def artists_to_enrich(polled: DataFrame, genres: DataFrame) -> DataFrame:
    """Return the artists to look up, flagging those already in the artist table."""
    known = genres.select("artist_id", lit(True).alias("is_known"))
    return (
        distinct_artists(polled)
        .join(known, "artist_id", "left")
        .fillna({"is_known": False})
    )


def _lookups_to_candidates(lookups: DataFrame) -> DataFrame:
    column_renames = {
        "fetched_at": "first_fetched_at",
        "listener_id": "first_listener_id",
    }
    timestamped = lookups.withColumn("last_updated_datetime_utc", col("fetched_at"))
    return timestamped.withColumnsRenamed(column_renames)


def _get_earliest_per_artist(candidates: DataFrame) -> DataFrame:
    order = [asc_nulls_first("first_fetched_at"), "first_listener_id"]
    return first_per_key(candidates, ["artist_id"], order)


def merge_genres(
    current: DataFrame, lookups: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Insert new artists from their earliest lookup and refresh every row's update timestamp.

    Existing rows are never replaced, even if they have no genre.
    """
    inserts = _get_earliest_per_artist(_lookups_to_candidates(lookups)).join(
        current, "artist_id", "left_anti"
    )
    merged = current.unionByName(inserts.select(*current.columns))
    return merged.withColumn("last_updated_datetime_utc", time_literal(loaded_at))


def merge_late_lookups(current: DataFrame, lookups: DataFrame) -> DataFrame:
    """Merge lookups like :func:`merge_genres`, but allow for out-of-order arrival.

    A row that came from a lookup is replaced by an earlier lookup. All other rows are kept.
    """
    return _get_earliest_per_artist(
        current.unionByName(_lookups_to_candidates(lookups))
    )


def artist_genre_history(lookups: DataFrame, genres: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each artist's name and first genre from the lookups.

    ``matches_stored`` indicates whether the version's genre matches the artist table, and is null
    for artists missing from that table.
    """

    def is_unchanged(previous: Column, lookup: Column) -> Column:
        return previous["profile"] == lookup["profile"]

    profile = struct("artist_name", "artist_genre").alias("profile")
    observations = lookups.select(
        "artist_id", "fetched_at", "listener_id", profile
    ).distinct()
    versioned_lookups = assign_run_numbers(
        observations,
        ["artist_id"],
        ["fetched_at", "listener_id"],
        {"version": is_unchanged},
    )
    # Also emit each lookup under the previous version, where the earliest one sets valid_to.
    is_own_version = col("versions_back") == 0
    versions = (
        versioned_lookups.withColumn("versions_back", explode(lit([0, 1])))
        .groupBy("artist_id", (col("version") - col("versions_back")).alias("version"))
        .agg(
            F.min(when(is_own_version, col("profile"))).alias("profile"),
            F.min(when(is_own_version, col("fetched_at"))).alias("valid_from"),
            F.min(when(~is_own_version, col("fetched_at"))).alias("valid_to"),
            count_if(is_own_version).alias("observations"),
        )
        .filter(col("version") > 0)
    )
    stored_genres = genres.select("artist_id", struct("artist_genre").alias("stored"))
    return join_skewed(versions, stored_genres, ["artist_id"], "left").select(
        "artist_id",
        col("version").cast("int"),
        "profile.*",
        "valid_from",
        "valid_to",
        "observations",
        (col("stored") == struct("profile.artist_genre")).alias("matches_stored"),
    )


def match_lookups(polled: DataFrame, lookups: DataFrame) -> DataFrame:
    """Match each polled artist to the listener's next lookup within ``LOOKUP_DELAY``, if any."""
    join_keys = ["listener_id", "artist_id"]
    matched = with_nearest_events(
        polled, lookups.distinct(), join_keys, "fetched_at", LOOKUP_DELAY
    )
    return matched.select(
        *polled.columns,
        col("after.fetched_at").alias("looked_up_at"),
        "after.artist_genre"
    )

"""Test that joins scale with input and output size when listener or artist keys are skewed."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    floor,
    format_string,
    greatest,
    lit,
    spark_partition_id,
)

from playlog.graphs import similar_artists
from playlog.operators import joins
from playlog.operators.ranking import add_row_numbers_by_range
from tests.support import NO_BROADCAST, at, collect_sorted_rows, settings


def test_salted_join_spreads_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "PAIRS_PER_SLICE", 1_000)
    df = spark.range(300).select(greatest("id", lit(199)).alias("key"), "id")
    with settings(spark, NO_BROADCAST):
        joined_df = joins.join_salted(df, df.toDF("key", "other"), ["key"])
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == 200 * 200 + 100
        and max(partition_sizes) < sum(partition_sizes) / 6
    )


def test_rows_with_common_prefix_are_numbered_across_range_partitions(spark):
    df = spark.range(500).select(format_string("same-%04d", "id").alias("name"), "id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_rows = collect_sorted_rows(
            add_row_numbers_by_range(df, "place", [], [desc("name")]), "place", "id"
        )
    assert numbered_rows == [
        (row_number, 500 - row_number) for row_number in range(1, 501)
    ]


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the row counts sent to tiles of adjacent blocks and to tiles of distant blocks."""
    original_tiles = similar_artists._tiles
    row_counts = []

    def tiles_spy(*args):
        tiles_df = original_tiles(*args)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(similar_artists, "_tiles", tiles_spy)
    return row_counts


@pytest.fixture
def layered_tastes(spark):
    """Build plays for 256 listeners, each with three artists per audience size (4, 32 and 256)."""
    listener = floor(col("id") / 9)
    slot = col("id") % 9
    artist = concat_ws("-", slot, floor(listener / (4 * F.pow(8, slot % 3))))
    return spark.range(256 * 9).select(
        listener.alias("listener_id"), artist.alias("artist_id")
    )


def test_artists_are_pruned_from_tiles_where_they_cannot_reach_top_k(
    layered_tastes, tile_rows
):
    similarities = collect_sorted_rows(
        similar_artists.similar_artists(layered_tastes, limit=2), "similarity"
    )
    assert similarities == [(1,)] * 2 * 3 * (64 + 8 + 1)
    assert tile_rows[0] > 0 == tile_rows[1]


def test_artist_without_neighbours_adds_tile_rows_only_for_own_listeners(
    spark, layered_tastes, tile_rows
):
    plays_df = layered_tastes.union(spark.range(0, 256, 100).select("id", lit("loner")))
    result_df = similar_artists.similar_artists(plays_df, limit=2).filter(
        "artist_id = 'loner'"
    )
    assert collect_sorted_rows(result_df, "similar_artist_id", "similarity") == [
        ("2-0", 3 / 256),
        ("5-0", 3 / 256),
    ]
    assert 0 < tile_rows[1] <= 3 * 10

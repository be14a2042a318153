"""Full play rows are shuffled only once when written to a table. All test data is synthetic."""

import re
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from playlog.jobs import loading, publishing
from playlog.sources import slices, tables
from playlog.sources.warehouse import PLAYS
from tests.support import NO_BROADCAST, at, genre, play, collect_sorted_rows, settings

NOW = at("2025-04-30 17:00")


@pytest.fixture
def writes(spark, monkeypatch):
    """Record each partitioned write's path, plan and regroup flag, with broadcast joins off."""
    calls = []
    original_write = tables.write_partitions

    def record_write(df, root, folder, rule, order, regroup=True):
        calls.append(
            (f"{root}/{folder}", df._jdf.queryExecution().simpleString(), regroup)
        )
        return original_write(df, root, folder, rule, order, regroup)

    for module in (tables, publishing):
        monkeypatch.setattr(module, "write_partitions", record_write)
    with settings(spark, NO_BROADCAST):
        yield calls


def count_shuffles(writes, folder):
    """Count the shuffles applied to rows from the first scan in a write's plan."""
    ((plan, regroup),) = [rest for path, *rest in writes if folder in path]
    return re.split(r"Scan\b", plan)[0].count("- Exchange") + regroup


def test_rebuild_shuffles_plays_once(frame, warehouse, writes):
    plays = [play(f"2024-01-0{day}", artist=f"a{day}") for day in (1, 2, 3)]
    sources = {
        "plays": frame("plays", *plays),
        "excluded_plays": frame(
            "excluded_plays", plays[2], plays[2], play("1999-01-01")
        ),
        "genres": frame("genres", genre("a1", "pop")),
        "saved_tracks": frame("saved_tracks"),
    }
    published = publishing.publish_models(sources, warehouse, NOW)
    fact_df = published[publishing.FACT]
    assert collect_sorted_rows(fact_df, "artist_id", "artist_genre") == [
        ("a1", "pop"),
        ("a2", None),
    ]
    assert published["stg_songs"].columns == sources["plays"].columns
    play_level_models = ["stg_songs", "dim_songs", publishing.FACT]
    assert [count_shuffles(writes, name) for name in play_level_models] == [1, 0, 0]


def test_skewed_listener_day_is_balanced_across_slices(frame, warehouse, monkeypatch):
    monkeypatch.setattr(slices, "ROWS_PER_SLICE", 100)
    plays_df = frame(
        "plays", *[play(at("2024-01-01") + timedelta(seconds=n)) for n in range(800)]
    )
    partitioner = slices.Slices(
        plays_df, warehouse.table(PLAYS).partition_rule, PLAYS.key, "artist_id"
    )
    partitioned_df = partitioner.deal_without(
        plays_df, frame("plays", play("2024-01-01"))
    )
    sizes = [
        size
        for _, size in partitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 799 and max(sizes) < 150


def test_song_counts_do_not_require_artist_count_join(frame, warehouse, capsys):
    plays = (
        play("2024-01-01"),
        play("2024-01-02", track="t2"),
        play("2024-01-03", artist=None),
    )
    warehouse.table(PLAYS).replace(frame("plays", *plays))
    songs_df = publishing.update_models(warehouse, NOW)["rpt_most_listened"]
    assert collect_sorted_rows(songs_df, "song_name", "times_artist_listened") == [
        ("Song t1", 2),
        ("Song t2", 2),
    ]
    songs_df.drop("times_artist_listened").explain()
    assert "Join" not in capsys.readouterr().out


def test_merge_with_updates_shuffles_stored_plays_once(frame, warehouse, writes):
    warehouse.table(PLAYS).replace(
        frame("plays", play("2024-01-01"), play("2024-01-01", 2))
    )
    writes.clear()
    batch_df = frame(
        "plays", play("2024-01-01", 2, artist="a2"), play("2024-01-02", 3, artist="a3")
    )
    loading.merge_plays(batch_df, warehouse.table(PLAYS))
    stored_rows = collect_sorted_rows(warehouse.read(PLAYS), "listener_id", "artist_id")
    assert stored_rows == [(1, "a1"), (2, "a2"), (3, "a3")]
    assert count_shuffles(writes, "tables/plays") == 1


def test_play_level_models_use_zstd_compression(frame, warehouse):
    warehouse.table(PLAYS).replace(frame("plays", play("2024-01-01")))
    publishing.update_models(warehouse, NOW)
    files = Path(warehouse.root).glob("models/*/*/part=*/*.parquet")
    codecs = [
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    ]
    assert codecs == ["ZSTD"] * 3

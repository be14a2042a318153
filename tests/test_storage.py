"""Tests for table, CSV, JSON and database storage. Edge-case and malformed inputs are synthetic."""

import json
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from playlog import schemas
from playlog.execution import new_scratch_path
from playlog.operators.quality import KeyViolation
from playlog.sources import csv_folders
from playlog.sources.tables import Layout
from playlog.sources.warehouse import PLAYS, Warehouse
from tests.support import (
    CSV_HEADER,
    assert_same_rows,
    at,
    csv_record,
    play,
    collect_sorted_rows,
)

EDGE_CASE_NAMES = [
    *(
        None,
        "",
        " ",
        '"',
        '""',
        "null",
        "\\",
        '\\"',
        "a,b",
        " padded ",
        "#note",
        "\t",
        "\0",
    ),
    *(
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\r",
        "\n",
        "\u2028",
        "\ufeff",
        "🌙Ж",
        "long " * 10_000,
    ),
]
SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


def make_plays_with_names(names):
    start = at("2024-03-10 02:00")
    return [
        play(
            start + timedelta(hours=index, microseconds=index % 2),
            song_name=name,
            artist_name=names[-index],
            last_updated_datetime_utc=start if index % 3 else None,
        )
        for index, name in enumerate(names)
    ]


def test_scratch_path_uses_configured_checkpoint_dir():
    session = SimpleNamespace(conf={"spark.checkpoint.dir": "hdfs://shared/scratch/"})
    assert new_scratch_path(session, "rows").startswith(
        "hdfs://shared/scratch/playlog/rows-"
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "rows")


def test_larger_logs_use_finer_partitioning():
    layouts = [Layout.for_size(size) for size in (2**20, 2**29, 2**46)]
    assert layouts == [Layout("year", 4), Layout("month", 32), Layout("day", 1024)]


def test_upsert_rewrites_only_affected_partitions(frame, warehouse):
    table = warehouse.table(PLAYS)
    assert (table.version, table.read().count()) == (0, 0)
    table.replace(frame("plays", play("2024-01-01"), play("2024-01-02")))
    before = table.folders
    table.upsert(table.read(["2024-01-02"]).withColumn("song_name", lit("New")))
    after = warehouse.table(PLAYS).folders
    assert [day for day in after if after[day] != before[day]] == ["2024-01-02"]
    assert collect_sorted_rows(warehouse.read(PLAYS), "song_name") == [
        ("New",),
        ("Song t1",),
    ]


def test_reopened_table_keeps_original_layout(spark, frame, warehouse):
    warehouse.table(PLAYS).replace(frame("plays", play("2024-01-01")))
    reopened = Warehouse(spark, warehouse.root, Layout("year")).table(PLAYS)
    reopened.append(frame("plays", play("2024-01-02")))
    assert sorted(reopened.folders) == ["2024-01-01", "2024-01-02"]


def test_append_compacts_fragmented_partition(frame, warehouse, monkeypatch):
    monkeypatch.setattr("playlog.sources.tables.MAX_FOLDERS", 2)
    table = warehouse.table(PLAYS)
    plays = [play(f"2024-01-01 0{hour}:00") for hour in range(3)]
    for row, expected_folder_count in zip(plays, [1, 2, 1]):
        table.append(frame("plays", row))
        assert len(table.folders["2024-01-01"]) == expected_folder_count
    assert_same_rows(warehouse.read(PLAYS), frame("plays", *plays))


def test_failed_write_leaves_table_unchanged(frame, warehouse):
    stored_df = frame("plays", play("2024-01-01"))
    warehouse.table(PLAYS).replace(stored_df)
    with pytest.raises(SPARK_EXCEPTIONS):
        warehouse.table(PLAYS).replace(
            stored_df.withColumn("song_name", raise_error("source"))
        )
    assert_same_rows(warehouse.read(PLAYS), stored_df)


def test_commit_from_stale_writer_is_rejected(frame, warehouse):
    stale_writer = warehouse.table(PLAYS)
    concurrent_writer = warehouse.table(PLAYS)
    concurrent_writer.append(frame("plays", play("2024-01-01")))
    with pytest.raises(FileExistsError):
        stale_writer.append(frame("plays", play("2024-01-02")))
    assert warehouse.read(PLAYS).count() == 1


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        (None, False),
        ("", False),
        ("a,b\n", False),
        ("a,b\n1,2\n", True),
        ("a\n1\n2\n", True),
    ],
)
def test_has_new_rows_requires_data_after_header(spark, tmp_path, content, expected):
    path = tmp_path / "batch.csv"
    if content is not None:
        path.write_text(content)
    assert csv_folders.has_new_rows(spark, str(path)) is expected


def test_batch_csv_is_sorted_oldest_first_and_always_has_header(frame, tmp_path):
    def write_and_read_csv(name, *plays):
        df = frame("plays", *plays).select(*schemas.PLAY_KEY)
        csv_folders.write_batch_csv(df, str(tmp_path / name), schemas.PLAY_KEY)
        return "".join(
            file.read_text() for file in sorted((tmp_path / name).glob("*.csv"))
        )

    header = "listener_id,played_at_utc\n"
    assert write_and_read_csv("none") == header
    assert write_and_read_csv("two", play("2024-01-02"), play("2024-01-01")) == (
        f"{header}1,2024-01-01 00:00:00\n1,2024-01-02 00:00:00\n"
    )


@given(
    st.lists(
        st.none() | st.text('a,"\\\r\n #\0🌙', max_size=4), min_size=30, max_size=50
    )
)
def test_archive_round_trip_preserves_arbitrary_text(
    spark, frame, tmp_path_factory, names
):
    plays_df = frame("plays", *make_plays_with_names(names + EDGE_CASE_NAMES))
    root = tmp_path_factory.mktemp("archive")
    csv_folders.append_archive(plays_df, str(root))
    archived_df = csv_folders.read_archive(spark, str(root))
    columns = [
        name for name in schemas.PLAY_BATCH.names if name != "last_updated_datetime_utc"
    ]
    assert_same_rows(archived_df.select(*columns), plays_df.select(*columns))
    assert list(Path(root, "year=2024/month=3/date=2024-03-10").glob("*.csv"))


@pytest.mark.parametrize(
    "record",
    [
        csv_record("yesterday"),
        csv_record("2024-01-01 00:00:00", duration="1.0"),
        "too,short\n",
    ],
)
def test_strict_read_fails_on_malformed_record(spark, tmp_path, record):
    (tmp_path / "batch.csv").write_text(CSV_HEADER + record)
    with pytest.raises(SPARK_EXCEPTIONS):
        csv_folders.read_typed_csv(spark, str(tmp_path), schemas.PLAY_RECORD).collect()

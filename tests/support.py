"""Test data builders and assertion helpers. All listeners, songs and responses are synthetic."""

import json
import math
import os
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from playlog.schemas import INPUT_SCHEMAS, PLAY_RECORD

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
CSV_HEADER = ",".join(PLAY_RECORD.names) + "\n"


@contextmanager
def settings(spark, values):
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(text):
    return datetime.fromisoformat(text) if isinstance(text, str) else text


def play(time, listener=1, track="t1", artist="a1", **overrides):
    """Build a play log row with a default duration of three minutes."""
    return {
        "listener_id": listener,
        "played_at_utc": at(time),
        "played_date_utc": at(time).date(),
        "song_name": f"Song {track}",
        "artist_name": f"Artist {artist}",
        "song_duration_ms": 180_000,
        "song_link": track and f"https://listen.example/{track}",
        "album_name": "Album",
        "album_id": "al1",
        "artist_id": artist,
        "track_id": track,
        "source": "native",
    } | overrides


def genre(artist, name, **overrides):
    return {
        "artist_id": artist,
        "artist_name": f"Artist {artist}",
        "artist_genre": name,
    } | overrides


def item(time, track="t1", artists=("a1",), **track_overrides):
    """Build one play item for a poll response payload."""
    album = {
        "id": "al1",
        "name": "Album",
        "artists": [{"name": "Album Artist"}],
        "images": [{"url": "large.jpg"}, {"url": "medium.jpg"}],
    }
    track_fields = {
        "id": track,
        "name": f"Song {track}",
        "duration_ms": 180_000,
        "external_urls": {"web": f"https://listen.example/{track}"},
        "artists": [{"id": artist} for artist in artists],
        "album": album,
    }
    return {"played_at": time, "track": track_fields | track_overrides}


def poll_response(fetch_time, *items, listener=1, **overrides):
    payload = json.dumps({"items": items})
    row = {"listener_id": listener, "fetched_at": at(fetch_time), "http_status": 200}
    return row | {"payload": payload} | overrides


def artist_response(fetch_time, artist, *genres, listener=1, name="Name", **overrides):
    payload = json.dumps({"id": artist, "name": name, "genres": genres})
    return (
        poll_response(
            fetch_time, listener=listener, requested_id=artist, payload=payload
        )
        | overrides
    )


def page(
    sync_start_time,
    page_number,
    *tracks,
    last=True,
    listener=1,
    title="Liked",
    **overrides,
):
    liked_at = "2025-01-01T00:00:00Z"
    items = [
        {"added_at": liked_at, "track": {"id": track, "name": title}}
        for track in tracks
    ]
    return {
        "listener_id": listener,
        "sync_started_at": at(sync_start_time),
        "page_no": page_number,
        "http_status": 200,
        "payload": json.dumps({"items": items, "next": None if last else "more"}),
    } | overrides


def csv_record(time, title="Title", duration="1000", date="", stamp=""):
    """Build one line of a CSV extract. Arguments are inserted verbatim, without quoting."""
    return f"{time},{date},{title},Artist,{duration},link,art,Album,al1,a1,t1,{stamp}\n"


def arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[name]))


def write_inputs(folder, **tables):
    """Write all input tables as Parquet, using an empty table for any not provided."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def append_input_file(folder, table_name, rows):
    """Append rows to an input table as a new Parquet file."""
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def run_sql(folder, sql):
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(connection.sql(sql))


def _sort_key(row):
    def round_if_float(value):
        return float(f"{value:.6g}") if isinstance(value, float) else value

    return [(value is None, round_if_float(value)) for value in row]


def collect_sorted_rows(result, *columns):
    """Return the rows of a DataFrame or Arrow table as sorted tuples, with nulls last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values), key=_sort_key)


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that both results have the same columns and rows, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    actual_rows, expected_rows = collect_sorted_rows(actual), collect_sorted_rows(
        expected
    )
    rows_match = all(
        all(map(_values_equal, *pair)) for pair in zip(actual_rows, expected_rows)
    )
    if len(actual_rows) != len(expected_rows) or not rows_match:
        actual_rows, expected_rows = Counter(map(repr, actual_rows)), Counter(
            map(repr, expected_rows)
        )
        raise AssertionError(
            f"extra {[*(actual_rows - expected_rows)][:2]}, missing {[*(expected_rows - actual_rows)][:2]}"
        )

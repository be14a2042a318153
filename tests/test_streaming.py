"""Streams match batch results regardless of input order, batching or replay. Data is synthetic."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from playlog.cli import main
from playlog.jobs.loading import import_tables
from playlog.plans.definitions import load_definition
from playlog.sources.inputs import stream_input
from playlog.sources.tables import Layout
from playlog.sources.warehouse import GENRES, PLAYS, SAVED_TRACKS, Warehouse
from playlog.streaming import ingest, listening, monitoring, runner
from tests import awkward
from tests.support import (
    NO_BROADCAST,
    arrow_table,
    item,
    append_input_file,
    page,
    poll_response,
    collect_sorted_rows,
    run_sql,
    settings,
    write_inputs,
)

STREAMS = {
    "ingest_stream": (PLAYS, ["play_responses"]),
    "stream_genres": (GENRES, ["artist_responses"]),
    "stream_saved_tracks": (SAVED_TRACKS, ["library_responses"]),
    "stream_daily_minutes": (listening.DAILY_MINUTES, ["plays"]),
    "stream_streaks": (listening.STREAKS, ["plays"]),
    "stream_sessions": (listening.SESSIONS, ["play_responses"]),
    "stream_first_listens": (listening.FIRST_LISTENS, ["play_responses"]),
    "stream_trending_artists": (listening.TRENDING_ARTISTS, ["play_responses"]),
    "stream_lookup_match": (
        monitoring.LOOKUP_MATCHES,
        ["play_responses", "artist_responses"],
    ),
    "stream_feed_health": (monitoring.FEED_HEALTH, ["play_responses"]),
}
NUM_BATCHES = 3


@pytest.fixture(scope="module")
def dying_once():
    """Yield the set of warehouse roots whose next batch fails between write and Spark's commit."""
    roots_to_fail = set()
    original_start = runner.start

    def start_with_fault_injection(stream, warehouse, name, handle, every=None):
        def handle_and_maybe_fail(batch_df, batch_id):
            handle(batch_df, batch_id)
            if warehouse.root in roots_to_fail:
                roots_to_fail.remove(warehouse.root)
                raise RuntimeError("stopped for the test")

        return original_start(stream, warehouse, name, handle_and_maybe_fail, every)

    with pytest.MonkeyPatch.context() as patch:
        for module in (runner, ingest, listening, monitoring):
            patch.setattr(module, "start", start_with_fault_injection)
        yield roots_to_fail


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory, dying_once):
    tables = awkward.tables(seed=1)
    root = tmp_path_factory.mktemp("streams")
    full_input_dir = write_inputs(root / "whole", **tables)

    def run_stream(name):
        (spec, feeds), landing_dir = STREAMS[name], str(root / name / "landing")
        warehouse = Warehouse(
            spark, str(root / name / "warehouse"), Layout("day", buckets=2)
        )
        if (
            spec in (PLAYS, GENRES, SAVED_TRACKS, listening.FIRST_LISTENS)
            or "plays" in feeds
        ):
            import_tables(full_input_dir, warehouse)
        rng = random.Random(2)
        shuffled_feeds = {
            feed: rng.sample(tables[feed], len(tables[feed])) for feed in feeds
        }
        command = ["stream", landing_dir, warehouse.root, spec.name, "--buckets", "2"]
        for batch_index in range(NUM_BATCHES):
            for feed, rows in shuffled_feeds.items():
                append_input_file(landing_dir, feed, rows[batch_index::NUM_BATCHES])
            if batch_index == 1:
                dying_once.add(warehouse.root)
                with pytest.raises(
                    StreamingQueryException, match="stopped for the test"
                ):
                    main(command, spark)
            main(command, spark)
        expected = run_sql(full_input_dir, load_definition(name))
        return warehouse.table(spec).read().select(*expected.column_names), expected

    with settings(spark, NO_BROADCAST), ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(run_stream, name) for name in STREAMS}


def test_library_snapshot_is_replaced_only_while_sync_is_complete(
    spark, frame, tmp_path, warehouse
):
    stored_df = frame("saved_tracks", {"listener_id": 1, "track_id": "old"})
    warehouse.table(SAVED_TRACKS).replace(stored_df)
    for response, expected in [
        (page("2025-01-01", 2, "t2"), ["old"]),
        (page("2025-01-01", 1, "t1", last=False), ["t1", "t2"]),
        (page("2025-01-01", 4, "t4"), ["old"]),
        (page("2025-01-01", 3, http_status=403), []),
    ]:
        append_input_file(tmp_path, "library_responses", [response])
        pages_df = stream_input(spark, tmp_path, "library_responses")
        ingest.stream_saved_tracks(pages_df, warehouse).awaitTermination()
        assert [
            track
            for (track,) in collect_sorted_rows(
                warehouse.read(SAVED_TRACKS), "track_id"
            )
        ] == expected


def test_running_stream_merges_sessions_on_late_arriving_play(
    spark, tmp_path, warehouse
):
    polls_df = stream_input(spark, tmp_path, "play_responses")
    query = listening.stream_sessions(polls_df, warehouse, every="100 milliseconds")
    try:
        for times, expected_counts in [
            (["23:30", "22:30"], [(1,), (1,)]),
            (["23:00", "23:30"], [(3,)]),
        ]:
            response = poll_response(
                f"2025-01-02 {times[0]}", *[item(f"2025-01-01 {t}:00") for t in times]
            )
            response_df = spark.createDataFrame(
                arrow_table("play_responses", [response]), polls_df.schema
            )
            response_df.write.mode("append").parquet(
                f"{tmp_path}/play_responses.parquet"
            )
            query.processAllAvailable()
            assert (
                collect_sorted_rows(warehouse.read(listening.SESSIONS), "play_count")
                == expected_counts
            )
    finally:
        query.stop()


def test_batch_without_plays_writes_only_to_quarantine(spark, tmp_path, warehouse):
    append_input_file(
        tmp_path,
        "play_responses",
        [poll_response("2025-01-01"), poll_response("2025-01-02", payload="<html>")],
    )
    polls_df = stream_input(spark, tmp_path, "play_responses")
    ingest.ingest_stream(polls_df, warehouse).awaitTermination()
    assert warehouse.table(PLAYS).version == 0
    assert collect_sorted_rows(warehouse.quarantined("play_responses"), "evidence") == [
        ("<html>",)
    ]

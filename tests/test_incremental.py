"""Test that incremental jobs read and rewrite only affected data. All responses are synthetic."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from playlog.cli import EXIT_FEED_DOWN, EXIT_INPUT_REJECTED, main
from playlog.jobs import loading, publishing, refresh
from playlog.jobs.cursors import latest_plays
from playlog.operators import libraries, models
from playlog.sources.inputs import stream_input
from playlog.sources.tables import Layout, VersionPointer
from playlog.sources.warehouse import GENRES, PLAYS, SAVED_TRACKS, Warehouse
from playlog.streaming import ingest, monitoring
from tests import awkward
from tests.support import (
    CSV_HEADER,
    assert_same_rows,
    at,
    csv_record,
    genre,
    item,
    append_input_file,
    artist_response,
    page,
    play,
    poll_response,
    collect_sorted_rows,
    write_inputs,
)

NOW = at("2025-04-30 17:00")


@pytest.fixture
def opened(monkeypatch):
    """Record the path of every table directory opened for reading."""
    paths, original_read = [], VersionPointer.read

    def read_spy(pointer, folders, schema):
        paths.extend(f"{pointer.path}/{folder}" for folder in folders)
        return original_read(pointer, folders, schema)

    monkeypatch.setattr(VersionPointer, "read", read_spy)
    return paths


def test_read_dates_prunes_partitions(frame, warehouse):
    plays = [play(at("2024-01-01") + timedelta(days=n)) for n in range(30)]
    misdated_play = play("2024-03-01", played_date_utc=date(2024, 1, 10))
    warehouse.table(PLAYS).replace(frame("plays", *plays, misdated_play))
    week_df = warehouse.table(PLAYS).read_dates((date(2024, 1, 8), date(2024, 1, 14)))
    assert len(week_df.inputFiles()) == week_df.count() == 8


def test_pushdown_filter_excludes_gaps_between_distant_dates(frame):
    plays_df = frame(
        "plays", *[play(f"{year}-06-02 04:00") for year in range(1970, 2030)]
    )
    for years, expected_count in [
        ([2005, 2025], 2),
        ([], 0),
        ([1970, *range(1990, 2030)], 41),
    ]:
        date_ranges = [(date(year, 6, 1), date(year, 6, 1)) for year in years]
        assert (
            plays_df.filter(models.build_utc_pushdown_filter(date_ranges)).count()
            == expected_count
        )


def test_noop_refresh_reads_no_plays_and_does_not_requarantine(
    spark, tmp_path, warehouse, opened
):
    def count_quarantined_rows():
        return pq.read_table(f"{warehouse.root}/quarantine/play_responses").num_rows

    landing_dir = str(tmp_path / "landed files")
    play_item = item("2025-04-22 12:00:00")
    command = [
        "refresh",
        landing_dir,
        warehouse.root,
        "--as-of",
        NOW.isoformat(),
        "--buckets",
        "2",
    ]
    append_input_file(
        landing_dir,
        "play_responses",
        [poll_response("2025-04-23", play_item, item("soon"))],
    )
    assert (main(command, spark), count_quarantined_rows()) == (EXIT_INPUT_REJECTED, 1)

    opened.clear()
    assert (main(command, spark), count_quarantined_rows()) == (0, 1)
    append_input_file(
        landing_dir,
        "play_responses",
        [
            poll_response("2025-04-24", play_item),
            poll_response("2025-04-25", payload=""),
        ],
    )
    result = refresh.refresh(landing_dir, warehouse, NOW)
    assert (result.batch.count(), result.rejects, count_quarantined_rows()) == (0, 1, 2)
    assert not [path for path in opened if "/tables/plays/" in path]
    assert main(["quarantine", warehouse.root], spark) == EXIT_INPUT_REJECTED


def test_cursors_update_incrementally_after_direct_play_log_writes(
    frame, warehouse, opened
):
    warehouse.table(PLAYS).replace(
        frame("plays", play("2024-01-01"), play("2024-01-05", 2))
    )
    latest_plays(warehouse)
    warehouse.table(PLAYS).append(
        frame("plays", play("2024-01-03"), play("2024-01-03", 2))
    )
    opened.clear()
    assert collect_sorted_rows(latest_plays(warehouse)) == [
        (1, at("2024-01-03")),
        (2, at("2024-01-05")),
    ]
    assert [path[-10:] for path in opened if "/tables/plays/" in path] == ["2024-01-03"]


def test_library_refresh_rewrites_only_affected_bucket(spark, frame, warehouse):
    warehouse = Warehouse(spark, warehouse.root, Layout(buckets=8))
    existing_rows = [
        {"listener_id": listener, "track_id": "old"} for listener in range(40)
    ]
    warehouse.table(SAVED_TRACKS).replace(frame("saved_tracks", *existing_rows))
    loading.refresh_saved_tracks(
        frame("library_responses", page("2025-01-01", 1, "t1")), warehouse
    )
    assert len(warehouse.table(SAVED_TRACKS).changed_partitions(since_version=1)) == 1


def test_models_rebuild_only_partitions_with_changed_input(spark, frame, warehouse):
    def rebuild_models():
        publishing.update_models(warehouse, NOW)
        tables = VersionPointer(spark, f"{warehouse.root}/models").record["tables"]
        return tables[publishing.FACT]["periods"]

    def read_dashboard_rows():
        history_df = dashboard_session.table("reporting.rpt_recently_listened")
        return [
            (played_at.day, genre_name)
            for played_at, genre_name in collect_sorted_rows(
                history_df, "played_at", "artist_genre"
            )
        ]

    plays = [play(f"2024-01-0{day} 12:00", artist=str(day)) for day in range(1, 5)]
    warehouse.table(PLAYS).replace(frame("plays", *plays))
    partitions_before = rebuild_models()
    dashboard_session = spark.newSession()
    assert read_dashboard_rows() == [(day, None) for day in range(1, 5)]

    loading.merge_plays(
        frame("plays", play("2024-01-02 13:00")), warehouse.table(PLAYS)
    )
    loading.exclude_plays(frame("plays", plays[2]), warehouse)
    warehouse.table(GENRES).replace(frame("genres", genre("4", "pop")))
    partitions_after = rebuild_models()
    assert [
        day
        for day in partitions_after
        if partitions_after[day] == partitions_before[day]
    ] == ["2024-01-01"]
    assert read_dashboard_rows() == [(1, None), (2, None), (2, None), (4, "pop")]
    assert spark.table("analytical.fct_listening_activity_trends").count() == 6

    assert warehouse.unused_folders() == []
    warehouse.table(GENRES).replace(frame("genres", genre("4", "rock")))
    assert [path.split("/")[-2] for path in warehouse.unused_folders()] == ["genres"]


def test_catalog_views_match_operator_output(tmp_path, spark):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), Layout("year", 2))
    loading.import_tables(write_inputs(tmp_path / "in", **awkward.tables()), warehouse)
    published_models = publishing.update_models(warehouse, NOW)
    fact_df = published_models[publishing.FACT]
    for name, expected in publishing.reporting_models(fact_df, fact_df, NOW).items():
        assert_same_rows(spark.newSession().table(f"reporting.{name}"), expected)


def test_late_page_refreshes_only_affected_library(
    spark, tmp_path, warehouse, monkeypatch, opened
):
    def ingest_pages(*pages):
        append_input_file(tmp_path, "library_responses", pages)
        stream_df = stream_input(spark, tmp_path, "library_responses")
        ingest.stream_saved_tracks(stream_df, warehouse).awaitTermination()

    def fetch_spy(pages_df, selected_syncs_df):
        fetched_keys.extend(collect_sorted_rows(selected_syncs_df, *libraries.SYNC_KEY))
        return original_fetch(pages_df, selected_syncs_df)

    ingest_pages(
        *[page("2025-01-01", 1, "old", listener=listener) for listener in range(5)]
    )
    original_fetch = libraries.fetched_libraries
    fetched_keys = []
    monkeypatch.setattr(libraries, "fetched_libraries", fetch_spy)
    opened.clear()
    ingest_pages(
        page("2025-02-01", 1, "new"),
        page("2025-02-01", 1, "half", last=False, listener=2),
    )
    assert fetched_keys == [(1, at("2025-02-01"))]
    assert [path[-10:] for path in opened if ingest.PAGE_BODIES.name in path] == [
        "2025-02-01"
    ]


def test_late_lookup_rematches_only_affected_listener(
    spark, tmp_path, warehouse, monkeypatch
):
    def run_lookup_stream():
        streams = (
            stream_input(spark, tmp_path, f"{kind}_responses")
            for kind in ("play", "artist")
        )
        monitoring.stream_lookup_match(*streams, warehouse).awaitTermination()

    def match_spy(polled_df, lookups_df):
        matched_keys.extend(collect_sorted_rows(polled_df, "listener_id", "artist_id"))
        return original_match(polled_df, lookups_df)

    items = [item(None, artists=artist) for artist in "ab"]
    append_input_file(
        tmp_path,
        "play_responses",
        [poll_response("2025-01-01", *items, listener=n) for n in range(5)],
    )
    run_lookup_stream()
    original_match = monitoring.match_lookups
    matched_keys = []
    monkeypatch.setattr(monitoring, "match_lookups", match_spy)
    append_input_file(
        tmp_path, "artist_responses", [artist_response("2025-01-01 00:01", "a", "pop")]
    )
    run_lookup_stream()
    assert matched_keys == [(1, "a")]
    genres = collect_sorted_rows(
        warehouse.read(monitoring.LOOKUP_MATCHES), "artist_genre"
    )
    assert genres == [("pop",)] + [(None,)] * 9


def test_load_csv_folders_records_source_metadata(tmp_path, warehouse):
    first_time = "2024-01-01 00:00:00"
    second_time = "2024-01-02 00:00:00"
    for path, body in {
        "archive/1/2024/a.csv": csv_record(first_time, date="2024-01-01")
        + csv_record(second_time),
        "batches/1/2024-02-01T10-00-00.csv": csv_record(first_time, "Earlier"),
        "batches/1/2024-02-01T10-00-00.5.csv": csv_record(
            first_time, "Later", date="1999-01-01"
        ),
        "batches/1/2024-03-01T00-00-00.csv": "",
        "batches/1/undated.csv": csv_record(second_time, "Ignored"),
    }.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(CSV_HEADER + body)
    assert loading.load_csv_folders(warehouse, batches=f"{tmp_path}/missing") == 0
    input_dirs = f"{tmp_path}/archive", f"{tmp_path}/batches"
    for _ in range(2):
        assert loading.load_csv_folders(warehouse, *input_dirs) == 1
        columns = "song_name", "played_date_utc", "archive_path", "batch_written_at"
        assert collect_sorted_rows(warehouse.table(PLAYS).read(), *columns) == [
            ("Later", date(2024, 1, 1), "2024/a.csv", at("2024-02-01 10:00:00.5")),
            ("Title", None, "2024/a.csv", None),
        ]
    rejected_rows = collect_sorted_rows(
        warehouse.quarantined("batch_files"), "origin", "reason"
    )
    assert rejected_rows == [("undated.csv", "undated")]


@pytest.mark.parametrize(("status", "exit_code"), [(403, 0), (401, EXIT_FEED_DOWN)])
def test_library_alert_warns_on_403_and_fails_on_401(
    spark, tmp_path, warehouse, status, exit_code
):
    append_input_file(
        tmp_path, "library_responses", [page("2025-01-01", 1, http_status=status)]
    )
    assert main(["alerts", str(tmp_path), warehouse.root], spark) == exit_code
    assert collect_sorted_rows(
        spark.read.parquet(warehouse.delivered("alerts")), "needs_reauth"
    ) == [(True,)]

"""Test batch jobs against a warehouse using synthetic inputs, including malformed ones."""

from datetime import date

import pytest

from playlog.cli import EXIT_CHECKS_FAILED, main
from playlog.jobs import loading, publishing, refresh
from playlog.jobs.daily_totals import DAILY_TOTALS, refresh_days
from playlog.operators.quality import KeyViolation
from playlog.plans.ingest import ingest_cursor
from playlog.sources.warehouse import (
    BASE_TABLES,
    GENRES,
    PLAYS,
    SAVED_TRACKS,
    Warehouse,
)
from tests.support import (
    CSV_HEADER,
    assert_same_rows,
    at,
    csv_record,
    genre,
    item,
    artist_response,
    page,
    play,
    poll_response,
    collect_sorted_rows,
    write_inputs,
)

MONDAY_AT_NINE = at("2025-04-28 14:00")


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def stop(*_, **__):
    raise SimulatedCrash


@pytest.fixture
def landing(tmp_path):
    return write_inputs(
        tmp_path / "landing",
        play_responses=[
            poll_response(
                "2025-04-22 13:00",
                item("2025-04-22T12:00:00Z"),
                item("2025-01-01T00:00:00Z"),
            ),
            poll_response("2025-04-22 14:00", item("soon")),
            poll_response("2025-04-22 15:00", http_status=429),
            poll_response("2025-04-22 16:00", payload='{"items": ['),
        ],
        artist_responses=[artist_response("2025-04-22 13:01", "a1", "pop", "rock")],
        library_responses=[
            page("2025-04-22", 1, "t1"),
            page("2025-04-22", 1, "t2", listener=2),
        ],
    )


def get_warehouse_versions(warehouse):
    return [warehouse.table(spec).version for spec in BASE_TABLES], warehouse.delivered(
        "models"
    )


def test_refresh_recovers_from_crashes_and_is_idempotent(
    spark, landing, warehouse, monkeypatch
):
    for module, step in [(loading, "merge_plays"), (refresh, "update_models")]:
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(module, step, stop)
            refresh.refresh(landing, warehouse, MONDAY_AT_NINE)

    result = refresh.refresh(landing, warehouse, MONDAY_AT_NINE)
    assert (len(result.models), result.report.count(), result.checks_passed) == (
        12,
        24,
        True,
    )
    assert collect_sorted_rows(result.digest, "week_start", "total_plays") == [
        (date(2025, 4, 21), 1)
    ]
    assert collect_sorted_rows(
        spark.table("analytical.fct_listening_activity"), "artist_genre"
    ) == [("pop",)]
    assert spark.table("reporting.rpt_new_discovers").count() == 1
    assert collect_sorted_rows(
        warehouse.read(SAVED_TRACKS), "listener_id", "track_id"
    ) == [(1, "t1")]
    assert collect_sorted_rows(warehouse.quarantined("play_responses"), "reason") == [
        ("http_429",),
        ("malformed_body",),
        ("unreadable_time",),
    ]

    versions_before = get_warehouse_versions(warehouse)
    rerun = refresh.refresh(landing, warehouse, MONDAY_AT_NINE)
    assert (get_warehouse_versions(warehouse), rerun.report, rerun.digest) == (
        versions_before,
        None,
        None,
    )
    summary_df = refresh.refresh_summary(rerun, warehouse)
    assert collect_sorted_rows(summary_df) == [
        (1, 0, 1, at("2025-04-22 12:00"), 1, 1, 1)
    ]

    rebuilt_warehouse = Warehouse(spark, f"{warehouse.root}-rebuilt")
    loading.replay_archive(warehouse.archive_path, rebuilt_warehouse)
    audit_column = "last_updated_datetime_utc"
    assert_same_rows(
        rebuilt_warehouse.read(PLAYS).drop(audit_column),
        warehouse.read(PLAYS).drop(audit_column),
    )


def test_failed_checks_block_digest_but_not_models(spark, tmp_path, landing, warehouse):
    invalid_play = play("2025-04-21", song_duration_ms=0)
    import_dir = write_inputs(tmp_path / "old", plays=[invalid_play])
    assert main(["import", import_dir, warehouse.root], spark) == 0
    command = ["refresh", landing, warehouse.root, "--as-of", "2025-04-28T09:00-05:00"]
    assert main(command, spark) == EXIT_CHECKS_FAILED
    assert warehouse.delivered("weekly_digest") is None
    new_session_warehouse = Warehouse(spark.newSession(), warehouse.root)
    published_models = publishing.register_models(new_session_warehouse, MONDAY_AT_NINE)
    assert published_models["rpt_recently_listened"].count() == 2


@pytest.mark.parametrize(
    ("utc", "expected"),
    [
        ("2025-04-28 14:59", True),
        ("2025-01-27 15:00", True),
        ("2025-04-28 15:00", False),
        ("2025-04-28 09:00", False),
        ("2025-04-29 14:00", False),
    ],
)
def test_digest_is_due_on_monday_at_nine_local_time(utc, expected):
    assert refresh.is_digest_run(at(utc)) is expected


def test_cursor_defaults_to_90_day_lookback_without_plays_table(spark, frame, tmp_path):
    polls_df = frame("play_responses", poll_response("2024-03-31", http_status=500))
    polls_df.write.parquet(f"{tmp_path}/play_responses.parquet")
    cursors_df = ingest_cursor(
        spark, str(tmp_path), as_of=at("2024-03-31 00:00:01.750")
    )
    assert collect_sorted_rows(cursors_df) == [
        (1, at("2024-01-01 00:00:01.750"), 1704067201000, True)
    ]


def test_batches_load_in_order_and_invalid_batches_are_fully_quarantined(
    frame, warehouse
):
    existing_ts = "2024-01-01 00:00:00"
    new_ts = "2024-01-02T00:00:00Z"
    rejected_ts = "2024-01-03 00:00:00"
    bodies = [
        csv_record(existing_ts, title="")
        + csv_record(new_ts, "First", date="2024-01-02"),
        csv_record(new_ts, "Second", date="1999-01-01"),
        csv_record(rejected_ts) + csv_record(f"{rejected_ts}.0Z"),
        csv_record(rejected_ts) + csv_record(new_ts, duration="1.0"),
        csv_record(rejected_ts) + csv_record(""),
        csv_record(rejected_ts) + 'cut,"off',
        "",
    ]
    pending_df = frame(
        "batch_files",
        *[
            {
                "listener_id": 1,
                "written_at": at(f"2024-02-0{day}"),
                "content": CSV_HEADER + body,
            }
            for day, body in enumerate(bodies, 1)
        ],
    )
    warehouse.table(PLAYS).replace(frame("plays", play(existing_ts, source="import")))
    for _ in range(2):
        loading.load_play_batches(pending_df, warehouse)
        assert collect_sorted_rows(
            warehouse.read(PLAYS), "played_date_utc", "song_name", "source"
        ) == [
            (date(2024, 1, 1), None, "import"),
            (date(2024, 1, 2), "Second", "native"),
        ]
    reasons = collect_sorted_rows(warehouse.quarantined("batch_files"), "reason")
    assert reasons == [("bad_value",), ("malformed",), ("null_key",), ("repeated_key",)]


def test_new_plays_are_appended_without_rewriting_partition(frame, warehouse):
    table = warehouse.table(PLAYS)
    table.replace(frame("plays", play("2024-01-01 10:00")))
    (original_folder,) = table.folders["2024-01-01"]
    loading.merge_plays(frame("plays", play("2024-01-01 11:00")), table)
    assert table.folders["2024-01-01"][0] == original_folder
    assert table.read().count() == 2


def test_backfill_reads_recursively_and_is_insert_only(
    spark, frame, tmp_path, warehouse
):
    existing_ts = "2024-01-01 00:00:00"
    missing_ts = "2024-01-02 00:00:00"
    archive_dir = tmp_path / "old archive"
    for path, body in {
        "1/2024/1/a b.csv": csv_record(existing_ts, "Changed")
        + csv_record(missing_ts, "First", duration="2.5", stamp="junk")
        + csv_record(missing_ts, "Again"),
        "1/restored/deep/2024/1/a.csv": csv_record(missing_ts, "Copy"),
        "1/2024/old.csv.bak": csv_record("2024-01-03 00:00:00"),
        "2/100% é.csv": csv_record(missing_ts, duration="3m"),
        "stray.csv": csv_record(missing_ts),
    }.items():
        (archive_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (archive_dir / path).write_text(CSV_HEADER + body)
    warehouse.table(PLAYS).replace(frame("plays", play(existing_ts)))
    for _ in range(2):
        main(["backfill", str(archive_dir), warehouse.root], spark)
        columns = "song_name", "song_duration_ms", "last_updated_datetime_utc"
        rows = collect_sorted_rows(warehouse.read(PLAYS), *columns)
        assert rows == [("First", 3, None), ("Song t1", 180_000, None)]
    assert collect_sorted_rows(
        warehouse.quarantined("archive_files"), "listener_id", "origin", "reason"
    ) == [
        (2, "100% é.csv", "bad_value"),
        (None, "stray.csv", "null_key"),
    ]


def test_genre_refresh_keeps_first_stored_genre_per_artist(frame, warehouse):
    warehouse.table(GENRES).replace(frame("genres", genre("a1", None)))
    first_batch = [
        artist_response("2025-01-02", "a1", "rock"),
        artist_response("2025-01-03", "a2", "pop"),
    ]
    second_batch = [
        artist_response("2025-01-01", "a2", "jazz"),
        artist_response("2025-01-04", None, "folk"),
    ]
    for responses, run_time in [
        (first_batch, at("2025-02-01")),
        (second_batch, at("2025-03-01")),
    ]:
        loading.refresh_genres(
            frame("artist_responses", *responses), warehouse, run_time
        )
        columns = "artist_id", "artist_genre", "last_updated_datetime_utc"
        rows = collect_sorted_rows(warehouse.read(GENRES), *columns)
        assert rows == [("a1", None, run_time), ("a2", "pop", run_time)]
    assert collect_sorted_rows(warehouse.quarantined("artist_responses"), "reason") == [
        ("missing_id",)
    ]


def test_snapshot_with_duplicate_key_is_not_written(frame, warehouse):
    warehouse.table(GENRES).replace(frame("genres", genre("a1", "pop")))
    with pytest.raises(KeyViolation):
        duplicates_df = frame("genres", genre("a2", "pop"), genre("a2", "rock"))
        loading.replace_snapshot(duplicates_df, warehouse.table(GENRES))
    assert collect_sorted_rows(warehouse.read(GENRES), "artist_id") == [("a1",)]


def test_only_finished_sync_replaces_library(frame, warehouse):
    existing_rows = [
        {"listener_id": listener, "track_id": "old"} for listener in range(1, 6)
    ]
    warehouse.table(SAVED_TRACKS).replace(frame("saved_tracks", *existing_rows))
    pages = [
        page("2025-01-01", 1, "t1", last=False, title="Early"),
        page("2025-01-01", 2, "t1", title="Late"),
        page("2025-01-01", 1, listener=2, http_status=403),
        page("2025-01-01", 1, "t1", listener=3, last=False),
        page("2025-01-01", 1, listener=4),
    ]
    loading.refresh_saved_tracks(frame("library_responses", *pages), warehouse)
    assert collect_sorted_rows(
        warehouse.read(SAVED_TRACKS), "listener_id", "track_id", "song_name"
    ) == [
        (1, "t1", "Late"),
        (3, "old", None),
        (5, "old", None),
    ]
    assert collect_sorted_rows(
        warehouse.quarantined("library_responses"), "listener_id", "reason"
    ) == [
        (2, "denied_sync"),
        (2, "http_403"),
        (3, "incomplete_sync"),
    ]


def test_daily_totals_refresh_only_affected_partitions(frame, warehouse):
    retained_play = play("2024-01-01 18:00")
    removed_play = play("2024-01-02 18:00")
    plays_df = frame("plays", retained_play, removed_play)
    refresh_days(warehouse, 1, changed=plays_df, plays=plays_df)
    unchanged_folders = warehouse.table(DAILY_TOTALS).folders["2024-01-01"]
    refresh_days(
        warehouse,
        2,
        changed=frame("plays", removed_play),
        plays=frame("plays", retained_play),
    )
    refresh_days(warehouse, 1, changed=plays_df, plays=plays_df)
    assert warehouse.table(DAILY_TOTALS).folders == {"2024-01-01": unchanged_folders}
    assert collect_sorted_rows(warehouse.read(DAILY_TOTALS)) == [
        (1, date(2024, 1, 1), 1, 3.0, 1)
    ]


def test_cli_passes_parameters_to_query(spark, tmp_path):
    plays = [play(day) for day in ("2019-01-01", "2020-01-02", "2020-01-03")]
    plays.append(play("2020-01-01", artist="a2"))
    input_dir = write_inputs(tmp_path / "in", plays=plays)
    output_dir = str(tmp_path / "out")
    options = ["--start-date", "2020-01-01", "--limit", "1", "--output", output_dir]
    assert main(["query", "top_artists", input_dir, *options], spark) == 0
    assert collect_sorted_rows(
        spark.read.parquet(output_dir), "artist_id", "play_count"
    ) == [("a1", 2)]


def test_private_playlists_omit_excluded_plays(spark, tmp_path, warehouse):
    plays = [play("2020-06-01"), play("2020-06-02", track="t2")]
    main(["import", write_inputs(tmp_path / "in", plays=plays), warehouse.root], spark)
    exclusions_dir = write_inputs(tmp_path / "flags", excluded_plays=plays[:1])
    main(["exclude", exclusions_dir, warehouse.root], spark)
    main(["playlists", warehouse.root, "2020"], spark)
    batches_df = spark.read.parquet(warehouse.delivered("playlists"))
    (batch,) = collect_sorted_rows(batches_df, "playlist_name", "uris", "public")
    assert batch == ("2020", ["music:track:t2"], False)

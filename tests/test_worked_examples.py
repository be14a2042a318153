"""Test the built-in queries on small synthetic inputs against hand-calculated results."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import partial

import pytest

from playlog.plans import (
    behaviour,
    dashboards,
    ingest,
    modelling,
    questions,
    streams,
    upkeep,
)
from tests.support import (
    CSV_HEADER,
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

day = date.fromisoformat
EXAMPLES = {}


def register_example(query, expected, columns="", name=None, **tables):
    EXAMPLES[name or query.__name__] = query, tables, columns.split(), expected


def make_artist_plays(artists, start, listener=1, **overrides):
    """Build one play per entry, one minute apart, using the artist ID as the track ID."""
    timestamps = (
        at(start) + timedelta(minutes=minute) for minute in range(len(artists))
    )
    return [
        play(ts, listener, artist, artist, **overrides)
        for ts, artist in zip(timestamps, artists)
    ]


def liked(track_id, listener=1, **overrides):
    row = {"listener_id": listener, "track_id": track_id, "song_name": "Liked"}
    return row | {"added_at_utc": at("2025-01-01")} | overrides


def make_request(request_id, name, asked_at="2025-03-01 03:00", **arguments):
    row = {
        "request_id": request_id,
        "listener_id": 1,
        "asked_at": at(asked_at),
        "query_name": name,
    }
    return row | {"arguments": json.dumps(arguments)}


def archive_file(path, *records):
    return {
        "listener_id": 1,
        "file_path": path,
        "content": CSV_HEADER + "".join(records),
    }


def imported_play(played_at, title, listener=1, **overrides):
    null_fields = dict.fromkeys(
        ["song_duration_ms", "album_name", "album_id", "artist_id"]
    )
    return play(
        played_at,
        listener,
        None,
        song_name=title,
        source="import",
        **null_fields | overrides,
    )


GENRES = [
    genre("a", "pop"),
    genre("b", "Pop"),
    genre("c", ""),
    genre("d", " "),
    genre("e", None),
]

# Named queries

register_example(
    questions.top_genres,
    [(1, 1, "pop", 2), (1, 2, " ", 1), (1, 3, "Pop", 1)],
    plays=[
        *make_artist_plays("abcdez", "2024-01-01"),
        *make_artist_plays("ab", "2024-12-31 23:59"),
        play("2024-06-01", artist="b", played_date_utc=None),
    ],
    genres=GENRES,
    excluded_plays=[play("2024-01-01")],
)
NAMES = ["Melxo", "ELO", "el o", "Élxo", None, "Cello"]
register_example(
    questions.recent_tracks,
    [(1, "Cello"), (2, "el o"), (3, "Melxo")],
    "rank artist_name",
    plays=[play(f"2024-01-0{n}", artist_name=name) for n, name in enumerate(NAMES, 1)]
    + [play("2025-01-01", artist_name="Cello")],
)
register_example(
    questions.artist_genres,
    [("0", "Melxo", ""), ("2", "el o", ""), ("5", "Cello", ""), ("EL_O", None, None)],
    genres=[genre(str(n), "", artist_name=name) for n, name in enumerate(NAMES)]
    + [genre(artist, None, artist_name=None) for artist in ("EL_O", "el_o")],
)
PLAY_LOG = (
    make_artist_plays("aab", "2024-01-31 23:59")
    + make_artist_plays("bb", "2024-03-01")
    + [play("2023-01-01")]
)
for route, shown, rows in [
    (
        "date_range_available",
        "min_date max_date",
        [(at("2023-01-01"), at("2024-03-01 00:01"))],
    ),
    ("total_listens", "total_plays days_listened", [(5, 3)]),
    (
        "listening_activity_by_date",
        "date play_count",
        [(day("2024-01-31"), 1), (day("2024-02-01"), 2), (day("2024-03-01"), 2)],
    ),
    ("top_artists", "artist_id play_count days_played", [("b", 3, 2)]),
    ("top_songs", "song_name play_count", [("Song b", 3)]),
    ("top_genres", "genre play_count", [("Pop", 3)]),
    ("recent_tracks", "played_at_utc", [(at("2024-02-01"),)]),
    ("artist_genres", "artist_id artist_genre", [("a", "pop")]),
]:
    by_name = partial(questions.named_query, name=route, limit=1, search="st A")
    register_example(
        by_name, rows, shown, f"named_query-{route}", plays=PLAY_LOG, genres=GENRES
    )

DATE_RANGE = {"start_date": "2024-01-31", "end_date": "2024-02-29"}
register_example(
    questions.answer_requests,
    [
        (1, 1, "ok", 3, None, None, None),
        (2, 1, "ok", None, "Artist a", 2, 2),
        (2, 2, "ok", None, "Artist b", 1, 1),
        (3, 1, "ok", None, "Artist b", None, None),
        (4, 0, "empty", None, None, None, None),
        (5, 1, "ok", 0, None, None, None),
        (6, 0, "error", None, None, None, None),
        (7, 0, "empty", None, None, None, None),
        (8, 1, "ok", None, "Nine char", None, None),
    ],
    "request_id position status total_plays artist_name play_count days_played",
    query_requests=[
        make_request(1, "total_listens", **DATE_RANGE),
        make_request(2, "top_artists", **DATE_RANGE),
        make_request(3, "recent_tracks", **DATE_RANGE, artist_filter="T_B"),
        make_request(4, "top_songs", **DATE_RANGE, limit=0),
        make_request(
            5, "total_listens", start_date="2024-03-01", end_date="2024-01-01"
        ),
        make_request(6, "top_genres", start_date="2024-02-30", end_date="2024-03-01"),
        make_request(7, "artist_genres", artist_name_or_id="_" * 10),
        make_request(8, "artist_genres", artist_name_or_id="____%_____"),
    ],
    plays=PLAY_LOG,
    genres=[*GENRES, genre("n", None, artist_name="Nine char")],
)
# The requests are made on 1 March UTC, when it is still Friday 28 February in Chicago.
PERIODS = [
    ("last_30_days", day("2025-01-30"), day("2025-02-28"), 3),
    ("last_month", day("2025-01-01"), day("2025-01-31"), 2),
    ("last_week", day("2025-02-17"), day("2025-02-23"), 1),
    ("last_year", day("2024-01-01"), day("2024-12-31"), 0),
    ("this_month", day("2025-02-01"), day("2025-02-28"), 2),
]
register_example(
    questions.answer_relative_ranges,
    [(1, *period, "ok") for period in PERIODS]
    + [(2, *p[:3], None, "error") for p in PERIODS],
    "request_id period start_date end_date total_plays status",
    query_requests=[
        *[make_request(1, "total_listens", start_date="never")] * 2,
        make_request(2, "top_songs") | {"arguments": "[]"},
        make_request(3, "date_range_available"),
    ],
    plays=[
        play(f"2025-{date}") for date in ("01-29", "01-30", "02-23", "02-24", "03-01")
    ],
)

# Dashboards

register_example(
    dashboards.week_over_week,
    [(day(f"2024-01-0{n}"), 1, 3, 0, 3, None) for n in range(1, 7)]
    + [(day("2024-01-07"), 2, 9, 0, 9, None)]
    + [(day(f"2024-01-{n:02}"), 1, 6, 3, 3, 100) for n in range(8, 14)],
    "end_date active_days minutes previous_minutes change_in_mins pct_change",
    plays=[play("2024-01-01 06:00"), *make_artist_plays("ab", "2024-01-08 05:58")],
)
register_example(
    dashboards.quarterly_trend,
    [
        (1, day("2023-10-01"), 2, 1, 6, None, None, 6),
        (1, day("2024-01-01"), 1, 1, 3, 6, None, 3),
        (1, day("2024-10-01"), 1, 0, 0, None, 6, 3),
    ],
    plays=[
        *make_artist_plays("aab", "2024-01-01 05:58"),
        play("2024-11-01", artist=None, song_duration_ms=None),
    ],
)
register_example(
    dashboards.headline_metrics,
    [
        (1, "all_time", 5, 15, 5, 3, 3, 1, 2),
        (1, "month", 3, 9, 3, 2, 2, 1, 1),
        (1, "week", 2, 6, 2, 1, 1, 1, 0),
        (1, "year", 4, 12, 4, 2, 2, 1, 1),
        *[(2, period, *[0] * 7) for period in ("all_time", "month", "week", "year")],
    ],
    plays=[
        *make_artist_plays("ba", "2025-01-01 05:59"),
        *make_artist_plays("ac", "2025-04-28 04:59"),
        *make_artist_plays("cd", "2025-05-01 04:59"),
        play("2026-01-01", listener=2),
    ],
    genres=GENRES,
)
register_example(
    dashboards.year_in_review,
    [
        (1, 2023, 1, 3, 1, 1, 1, "c", "c", None, day("2023-12-31"), 1),
        (1, 2024, 5, 15, 3, 3, 2, "c", "c", "Pop", day("2024-01-01"), 2),
    ],
    plays=[
        *make_artist_plays("ccc", "2024-01-01 05:59"),
        *make_artist_plays("ab", "2024-01-02 12:00"),
        *make_artist_plays("c", "2024-01-04 12:00"),
    ],
    genres=GENRES,
)
register_example(
    dashboards.discovery_history,
    [(1, day("2024-01-01"), 3, 3, 1, 3), (1, day("2024-02-01"), 3, 1, 0, 4)],
    plays=[
        *make_artist_plays("abcc", "2024-01-10 12:00"),
        *make_artist_plays("a", "2024-02-09 12:00"),
        *make_artist_plays(["b", "d", None], "2024-02-10 12:00"),
    ],
)
TWO_LISTENERS = make_artist_plays("acez", "2024-01-10") + make_artist_plays(
    "a", "2024-01-10", listener=2
)
register_example(
    dashboards.monthly_genre_share,
    [(1, "pop", 1, 0.25, 0.4), (1, None, 3, 0.75, 0.6), (2, "pop", 1, 1, 0.4)],
    "listener_id genre play_count share overall_share",
    plays=TWO_LISTENERS,
    genres=GENRES,
)
ALL = (None, 5, 15, 2, 4)
POP = ("pop", 2, 6, 2, 1)
UNKNOWN = (None, 3, 9, 1, 3)
register_example(
    dashboards.listening_rollup,
    [
        ("all", None, None, *ALL),
        *[("genre", None, None, *group) for group in (POP, UNKNOWN)],
        ("year", 2024, None, *ALL),
        *[("year_genre", 2024, None, *group) for group in (POP, UNKNOWN)],
        ("year_month", 2024, 1, *ALL),
        *[("year_month_genre", 2024, 1, *group) for group in (POP, UNKNOWN)],
    ],
    plays=TWO_LISTENERS,
    genres=GENRES,
)
register_example(
    dashboards.weekly_artist_chart,
    [
        (day("2024-01-01"), 1, "b", 2, 2, None, 1, 1),
        (day("2024-01-01"), 2, "a", 2, 1, None, 1, 2),
        (day("2024-01-08"), 1, "a", 1, 1, 2, 2, 1),
        (day("2024-01-15"), 1, "a", 1, 1, 1, 3, 1),
        (day("2024-01-15"), 2, "b", 1, 1, None, 2, 1),
    ],
    plays=[
        *make_artist_plays("aaba", "2024-01-08 05:57"),
        *make_artist_plays("b", "2024-01-03", listener=2),
        *make_artist_plays("ab", "2024-01-17"),
    ],
)
register_example(
    dashboards.top_fans,
    [
        (0, 2024, "a", 2, 4, 2, 50),
        (1, 2024, "a", 2, 4, 2, 50),
        (2, 2024, "b", 4, 2, 1, 50),
        (3, 2024, "a", 1, 4, 4, 100),
    ],
    plays=[
        row
        for listener, artists in enumerate(["aa", "aabb", "aaabbbb", "a"])
        for row in make_artist_plays(artists, "2024-06-01", listener)
    ],
)
register_example(
    dashboards.listener_retention,
    [
        (day("2025-02-01"), offset, 2, active, active / 2)
        for offset, active in enumerate([2, 0, 1])
    ],
    plays=[
        play("2025-03-01 05:59"),
        play("2025-04-30 17:00"),
        play("2025-02-10", listener=2),
        play("2025-04-30 17:00:01", listener=2),
        play("2020-01-01", listener=2, source="import"),
    ],
)

# Maintenance

SAME, RENAMED, LOST, UNARCHIVED = (f"2024-01-01 0{hour}:00:00" for hour in range(4))
register_example(
    upkeep.reconcile_archive,
    [(1, day("2024-01-01"), 4, 3, 1, 1, 1)],
    plays=[
        play(time, song_name="Title")
        for time in (SAME, RENAMED, UNARCHIVED, "2024-01-02")
    ],
    archive_files=[
        archive_file(
            "a.csv", *map(csv_record, (SAME, RENAMED, LOST)), csv_record(RENAMED, "")
        ),
        archive_file("a.bak", csv_record(UNARCHIVED)),
        archive_file("b.csv", csv_record(UNARCHIVED), csv_record("soon")),
    ],
)
register_example(
    upkeep.reconcile_totals,
    [(1, day("2024-01-01"), 0, 0, 0, 1, 1), (1, day("2024-02-01"), 3, 1, 1, 1, 2)],
    plays=[
        *make_artist_plays("abc", "2024-02-01 05:59"),
        play("2024-02-10", played_date_utc=None),
    ],
    excluded_plays=[play("2024-02-01 06:01")] * 2,
)


def make_items_at_minutes(*minutes):
    return [item(f"2025-01-01 00:{minute:02}:00") for minute in minutes]


register_example(
    upkeep.poll_gap_audit,
    [(3, 0, 1, 0, False), (3, 1, 2, 1, False), (50, 0, 50, 0, True)],
    "item_count seen_plays new_plays late_plays possible_gap",
    play_responses=[
        poll_response("2025-01-02", *make_items_at_minutes(5, 5), item("soon")),
        *[poll_response("2025-01-03", *make_items_at_minutes(4, 5, 6))] * 2,
        poll_response("2025-01-04", *make_items_at_minutes(*range(10, 60))),
        poll_response("2025-01-01", *make_items_at_minutes(4), http_status=500),
    ],
)
register_example(
    upkeep.library_changes,
    [
        ("edited", "changed", "Liked"),
        ("gone", "removed", "Old"),
        ("new", "added", "Liked"),
    ],
    "track_id change song_name",
    saved_tracks=[
        liked("kept"),
        liked("edited", song_name=None),
        liked("gone", song_name="Old"),
        liked("kept", listener=2),
    ],
    library_responses=[
        page("2025-01-01", 1, "gone"),
        page("2025-01-02", 1, "kept", "edited", "new", None),
        page("2025-01-03", 1, last=False),
        page("2025-01-03", 1, listener=2, http_status=403),
    ],
)
register_example(
    ingest.replace_snapshot,
    [(1, "kept"), (3, "stored"), (4, "stored")],
    "listener_id track_id",
    saved_tracks=[liked("stored", listener) for listener in (1, 2, 3, 4)],
    library_responses=[
        page("2025-01-01", 1, "kept", "unliked"),
        page("2025-01-02", 1, "kept"),
        page("2025-01-01", 1, "earlier", listener=2),
        page("2025-01-02", 1, listener=2, http_status=403),
        page("2025-01-02", 1, "half", listener=3, last=False),
    ],
)
register_example(
    upkeep.artist_genre_history,
    [
        ("a", 1, "Name", "pop", at("2025-01-01"), at("2025-01-02"), 2, True),
        ("a", 2, "Name", None, at("2025-01-02"), at("2025-01-03"), 1, False),
        ("a", 3, "Name", "pop", at("2025-01-03"), None, 1, True),
        ("z", 1, "Name", "pop", at("2025-01-04"), None, 1, None),
    ],
    artist_responses=[
        *[artist_response(f"2025-01-0{date}", "a", "pop") for date in (1, 1, 2, 3)],
        artist_response("2025-01-02", "a", listener=2),
        artist_response("2025-01-04", "z", "pop"),
    ],
    genres=GENRES,
)
register_example(
    ingest.artists_to_enrich,
    [("e", 2, at("2025-01-02"), True), ("z", 1, at("2025-01-03"), False)],
    play_responses=[
        poll_response("2025-01-01", item(None, artists="z"), http_status=500),
        poll_response(
            "2025-01-02", item("soon", artists="ea"), item(None, artists="e")
        ),
        poll_response(
            "2025-01-03",
            *[item(None, artists=ids) for ids in ("e", "z", "")],
            listener=2,
        ),
    ],
    genres=GENRES,
)
register_example(
    upkeep.cross_source_duplicates,
    [
        (at("2024-01-01 00:00:30"), at("2024-01-01"), 30),
        (at("2024-01-01 00:00:59.5"), at("2024-01-01 00:01"), -0.5),
    ],
    "played_at_utc native_played_at_utc offset_seconds",
    plays=[
        *make_artist_plays("aa", "2024-01-01"),
        *[
            imported_play(f"2024-01-01 00:{t}", " SONG  a")
            for t in ("00:30", "00:59.5", "01:30.1")
        ],
        imported_play("2024-01-01 00:00:01", "Sóng a"),
        imported_play("2024-01-01", "Song a", listener=2),
    ],
)
TITLES = ["  BLUE  moon", "Blue Mood", "Blue Moo", "Blu Mon", "Bl Mon", "", None]
register_example(
    upkeep.match_imported_plays,
    [
        (0, "t1", 0),
        (1, "t2", 0),
        (2, "t2", 1),
        (3, "t1", 2),
        *[(n, None, None) for n in (4, 5, 6)],
    ],
    "listener_id matched_track_id edits",
    plays=[
        play("2024-01-01", song_name="Blue Moon"),
        *[
            play(f"2024-01-0{date}", track="t2", song_name="Blue Mood")
            for date in (2, 3)
        ],
        play("2024-01-04", track="t3", artist="other", song_name="Bl Mon"),
        *[
            imported_play("2010-01-01", title, listener)
            for listener, title in enumerate(TITLES)
        ],
    ],
)
register_example(
    upkeep.consolidate_imports,
    [
        *[(1, "Song t1", "t1", ms, "Album", False, False) for ms in (0, 0, 900, 1000)],
        (1, "Sung t1", "t1", 900, "Album", True, True),
        (2, "Other", None, None, None, False, True),
        (2, "song t", "t1", 900, "Own", True, False),
    ],
    "listener_id song_name track_id song_duration_ms album_name was_matched is_excluded",
    plays=[
        *[
            play(f"2024-01-0{n}", song_duration_ms=ms)
            for n, ms in enumerate((0, 0, 1000, 900), 1)
        ],
        imported_play("2024-01-01 00:00:30", "Sung t1"),
        imported_play("2024-01-01", "song t", listener=2, album_name="Own"),
        imported_play("2024-01-02", "Other", listener=2),
    ],
    excluded_plays=[play("2024-01-02", listener=2)] * 2,
)
register_example(
    upkeep.quarantine_report,
    [
        ("archive_files", "file", "null_key", 1, 1),
        ("artist_responses", "response", "no_id", 1, 1),
        ("batch_files", "file", "malformed", 1, 1),
        ("library_responses", "item", "no_id", 2, 1),
        ("library_responses", "response", "http_error", 1, 1),
        ("library_responses", "sync", "denied", 1, 1),
        ("library_responses", "sync", "incomplete", 1, 1),
        ("play_responses", "item", "bad_time", 2, 1),
        ("play_responses", "response", "http_error", 2, 2),
        ("play_responses", "response", "malformed", 1, 1),
    ],
    play_responses=[
        *[
            poll_response(
                "2025-01-01", item("soon"), item("soon"), *make_items_at_minutes(1)
            )
        ]
        * 2,
        poll_response("2025-01-02", http_status=401),
        poll_response("2025-01-02", http_status=500, listener=2),
        poll_response("2025-01-03", payload=None),
    ],
    artist_responses=[
        artist_response("2025-01-01", None),
        artist_response("2025-01-02", "a"),
    ],
    library_responses=[
        page("2025-01-01", 1, None, None, last=False),
        page("2025-01-01", 2, http_status=403),
        page("2025-01-02", 2, "t1"),
    ],
    batch_files=[
        {"listener_id": 1, "written_at": at("2025-01-01"), "content": "header\n1,2"}
    ],
    archive_files=[archive_file(name, csv_record("")) for name in ("a.csv", "a.bak")],
)
register_example(
    upkeep.feed_outages,
    [
        (1, "library_responses", 1, at("2025-01-01"), 1, 403, None, None, True),
        (
            1,
            "play_responses",
            1,
            at("2025-01-02"),
            2,
            401,
            "x" * 200,
            at("2025-01-05"),
            False,
        ),
        (1, "play_responses", 2, at("2025-01-07"), 1, 200, "[]", None, False),
    ],
    play_responses=[
        *[poll_response(f"2025-01-0{date}") for date in (1, 5, 6)],
        *[poll_response("2025-01-02", http_status=500)] * 2,
        poll_response("2025-01-04", http_status=401, payload="x" * 300),
        poll_response("2025-01-07", payload="[]"),
    ],
    library_responses=[
        page("2025-01-01", 2, http_status=403, payload=None),
        page("2025-01-01", 1),
    ],
)
FACT_TABLE = "fct_listening_activity"
register_example(
    lambda spark, folder: modelling.quality_report(spark, folder).filter("NOT passed"),
    [
        ("dim_songs", "artist_name_not_null", 2),
        ("dim_songs", "key_unique", 1),
        ("dim_songs", "song_name_not_null", 1),
        (FACT_TABLE, "artist_name_not_null", 2),
        (FACT_TABLE, "duration_not_null", 1),
        (FACT_TABLE, "duration_positive", 1),
        (FACT_TABLE, "key_unique", 1),
        (FACT_TABLE, "not_future", 1),
        (FACT_TABLE, "song_name_not_null", 1),
        ("rpt_most_listened", "key_not_null", 2),
        ("rpt_new_discovers", "key_not_null", 1),
        ("rpt_recently_listened", "key_unique", 1),
    ],
    "model check_name failures",
    "quality_report",
    plays=[
        *[play(f"2024-11-03 0{hour}:30") for hour in (6, 7)],
        *[play(f"2024-01-0{date}", song_name=None) for date in (1, 2)],
        *[play(f"2024-02-0{date}", artist_name=None) for date in (1, 2)],
        play("2024-03-01", song_duration_ms=None),
        play("2024-03-02", song_duration_ms=None, source="import", song_name=""),
        play("2024-03-03", song_duration_ms=0),
        play("2025-04-30 17:00", artist_id=None),
        play("2025-04-30 17:00:01"),
    ],
    excluded_plays=[play("2024-01-02")],
)

# Behaviour

register_example(
    behaviour.track_skip_rates,
    [("t1", 4, 1, 0.25, 0.5), ("t2", 1, 0, 0, 1)],
    plays=[
        play(
            at("2024-01-01") + timedelta(seconds=second),
            track=track,
            song_duration_ms=ms,
        )
        for second, track, ms in [
            (0, "t1", 120_000),
            (15, "t1", 80_000),
            (45, "t1", 120_000),
            (105, "t2", 10_000),
            (115, "t1", 120_000),
            (1915, "t1", 120_000),
            (3716, "t3", 0),
            (3717, "t3", 120_000),
        ]
    ],
)
register_example(
    behaviour.track_transitions,
    [
        ("a", 1, "g", 3, 0.375),
        *[("a", n, track, 1, 0.125) for n, track in enumerate("bcde", 2)],
    ],
    plays=[
        *[
            row
            for n, next_track in enumerate("gggfedcb")
            for row in make_artist_plays(f"aa{next_track}", "2024-01-01", n)
        ],
        *make_artist_plays(["a", None, "b"], "2024-01-02"),
        *make_artist_plays("c", "2024-01-02 00:32:01"),
    ],
)
register_example(
    behaviour.saved_track_engagement,
    [
        (1, "a", 2, 1, 1, at("2025-01-01"), "dormant"),
        (1, "b", 1, None, None, at("2025-01-30 17:00"), "active"),
        (1, "c", 0, 0, 0, None, "never_played"),
    ],
    saved_tracks=[liked("a"), liked("b", added_at_utc=None), liked("c")],
    plays=make_artist_plays("aa", "2024-12-31 23:59")
    + make_artist_plays("bc", "2025-01-30 17:00"),
    excluded_plays=[play("2025-01-30 17:01")],
)
register_example(
    behaviour.unsaved_favourites,
    [(1, "b", "Song b", 3), (2, "d", None, 2), (3, "c", "Song c", 2)],
    "rank track_id song_name play_count",
    saved_tracks=[liked("a"), liked("b", listener=2)],
    plays=make_artist_plays("aabbbdcce", "2024-01-01")
    + make_artist_plays("d", "2024-01-02", song_name=None),
)
register_example(
    behaviour.similar_artists,
    [
        ("a", 1, "b", 3, 0.75),
        ("a", 2, "c", 3, 0.75),
        ("b", 1, "c", 3, 1),
        ("b", 2, "a", 3, 0.75),
        ("c", 1, "b", 3, 1),
        ("c", 2, "a", 3, 0.75),
    ],
    plays=[
        row
        for listener, artists in enumerate(["abcd", "abcd", "aabbc", "a"])
        for row in make_artist_plays(artists, "2024-01-01", listener)
    ],
)
register_example(
    behaviour.propagate_genres,
    [
        ("a", "pop", 0),
        ("b", "Pop", 0),
        ("c", "Pop", 1),
        ("e", "Pop", 2),
        ("z", None, None),
    ],
    play_responses=[
        poll_response(
            "2025-01-01",
            *[item(None, artists=ids) for ids in ("ac", "ac", "bc", "ce", "z")],
        )
    ],
    genres=GENRES,
)

# Streams

register_example(
    streams.ingest_stream,
    [(day("2025-01-01"), "t1", "native"), (None, "newest", "import")],
    "played_date_utc track_id source",
    plays=[play("2025-01-01", source="import", played_date_utc=None)],
    play_responses=[
        poll_response(
            "2025-01-03",
            *[item("2025-01-01 00:00:00", track) for track in ("newest", "second")],
        ),
        poll_response("2025-01-02", *make_items_at_minutes(0, 1)),
    ],
)
register_example(
    streams.stream_genres,
    [("e", None, None), ("z", "folk", at("2025-01-01"))],
    "artist_id artist_genre first_fetched_at",
    genres=[genre("e", None)],
    artist_responses=[
        artist_response("2025-01-02", "z", "pop"),
        artist_response("2025-01-01", "z", "rock", listener=3),
        artist_response("2025-01-01", "z", "folk", "jazz", listener=2),
        artist_response("2025-01-03", "e", "pop"),
    ],
)
register_example(
    streams.stream_daily_minutes,
    [(1, day("2023-12-31"), 2, 6), (1, day("2024-01-01"), 1, None)],
    plays=[
        *make_artist_plays("abc", "2024-01-01 05:58"),
        play("2024-01-02", song_duration_ms=None),
    ],
    excluded_plays=[play("2024-01-01 06:00")],
)
register_example(
    streams.stream_streaks,
    [(1, day("2024-01-05"), day("2024-01-06"), 2, 3, 2)],
    plays=[play(f"2024-01-0{date} 12:00") for date in range(1, 7)],
    excluded_plays=[play("2024-01-04 12:00")],
)
register_example(
    streams.stream_first_listens,
    [(1, "a1", at("2025-01-01 00:01"), at("2025-01-01 00:02"), 2)],
    plays=[play("2020-01-01"), play("2030-01-01", artist="b")],
    excluded_plays=[play("2020-01-01")],
    play_responses=[
        poll_response(
            "2025-01-02",
            *make_items_at_minutes(1, 2),
            item("2025-01-01 00:03:00", artists="b"),
        ),
        poll_response("2025-01-03", *make_items_at_minutes(2)),
    ],
)
register_example(
    streams.stream_trending_artists,
    [(at("2024-12-31 06:00"), 1, "a1", 1)]
    + [
        (at("2024-12-31") + timedelta(hours=hours), rank, artist, 1)
        for hours in (12, 18, 24)
        for rank, artist in [(1, "A"), (2, "a1")]
    ]
    + [(at("2025-01-01 06:00"), 1, "A", 1)],
    play_responses=[
        poll_response(
            "2025-01-02",
            *make_items_at_minutes(0, 0),
            item("2025-01-01 06:00:00", artists="A"),
        )
    ],
)
register_example(
    streams.stream_lookup_match,
    [
        ("a", at("2025-01-01 12:00"), "pop"),
        ("b", at("2025-01-01 12:10"), None),
        ("c", None, None),
    ],
    "artist_id looked_up_at artist_genre",
    play_responses=[
        poll_response("2025-01-01 12:00", *[item(None, artists=ids) for ids in "abcc"])
    ],
    artist_responses=[
        artist_response("2025-01-01 12:01", "a", "rock"),
        artist_response("2025-01-01 12:00", "a", "pop"),
        artist_response("2025-01-01 12:10", "b"),
        *[
            artist_response(f"2025-01-01 {time}", "c", "pop")
            for time in ("11:59:59", "12:10:01")
        ],
        artist_response("2025-01-01 12:05", "c", "pop", listener=2),
    ],
)
register_example(
    streams.stream_feed_health,
    [
        (at("2025-01-01 12:00"), 3, 1, 1, 1, 0, 0),
        (at("2025-01-01 13:00"), 1, 0, 0, 0, 3, 2),
    ],
    play_responses=[
        *[poll_response("2025-01-01 12:00", http_status=500)] * 2,
        poll_response("2025-01-01 12:30", payload=None),
        poll_response("2025-01-01 12:59:59"),
        poll_response(
            "2025-01-01 13:00",
            item("soon"),
            *[item(SAME, name=name) for name in ("", None)],
        ),
    ],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since a single example leaves most cores idle."""
    root = tmp_path_factory.mktemp("examples")

    def run_example(name):
        query, tables, columns, _ = EXAMPLES[name]
        return collect_sorted_rows(
            query(spark, write_inputs(root / name, **tables)), *columns
        )

    tests = [test for test in request.session.items if test.module is request.module]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(run_example, name)
            for name in [test.callspec.params["name"] for test in tests]
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == EXAMPLES[name][-1]

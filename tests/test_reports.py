"""Test reports on small datasets with hand-calculated expected results."""

import json
from datetime import date, timedelta

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_schema
from playlog.operators import (
    digest,
    models,
    named_queries,
    playlists,
    quality,
    reports,
    trends,
)
from playlog.operators.sessions import listening_sessions
from playlog.operators.streaks import latest_streak, listening_streaks
from tests.support import at, genre, play, collect_sorted_rows

YEAR = date(2024, 1, 1), date(2024, 12, 31)


@pytest.fixture
def activity(frame):
    def make_activity(*plays, excluded=()):
        return models.build_activity(
            frame("plays", *plays), frame("excluded_plays", *excluded)
        )

    return make_activity


def make_daily_plays(minutes_by_day):
    return [
        play(f"2024-01-{day:02} 18:00", song_duration_ms=int(minutes * 60_000))
        for day, minutes in minutes_by_day.items()
    ]


def test_day_boundary_is_local_midnight(activity):
    activity_df = activity(play("2024-01-07 05:59"), play("2024-01-07 06:01"))
    assert collect_sorted_rows(reports.hour_of_week(activity_df)) == [
        (1, "Saturday ", "6_Sat", 23, 3.0),
        (1, "Sunday   ", "0_Sun", 0, 3.0),
    ]


def test_plays_with_duplicate_local_timestamps_are_retained_and_reported(activity):
    activity_df = activity(play("2024-11-03 06:30"), play("2024-11-03 07:30"))
    assert collect_sorted_rows(quality.check_unique(activity_df, ["played_at"])) == [
        (at("2024-11-03 01:30"), 2)
    ]
    violations_df = quality.quality_violations(
        activity_df, as_of=at("2024-11-03 06:30")
    )
    assert collect_sorted_rows(violations_df, "check_name") == [
        ("key_unique",),
        ("key_unique",),
        ("not_future",),
    ]


def test_trends_skip_inactive_days_and_percent_change_from_zero_is_null(activity):
    trends_df = trends.listening_trends(
        activity(*make_daily_plays({1: 10, 2: 20, 5: 0, 6: 5}))
    )
    assert [row[3:] for row in collect_sorted_rows(trends_df)] == [
        *[(10, None, None), (20, 10, 100), (0, -20, -100), (5, 5, None)],
        *[(10, None, None), (15, 5, 50), (10, -5, -33.33), (8.75, -1.25, -12.5)],
    ]


def test_rolling_average_spans_seven_active_days_and_rounds_half_up(activity):
    plays = make_daily_plays({n * 3: n for n in range(2, 9)})
    daily_df = trends.daily_minutes(
        activity(play("2024-01-02", song_duration_ms=60_300), *plays)
    )
    averages = collect_sorted_rows(trends.rolling_average(daily_df), "rolling_minutes")
    assert (averages[0], averages[-1]) == ((1.01,), (5.0,))


def test_latest_streak_returns_most_recent_not_longest(activity):
    streaks_df = listening_streaks(
        activity(*make_daily_plays(dict.fromkeys([1, 2, 3, 5, 6], 1)))
    )
    assert collect_sorted_rows(streaks_df, "streak_group", "streak_length") == [
        (1, 3),
        (2, 2),
    ]
    assert collect_sorted_rows(latest_streak(streaks_df)) == [
        (1, 2, date(2024, 1, 5), date(2024, 1, 6), 2)
    ]


def test_discoveries_exclude_known_artists_but_keep_null_artist_ids(activity):
    days_by_artist = {
        "A": ["01-05", "03-06"],
        "B": ["03-05"],
        "C": ["03-19"],
        None: ["01-06", "03-07"],
    }
    plays = [
        play(f"2024-{day} 13:00", artist=artist_id)
        for artist_id, days in days_by_artist.items()
        for day in days
    ]
    discoveries_df = reports.new_discoveries(
        activity(*plays), as_of=at("2024-03-20 12:00")
    )
    assert collect_sorted_rows(
        discoveries_df, "artist_id", "times_listened", "current_week"
    ) == [
        ("B", 1, at("2024-03-10 00:00")),
        ("C", 1, at("2024-03-19 08:00")),
        (None, 0, at("2024-03-10 00:00")),
    ]


def test_most_listened_excludes_songs_with_null_artist_id(activity, frame):
    plays = [
        play("2024-01-01"),
        play("2024-01-02", track="t2"),
        play("2024-01-03", 1, "t3", None),
    ]
    fact_df = models.with_genre(activity(*plays), frame("genres", genre("a1", "pop")))
    most_listened_df = reports.most_listened(
        reports.song_stats(fact_df), reports.artist_stats(fact_df)
    )
    columns = (
        "song_name",
        "artist_genre",
        "times_song_listened",
        "times_artist_listened",
    )
    assert collect_sorted_rows(most_listened_df, *columns) == [
        ("Song t1", "pop", 1, 2),
        ("Song t2", "pop", 1, 2),
    ]


def test_exclusions_apply_to_models_but_not_to_named_queries(activity, frame):
    plays = make_daily_plays({1: 1, 2: 1, 3: 1})
    assert activity(*plays, excluded=[plays[2], plays[2]]).count() == 2
    assert collect_sorted_rows(
        named_queries.total_listens(frame("plays", *plays), *YEAR)
    ) == [(1, 3, 3)]


def test_sessions_and_track_repeats_can_span_multiple_days(activity):
    start = at("2024-01-01")
    step = timedelta(minutes=30)
    plays = [
        play(start + n * step, 1, "t1" if n else "t0", f"a{n // 90}")
        for n in range(200)
    ]
    next_session_play = play(start + 200 * step + timedelta(microseconds=1))
    columns = (
        "session_no",
        "play_count",
        "artist_count",
        "first_track_id",
        "longest_repeat",
    )
    sessions_df = listening_sessions(activity(*plays, next_session_play))
    assert collect_sorted_rows(sessions_df, *columns) == [
        (1, 200, 3, "t0", 199),
        (2, 1, 1, "t1", 1),
    ]


def test_playlists_are_split_into_batches_of_100_in_first_play_order(activity):
    tracks = [f"t{(n * 37) % 205}" for n in range(300)]
    plays = [
        play(at("2022-02-01") + timedelta(hours=n), track=t)
        for n, t in enumerate(tracks)
    ]
    year_tracks_df = playlists.year_tracks(
        activity(*plays, play("2023-02-01")), years=[2021, 2022]
    )
    batches = collect_sorted_rows(
        playlists.batch_playlist_tracks(year_tracks_df),
        "batch_no",
        "track_count",
        "uris",
    )
    assert [batch[:2] for batch in batches] == [(1, 100), (2, 100), (3, 5)]
    batched_uris = [uri for *_, uris in batches for uri in uris]
    assert batched_uris == [f"music:track:{track}" for track in tracks[:205]]


@pytest.mark.parametrize(
    ("name", "parameters", "complaint"),
    [
        ("top_podcasts", {}, "unknown query"),
        ("top_songs", {"start_date": YEAR[0], "end_date": None}, "needs end_date"),
        (
            "top_songs",
            {"start_date": YEAR[0], "end_date": YEAR[1], "limit": -1},
            "negative",
        ),
    ],
)
def test_named_query_rejects_invalid_arguments(frame, name, parameters, complaint):
    with pytest.raises(ValueError, match=complaint):
        named_queries.named_query(frame("plays"), frame("genres"), name, **parameters)


@pytest.mark.parametrize(
    "second",
    [play("2024-01-01"), play("2024-01-02", None), play("2024-01-02", source=None)],
)
def test_enforce_key_rejects_duplicate_keys_and_nulls(frame, second):
    plays_df = frame("plays", play("2024-01-01"), second)
    with pytest.raises(quality.KeyViolation):
        quality.enforce_key(
            plays_df, ["listener_id", "played_at_utc"], required=["source"]
        )


WEEKLY_MESSAGE = """\
*Your week in music: 2025-04-21 to 2025-04-27*
You logged 3 plays on 2 days.

*Plays per day*
```
Day        Date        Plays
Monday     2025-04-21      1
Wednesday  2025-04-23      2
```

*Top artists*
```
  #  Plays  Artist
  1      2  Artist a1
  2      1  Two '''lines
```

*Top songs*
```
  #  Plays  Song
  1      2  Song t1
  2      1  (unknown)
```

*Notable trends*
- Plays were up 50% on the week before (2 to 3).
- Wednesday was your busiest day, with 2 plays.
- Your top artist, Artist a1, made up 67% of your plays.
- Your top song, Song t1, made up 67% of your plays."""


def test_weekly_message_has_aligned_tables_and_trends(frame):
    plays_df = frame(
        "plays",
        *[
            play(f"2025-04-{time}")
            for time in ("13", "14", "20", "23 01:00", "23 02:00")
        ],
        play("2025-04-21", artist="a2", artist_name="Two\r\n```lines", song_name=None),
        play("2025-04-28", listener=2),
    )
    digest_df = digest.weekly_digest(
        plays_df, frame("genres"), as_of=at("2025-04-28 14:00")
    )
    messages_df = digest.build_digest_messages(digest_df, plays_df, date(2025, 4, 21))
    assert collect_sorted_rows(messages_df, "listener_id", "message") == [
        (1, WEEKLY_MESSAGE)
    ]


def test_each_quality_check_counts_its_injected_violation(spark):
    now = at("2025-04-30 17:00")
    valid_values = {
        "song_name": "Song",
        "artist_name": "Artist",
        "song_duration_ms": 1,
        "source": "native",
        "played_at_utc": now,
    }
    invalid_values_by_check = {
        "song_name_not_null": {"song_name": None},
        "artist_name_not_null": {"artist_name": None},
        "duration_not_null": {"song_duration_ms": None},
        "duration_positive": {"song_duration_ms": 0},
        "not_future": {"played_at_utc": now + timedelta(microseconds=1)},
    }

    def make_invalid_df(checks):
        overrides = (
            [{}, {"listener_id": 0}] if "listener_id" in checks.key else [{}, {}]
        )
        overrides += [
            {checks.key[-1]: None},
            *[invalid_values_by_check[name] for name in checks.failing_rows],
        ]
        base_row = dict.fromkeys(checks.key, "same") | valid_values
        rows = [
            base_row | {"listener_id": n} | override
            for n, override in enumerate(overrides)
        ]
        table = pa.Table.from_pylist(rows)
        return spark.createDataFrame(table, from_arrow_schema(table.schema, True))

    invalid_models = {
        name: make_invalid_df(checks)
        for name, checks in quality.build_model_checks(now).items()
    }
    report_df = quality.quality_report(invalid_models, now)
    assert collect_sorted_rows(report_df, "failures", "passed") == [(1, False)] * 24

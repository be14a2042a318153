"""Test estimates against exact counts, using enough synthetic plays to saturate the sketches."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from playlog.operators import sketches
from tests.support import collect_sorted_rows

NUM_PLAYS = 200_000


@pytest.fixture(scope="module")
def exact():
    rng = np.random.default_rng(0)
    days = [date(2024, 12, 1) + timedelta(days=int(n)) for n in rng.choice(90, 50)]
    plays_pdf = pd.DataFrame(
        {
            "listener_id": rng.integers(60_000, size=NUM_PLAYS),
            "played_date": rng.choice(days, NUM_PLAYS),
            "artist_id": [
                f"a{n}" if n < 60 else None for n in rng.zipf(1.7, NUM_PLAYS)
            ],
            "track_id": [f"t{n}" if n != 3 else None for n in rng.zipf(1.1, NUM_PLAYS)],
            "song_duration_ms": pd.array(rng.integers(-9, 400_000, NUM_PLAYS), "Int32"),
        }
    )
    plays_pdf.loc[::11, "song_duration_ms"] = None
    return plays_pdf.assign(played_at_year=[day.year for day in plays_pdf.played_date])


@pytest.fixture(scope="module")
def activity(spark, exact, tmp_path_factory):
    path = tmp_path_factory.mktemp("sketches") / "activity.parquet"
    exact.to_parquet(path)
    return spark.read.parquet(str(path)).repartition(3)


def assert_close(estimates, counts):
    assert len(estimates) == len(counts)
    for estimate, count in zip(estimates, counts):
        assert abs(estimate - count) <= max(1, 0.05 * count)


def test_artist_audiences_are_within_tolerance_and_play_counts_are_exact(
    activity, exact
):
    groups = {
        **dict(iter(exact.groupby(["artist_id", "played_at_year"]))),
        **{(artist, None): plays for artist, plays in exact.groupby("artist_id")},
    }
    rows = collect_sorted_rows(sketches.approx_artist_audience(activity))
    assert {row[:2]: row[2] for row in rows} == {
        key: len(plays) for key, plays in groups.items()
    }
    exact_audiences = [groups[row[:2]].listener_id.nunique() for row in rows]
    assert_close([row[3] for row in rows], exact_audiences)


def test_active_listeners_are_counted_once_per_window(activity, exact):
    rows = collect_sorted_rows(
        sketches.active_listeners(sketches.daily_listener_sketches(activity))
    )
    listeners_by_day = exact.groupby("played_date").listener_id.agg(set)
    assert [row[:2] for row in rows] == list(
        exact.groupby("played_date").size().items()
    )
    for day, _, *estimates in rows:
        windows = [
            listeners_by_day[day - timedelta(days=days - 1) : day]
            for days in (1, 7, 28)
        ]
        assert_close(
            estimates, [len(set().union(*listener_sets)) for listener_sets in windows]
        )


def test_quantile_rank_error_is_within_half_a_percent(activity, exact):
    daily_durations = (
        exact.groupby(["played_date", "listener_id"])
        .song_duration_ms.sum(min_count=1)
        .dropna()
    )
    durations_by_month = daily_durations.groupby(lambda key: key[0].replace(day=1)).agg(
        sorted
    )
    rows = collect_sorted_rows(sketches.approx_minutes_quantiles(activity))
    assert [row[:2] for row in rows] == list(durations_by_month.map(len).items())
    for month, size, *estimates in rows:
        for quantile, estimate in zip(sketches.QUANTILES.values(), estimates):
            min_rank = math.floor((quantile - 0.005) * size)
            max_rank = math.ceil((quantile + 0.005) * size)
            assert (
                durations_by_month[month][min_rank - 1] / 60_000
                <= estimate
                <= durations_by_month[month][max_rank - 1] / 60_000
            )


@pytest.mark.parametrize("in_track_order", [False, True])
def test_all_heavy_hitters_are_found_regardless_of_input_order(
    activity, exact, in_track_order
):
    counts = exact.track_id.value_counts()
    total = counts.sum()
    plays_df = activity.orderBy("track_id").coalesce(1) if in_track_order else activity
    rows = collect_sorted_rows(sketches.approx_heavy_tracks(plays_df))
    reported_tracks = {track for track, _, _ in rows}
    assert set(counts.index[counts >= total / 1000]) <= reported_tracks
    assert reported_tracks <= set(counts.index[counts >= total / 2000])
    for track, estimate, total_plays in rows:
        assert total_plays == total and abs(estimate - counts[track]) <= total / 2000

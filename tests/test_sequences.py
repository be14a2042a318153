"""Test block-partitioned windows against sequential Python computations over each full group."""

import random
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, to_date, when

from playlog.operators.joins import join_skewed
from playlog.operators.ranking import add_row_numbers_by_block, top_n_with_group_limits
from playlog.operators.sequences import (
    assign_run_numbers,
    with_preceding_max,
    with_nearest_events,
    with_next_row,
)
from tests.support import at, collect_sorted_rows

TIME_WINDOW = timedelta(minutes=30)


def generate_timeline(seed):
    rng = random.Random(seed)
    intervals = [
        timedelta(minutes=m)
        for m in rng.choices([15, 30, 45, 2010], [9, 9, 3, 1], k=300)
    ]
    times = accumulate(intervals, initial=at("2024-01-01"))
    return [(time, rng.choices([1, 2, None], [8, 1, 1])[0]) for time in times]


TIMELINES = {owner: generate_timeline(owner) for owner in (1, 2)}


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        (owner, *event) for owner, timeline in TIMELINES.items() for event in timeline
    ]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, "owner int, time timestamp_ntz, value int")


def test_next_row_is_found_across_block_boundaries(events):
    expected = [
        (
            owner,
            time,
            next_time if next_time and next_time - time <= TIME_WINDOW else None,
        )
        for owner, timeline in TIMELINES.items()
        for (time, _), (next_time, _) in zip(timeline, [*timeline[1:], (None, None)])
    ]
    result_df = with_next_row(events, ["owner"], "time", TIME_WINDOW).withColumn(
        "next", col("next.time")
    )
    assert collect_sorted_rows(result_df, "owner", "time", "next") == expected


def test_nearest_preceding_and_following_events_are_found(events):
    def select_owner_events(owner):
        return events.filter(col("owner") == owner).select(
            lit("all").alias("group"), "time"
        )

    candidate_times = [time for time, _ in TIMELINES[2]]
    expected = [
        (
            time,
            max(
                (t for t in candidate_times if time - TIME_WINDOW <= t <= time),
                default=None,
            ),
            min(
                (t for t in candidate_times if time <= t <= time + TIME_WINDOW),
                default=None,
            ),
        )
        for time, _ in TIMELINES[1]
    ]
    nearest_df = with_nearest_events(
        select_owner_events(1), select_owner_events(2), ["group"], "time", TIME_WINDOW
    )
    assert (
        collect_sorted_rows(
            nearest_df.select("time", "before.time", "after.time").toDF(*"abc")
        )
        == expected
    )


def test_preceding_max_propagates_across_blocks(events):
    expected = [
        (
            owner,
            time,
            max((t for t, value in timeline[:index] if value == 2), default=None),
        )
        for owner, timeline in TIMELINES.items()
        for index, (time, _) in enumerate(timeline)
    ]
    marked_df = events.withColumn("mark", when(col("value") == 2, col("time")))
    result_df = with_preceding_max(marked_df, "latest", ["owner"], "time", "mark")
    assert collect_sorted_rows(result_df, "owner", "time", "latest") == expected


def test_run_numbering_continues_across_multiple_blocks(events):
    expected = []
    for owner, timeline in TIMELINES.items():
        run_number, previous = 0, None
        for time, value in timeline:
            run_number += value is None or value != previous
            previous = value
            expected.append((owner, time, run_number, 1))
    run_predicates = {
        "run": lambda a, b: a["value"] == b["value"],
        "endless": lambda a, b: lit(True),
    }
    numbered_df = assign_run_numbers(events, ["owner"], ["time"], run_predicates)
    assert (
        collect_sorted_rows(numbered_df, "owner", "time", *run_predicates) == expected
    )


def test_rows_are_numbered_without_gaps(events):
    numbered_df = add_row_numbers_by_block(
        events, "n", ["owner"], to_date("time"), ["time"]
    )
    assert collect_sorted_rows(numbered_df, "owner", "time", "n") == [
        (owner, time, n)
        for owner, timeline in TIMELINES.items()
        for n, (time, _) in enumerate(timeline, 1)
    ]


@pytest.mark.parametrize("largest_limit", [6, 10**6])
def test_top_n_applies_per_group_limits(events, largest_limit):
    top_df = top_n_with_group_limits(
        events, ["owner"], ["time"], col("owner") * 3, largest_limit
    )
    assert collect_sorted_rows(top_df, "owner", "time", "rank") == [
        (owner, time, rank)
        for owner, timeline in TIMELINES.items()
        for rank, (time, _) in enumerate(timeline[: owner * 3], 1)
    ]


def test_skew_join_is_null_safe(events):
    counts_df = events.groupBy("value").count()
    joined_df = join_skewed(events, counts_df, ["value"])
    assert collect_sorted_rows(
        joined_df.select(*counts_df.columns).distinct()
    ) == collect_sorted_rows(counts_df)

"""Test the physical plan properties that jobs rely on for large or skewed data."""

import re

import pytest
from pyspark.sql.functions import col, when, xxhash64

from playlog.operators.joins import join_skewed
from playlog.operators.playlists import order_playlist_tracks
from playlog.plans import behaviour, dashboards, ingest, modelling, questions, upkeep
from playlog.plans.common import read_activity
from tests.support import NO_BROADCAST, data_folder, settings

BOTTLENECK_PATTERN = "SinglePartition|Broadcast|Cartesian|Python|Pandas"


@pytest.fixture
def final_plan(spark, capsys):
    """Provide a function that runs a query without auto-broadcast and returns its final plan."""

    def get_final_plan(query):
        with settings(
            spark, NO_BROADCAST | {"spark.sql.maxMetadataStringLength": "1000"}
        ):
            result_df = query(spark, data_folder("sf0.001"))
            result_df.collect()
            result_df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def test_top_n_pushes_down_filter_and_limits_before_shuffle(final_plan):
    plan = final_plan(questions.top_artists)
    assert "GreaterThanOrEqual(played_date_utc,2024-01-01)" in plan
    assert "song_name" not in plan
    assert "row_number(), 20, Partial" in plan


def test_playlist_year_filters_are_pushed_down(final_plan):
    plan = final_plan(
        lambda *args: order_playlist_tracks(read_activity(*args), [2010, 2011, 2022])
    )
    (pushed_filters,) = re.findall(
        r"/plays\.parquet.*PushedFilters: (.*)ReadSchema", plan
    )
    date_bounds = re.findall(r"played_at_utc,([\d-]+)", pushed_filters)
    assert date_bounds == ["2009-12-31", "2012-01-01", "2021-12-31", "2023-01-01"]


@pytest.mark.parametrize(
    "query",
    [
        dashboards.listening_trends,
        dashboards.latest_streak,
        dashboards.month_artists,
        dashboards.year_in_review,
        dashboards.headline_metrics,
        dashboards.listening_rollup,
        dashboards.monthly_genre_share,
        behaviour.listening_sessions,
        behaviour.track_transitions,
        questions.year_tracks,
        questions.playlist_batches,
        modelling.quality_violations,
        upkeep.reconcile_totals,
        upkeep.reconcile_archive,
    ],
)
def test_query_scans_plays_once_without_bottleneck_operators(final_plan, query):
    plan = final_plan(query)
    assert len(re.findall(r"FileScan.*/plays\.parquet", plan)) == 1
    assert not re.search(BOTTLENECK_PATTERN, plan)


@pytest.mark.parametrize(
    "query", [dashboards.new_discoveries, dashboards.most_listened]
)
def test_reports_joining_two_aggregates_scan_artist_names_once(final_plan, query):
    plan = final_plan(query)
    assert len(re.findall(r"FileScan.*/plays\.parquet", plan)) == 2
    assert len(re.findall(r"FileScan.*artist_name.*/plays\.parquet", plan)) == 1
    assert not re.search(BOTTLENECK_PATTERN, plan)


@pytest.mark.parametrize(
    "query",
    [
        behaviour.track_skip_rates,
        behaviour.listening_sessions,
        upkeep.cross_source_duplicates,
        upkeep.artist_genre_history,
        upkeep.poll_gap_audit,
    ],
)
def test_time_ordered_windows_are_partitioned_by_block(final_plan, query):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", final_plan(query)
    )
    time_ordered_windows = [
        window for window in windows if re.search("played_at_utc|fetched_at", window)
    ]
    assert time_ordered_windows and all(
        "_block" in window for window in time_ordered_windows
    )


@pytest.mark.parametrize(
    ("query", "parse"),
    [(ingest.flatten_plays, "from_json")],
)
def test_documents_are_parsed_outside_filters_and_without_shuffle(
    final_plan, query, parse
):
    plan = final_plan(query)
    assert parse in plan and not re.search(f"Filter .*{parse}|Exchange", plan)


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, final_plan):
    def build_skewed_query(spark, _):
        key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
        skewed_df = spark.range(0, 40_000, 1, 8).withColumns(
            {"key": key, "id": xxhash64("id")}
        )
        return (
            join_skewed(skewed_df, skewed_df.groupBy("key").count(), ["key"])
            .groupBy("key")
            .max()
        )

    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, low_skew_thresholds):
        assert "skew=true" in final_plan(build_skewed_query)

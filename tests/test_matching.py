"""Test matching of imported plays to known tracks using synthetic data."""

import re

import pytest

from playlog.execution import materialize
from playlog.operators import matching
from tests.support import play, collect_sorted_rows


@pytest.fixture
def plays(frame):
    """Return materialized plays so Spark's size statistics show that the input is small."""
    misspelt_play = play(
        "2020-01-01", track=None, song_name="song t1x", source="import"
    )
    return materialize(frame("plays", play("2024-01-01"), misspelt_play))


def signature_joins(plan):
    return set(re.findall(r"(\w+Join) .*signature", plan))


def test_import_enrichment_does_not_broadcast_title_signatures(
    plays, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(matching, "materialize", explain_and_materialize)
    assert collect_sorted_rows(matching.enrich_imported_plays(plays), "track_id") == [
        ("t1",)
    ]
    assert signature_joins(capsys.readouterr().out) == {"SortMergeJoin"}


def test_signature_join_remains_sort_merge_after_adaptive_execution(plays, capsys):
    matches_df = matching.match_imported_plays(plays)
    assert [(row.matched_track_id, row.edits) for row in matches_df.collect()] == [
        ("t1", 1)
    ]
    matches_df.explain()
    assert signature_joins(capsys.readouterr().out) == {"SortMergeJoin"}


@pytest.mark.parametrize("only_matched", [False, True])
def test_matching_does_not_broadcast_plays_or_matches(plays, capsys, only_matched):
    matches_df = matching.match_imported_plays(plays)
    matches_df = matches_df.dropna() if only_matched else matches_df
    assert [(row.matched_track_id, row.edits) for row in matches_df.collect()] == [
        ("t1", 1)
    ]
    matches_df.explain()
    assert "BroadcastExchange" not in capsys.readouterr().out

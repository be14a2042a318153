"""Test track embeddings on a small synthetic listening history."""

import re
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import array, lit, xxhash64

from playlog.learning import embeddings
from tests.support import at, play, collect_sorted_rows


def test_smoothing_matches_numpy_without_shuffling_partial_sums(spark, frame, capsys):
    track_ids, play_order = "abcde", "abcabdab"
    plays = [
        play(at("2024-01-01") + timedelta(minutes=n), track=t)
        for n, t in enumerate(play_order)
    ]
    plays_df = frame("plays", *plays, play("2024-02-01", track="e"))
    result_df = embeddings.track_embeddings(plays_df, dimensions=3, min_plays=1)
    result_df.explain()
    assert not re.search(
        r"Exchange.*\n.*partial_sum\(\(vector", capsys.readouterr().out
    )

    weights = np.zeros((5, 5))
    for source, target in pairwise(map(track_ids.index, play_order)):
        weights[[source, target], [target, source]] += 1
    sqrt_degrees = np.sqrt(np.maximum(weights.sum(axis=1), 1))
    smoothing_matrix = weights / np.outer(sqrt_degrees, sqrt_degrees) + np.eye(5) / 2
    initial_vectors = [
        array(*[xxhash64(lit(t), lit(dim)) for dim in range(3)]) for t in track_ids
    ]
    expected = np.array(spark.range(1).select(*initial_vectors).first()[:], float)
    for step_matrix in [np.eye(5), *[smoothing_matrix] * embeddings.SMOOTHING_STEPS]:
        expected = step_matrix @ expected
        expected /= np.linalg.norm(expected, axis=1, keepdims=True)
    assert np.array(
        [vector for *_, vector in collect_sorted_rows(result_df)]
    ) == pytest.approx(expected)

"""Tests comparing the threshold algorithm and sharded top-k search with brute-force scoring."""

import math

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from playlog.llm import search
from playlog.llm.threshold_algorithm import SortedLists
from tests.llm.samples import MANY_EXAMPLES
from tests.support import collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"
SMALL_INT_VECTORS = st.lists(
    st.tuples(*[st.integers(-3, 3)] * 2), min_size=1, max_size=60
)
INT64_VECTORS = st.lists(
    st.tuples(*[st.integers(-(2**63), 2**63 - 1)] * 2), min_size=1, max_size=9
)


def naive_top_k(query, candidates, k):
    scores = [
        (-sum(a * b for a, b in zip(query, vector)), vec_id)
        for vec_id, vector in candidates
    ]
    return [(vec_id, -score) for score, vec_id in sorted(scores)[:k]]


@MANY_EXAMPLES
@given(
    SMALL_INT_VECTORS | INT64_VECTORS,
    SMALL_INT_VECTORS | INT64_VECTORS,
    st.integers(1, 6),
)
def test_early_termination_returns_exact_top_k_including_ties(vectors, queries, k):
    top_k = SortedLists(np.array(vectors)).top(np.array(queries), k)
    actual = [list(zip(rows, scores)) for rows, scores in zip(top_k.rows, top_k.scores)]
    assert actual == [naive_top_k(query, enumerate(vectors), k) for query in queries]


def test_search_terminates_early_without_full_scan():
    vectors = np.random.default_rng(0).normal(0, 100, (20_000, 3)).astype(np.int64)
    assert SortedLists(vectors).top(vectors[:300], 5).scored.max() < 4_000


def test_returns_global_top_k_across_shards_and_blocks(spark):
    rows = list(enumerate(np.random.default_rng(1).integers(-4, 5, (400, 6)).tolist()))
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    result_df = search.top_k(
        vectors_df.filter("vec_id < 120"), vectors_df, 5, values_per_part=300
    )
    expected = []
    for query_id, query in rows[:120]:
        neighbours = naive_top_k(query, rows[:query_id] + rows[query_id + 1 :], 5)
        expected += [
            (query_id, rank, *neighbour) for rank, neighbour in enumerate(neighbours, 1)
        ]
    assert collect_sorted_rows(result_df) == expected


def test_top_k_handles_edge_case_vectors(spark):
    rows = [
        (0, [2, 2]),
        (1, [1]),
        (1, [5]),
        (2, []),
        (3, None),
        (4, [1, None]),
        (None, [9, 9]),
    ]
    rows += [(5, [2**62, 2**62, 7]), (0, [2, 2])]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA).selectExpr(
        "*", "1 AS score", "2 AS tile"
    )
    result_df = search.top_k(
        vectors_df.filter("vec_id = 0"), vectors_df, 5, skip_own_id=False
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 5, 2**63 - 1),
        (0, 2, 0, 8),
        (0, 3, 1, 2),
        (0, 4, 2, 0),
    ]


def test_quantize_rounds_down_and_keeps_only_finite_vectors(spark):
    rows = [[0.5, -0.001, 1e30], [math.nan], [-math.inf], [None], None, []]
    embeddings_df = spark.createDataFrame(
        enumerate(rows), "vec_id long, embedding array<float>"
    )
    assert collect_sorted_rows(search.quantize(embeddings_df)) == [
        (0, [128, -1, 2**63 - 1]),
        (5, []),
    ]

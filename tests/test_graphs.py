"""Test graph and matching algorithms against brute force on synthetic and realistic plays."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from playlog.graphs.credits import collaboration_distance
from playlog.graphs.flow import artist_flow_rank
from playlog.graphs.identity import connected_components
from playlog.graphs.scenes import artist_scenes
from playlog.graphs.similar_artists import similar_artists
from playlog.graphs.similar_listeners import similar_listeners
from playlog.plans import behaviour, upkeep
from playlog.plans.common import read_activity
from playlog.plans.definitions import load_definition
from tests.support import (
    assert_same_rows,
    at,
    data_folder,
    genre,
    item,
    play,
    poll_response,
    collect_sorted_rows,
    run_sql,
    write_inputs,
)


def make_session_plays(sessions):
    """Build plays one minute apart, assigning one listener to each list of artists."""
    return [
        play(at("2024-01-01") + timedelta(minutes=minute), listener, artist=artist)
        for listener, artists in enumerate(sessions)
        for minute, artist in enumerate(artists)
    ]


def generate_skewed_preferences(seed):
    """Generate artist lists with skewed popularity, plus three listeners who play every artist."""
    rng = random.Random(seed)
    artists = [*(f"a{n}" for n in range(70)), "é", None]
    weights = [1 / (rank + 1) for rank in range(len(artists))]
    sizes = rng.choices([1, 8, 16, 30, 70], k=60)
    return [artists] * 3 + [rng.choices(artists, weights, k=size) for size in sizes]


def modularity(weights, get_community):
    internal_weight = sum(
        w for (a, b), w in weights.items() if get_community(a) == get_community(b)
    )
    community_degrees = Counter(
        get_community(artist) for artist, _ in weights.elements()
    )
    expected_fraction = sum(
        (degree / weights.total()) ** 2 for degree in community_degrees.values()
    )
    return internal_weight / weights.total() - expected_fraction


def test_connected_components_handles_long_chains_and_stars(spark):
    nodes = [f"n{i}" for i in random.Random(0).sample(range(1000), 700)]
    chain = nodes[:500]
    star = nodes[500:698]
    pair = nodes[698:]
    edges = [*pairwise(chain), *[(leaf, star[0]) for leaf in star], pair, pair[::-1]]
    nodes_by_component = defaultdict(set)
    result_df = connected_components(
        spark.createDataFrame(edges, "source string, target string")
    )
    for node, component in collect_sorted_rows(result_df, "node", "component"):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        set(pair),
        set(star),
        set(chain),
    ]


def test_collaboration_distance_traverses_full_credit_chain(frame):
    chain = [f"c{i:02}" for i in range(11)]
    credits = [*pairwise(chain), ("c00", "x", "y", None), ("lone",), ("far", "away")]
    items = [item(None, artists=ids) for ids in credits]
    polls_df = frame("play_responses", poll_response("2025-01-01", *items))
    rows_by_artist = {
        artist: rest
        for artist, *rest in collect_sorted_rows(collaboration_distance(polls_df))
    }
    for distance, (predecessor, artist) in enumerate(pairwise([None, *chain])):
        assert rows_by_artist[artist][1:] == [distance, predecessor]
    assert rows_by_artist["y"] == [2, 1, "c00"]
    assert (rows_by_artist["lone"], rows_by_artist["far"]) == (
        [0, None, None],
        [1, None, None],
    )


def test_flow_rank_matches_exact_pagerank_within_tolerance(frame):
    sessions = [
        *generate_skewed_preferences(0)[3:20],
        ["a0", "end"],
        ["alone"],
        ["a1", "ping", "pong", "ping"],
    ]
    artists = sorted({artist for session in sessions for artist in session if artist})
    transition_counts = np.zeros((len(artists), len(artists)))
    for source, target in (pair for session in sessions for pair in pairwise(session)):
        if source and target and source != target:
            transition_counts[artists.index(source), artists.index(target)] += 1
    transition_probs = np.where(
        transition_counts.any(axis=1, keepdims=True), transition_counts, 1
    )
    transition_probs /= transition_probs.sum(axis=1, keepdims=True)
    teleport_probs = np.full(len(artists), 0.15 / len(artists))
    expected_ranks = np.linalg.solve(
        np.eye(len(artists)) - 0.85 * transition_probs.T, teleport_probs
    )

    rows = collect_sorted_rows(
        artist_flow_rank(frame("plays", *make_session_plays(sessions)))
    )
    assert [row[:3] for row in rows] == list(
        zip(artists, transition_counts.sum(axis=0), transition_counts.sum(axis=1))
    )
    assert [row[3] for row in rows] == pytest.approx(expected_ranks, rel=0.001)
    assert sum(row[3] for row in rows) == pytest.approx(1)


def test_artist_scenes_recovers_planted_communities(frame):
    rng = random.Random(0)
    scenes = [[f"{prefix}{i}" for i in range(6)] for prefix in "abc"]
    sessions = [rng.choices(scene, k=150) for scene in scenes]
    sessions += [["a0", "b0", None, "c0"], ["x", "y"], ["z"]]
    result_df = artist_scenes(
        frame("plays", *make_session_plays(sessions)), frame("genres"), min_gain=1e-9
    )
    assert collect_sorted_rows(result_df, "artist_id", "scene_id", "scene_size") == [
        (artist, scene[0], len(scene))
        for scene in [*scenes, ["x", "y"]]
        for artist in scene
    ]


@pytest.mark.parametrize("shape", ["chain", "ring of cliques"])
def test_small_scenes_merge_to_exceed_genre_modularity(frame, shape):
    artists = [f"a{i:03}" for i in range(400)]
    sessions = [artists]
    if shape == "ring of cliques":
        cliques = (artists[start : start + 4] for start in range(0, 400, 4))
        sessions = [
            artists + artists[:1],
            *[p for c in cliques for p in combinations(c, 2)],
        ]
    transitions = [pair for session in sessions for pair in pairwise(session)]
    weights = Counter(transitions + [pair[::-1] for pair in transitions])
    genres_df = frame("genres", *[genre(artist, artist[:2]) for artist in artists])
    result_df = artist_scenes(frame("plays", *make_session_plays(sessions)), genres_df)
    scene_modularity = modularity(
        weights, dict(collect_sorted_rows(result_df, "artist_id", "scene_id")).get
    )
    assert scene_modularity >= modularity(weights, lambda artist: artist[:2]) + 0.1


def test_scenes_exceed_genre_modularity_on_realistic_data(spark):
    input_dir = data_folder("sf0.01")
    weights = Counter()
    staged_plays = run_sql(input_dir, load_definition("stg_songs"))
    plays = collect_sorted_rows(
        staged_plays, "listener_id", "played_at_utc", "artist_id"
    )
    for (listener, played_at, artist), (
        next_listener,
        next_played_at,
        next_artist,
    ) in pairwise(plays):
        same_session = (
            listener == next_listener
            and next_played_at - played_at <= timedelta(minutes=30)
        )
        if same_session and artist and next_artist and artist != next_artist:
            weights.update([(artist, next_artist), (next_artist, artist)])
    strengths = Counter(artist for artist, _ in weights.elements())

    scenes = behaviour.artist_scenes(spark, input_dir).toArrow()
    genres = dict(
        collect_sorted_rows(
            run_sql(input_dir, "FROM genres"), "artist_id", "artist_genre"
        )
    )
    assert dict(collect_sorted_rows(scenes, "artist_id", "strength")) == strengths
    scene_modularity = modularity(
        weights, dict(collect_sorted_rows(scenes, "artist_id", "scene_id")).get
    )
    assert (
        scene_modularity
        >= modularity(weights, lambda artist: genres.get(artist) or artist) + 0.15
    )


@pytest.mark.parametrize(
    "sizing", [{}, {"terms_per_tile": 500}, {"listeners_per_tile": 20}]
)
def test_similar_artists_matches_sql_regardless_of_tile_size(spark, tmp_path, sizing):
    input_dir = write_inputs(
        tmp_path, plays=make_session_plays(generate_skewed_preferences(1))
    )
    result_df = similar_artists(read_activity(spark, input_dir), **sizing)
    assert_same_rows(result_df, run_sql(input_dir, load_definition("similar_artists")))


@pytest.mark.parametrize(
    ("threshold", "min_artists"), [(Fraction(1, 5), 10), (Fraction(1, 2), 1)]
)
@pytest.mark.parametrize("popular", [0, 1, 2])
def test_similar_listeners_matches_brute_force_jaccard(
    frame, monkeypatch, threshold, min_artists, popular
):
    monkeypatch.setattr("playlog.operators.joins.PAIRS_PER_SLICE", 500)
    monkeypatch.setattr("playlog.graphs.similar_listeners._POPULAR", popular)
    sessions = generate_skewed_preferences(2)
    artist_sets = [(n, set(session) - {None}) for n, session in enumerate(sessions)]
    expected = [
        (listener_a, listener_b, len(a & b), len(a & b) / len(a | b))
        for (listener_a, a), (listener_b, b) in combinations(artist_sets, 2)
        if min(len(a), len(b)) >= min_artists and len(a & b) >= threshold * len(a | b)
    ]
    assert expected
    result_df = similar_listeners(
        frame("plays", *make_session_plays(sessions)), threshold, min_artists
    )
    assert collect_sorted_rows(result_df) == expected


def test_fuzzy_title_match_allows_two_edits_at_any_position(spark, tmp_path):
    rng = random.Random(3)

    def add_typos(title):
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(title))
            inserted = rng.choice(["", "a", "🌙"])
            num_deleted = rng.randint(0, 1)
            title = title[:position] + inserted + title[position + num_deleted :]
        return title

    titles = ["".join(rng.choices("abcé🌙", k=rng.randint(1, 14))) for _ in range(150)]
    title_track_pairs = [
        (title, f"t{i % 120}") for i, title in enumerate(titles + titles[:40])
    ]
    title_track_pairs += [(add_typos(title).upper(), None) for title in titles * 12]
    plays = [
        play(
            at("2024-01-01") + timedelta(minutes=n),
            track=track,
            song_name=title,
            source="import",
        )
        for n, (title, track) in enumerate(title_track_pairs)
    ]
    input_dir = write_inputs(tmp_path, plays=plays)
    expected = run_sql(input_dir, load_definition("match_imported_plays"))
    assert set(expected["edits"].to_pylist()) == {0, 1, 2, None}
    assert_same_rows(upkeep.match_imported_plays(spark, input_dir), expected)

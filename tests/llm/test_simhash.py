"""Tests checking SimHash near-duplicate groups against brute-force pairwise comparison."""

import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from playlog.llm import queries, simhash
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    read_input_rows,
    generate_text,
    write_corpus,
)
from tests.support import NO_BROADCAST, collect_sorted_rows, settings


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hash_counts = Counter(
        xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles
    )
    votes = [
        sum(count for h, count in hash_counts.items() if h >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit, vote in enumerate(votes) if 2 * vote > len(shingles))


def naive_connected_components(fingerprints, radius):
    component_ids = {}
    for start in range(len(fingerprints)):
        stack = [start]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = start
                distances = [
                    (other ^ fingerprints[doc_id]).bit_count() for other in fingerprints
                ]
                stack += [
                    n for n, distance in enumerate(distances) if distance <= radius
                ]
    return [component_ids[doc_id] for doc_id in range(len(fingerprints))]


def signed(value):
    return value - (value >> 63 << 64)


def test_near_duplicate_groups_match_brute_force(spark, tmp_path):
    texts = EDGE_CASE_TEXTS + [
        row["text"] for row in read_input_rows("documents", "sf0.001")
    ]
    texts += [
        f"{generate_text(1, 2000)} {generate_text(seed, 4)}" for seed in range(30)
    ] + ["a b c d"]
    fingerprints = list(map(plain_fingerprint, texts))
    component_ids = naive_connected_components(fingerprints, 2)
    assert len(set(component_ids)) < len(set(fingerprints))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in enumerate(component_ids)
    ]
    assert (
        collect_sorted_rows(
            queries.near_duplicates(spark, write_corpus(tmp_path, texts))
        )
        == expected
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_fingerprints_group_transitively_within_hamming_radius(spark, radius):
    rng = random.Random(radius)
    fingerprints = [0, 2**63, 2**64 - 1]
    for _ in range(150):
        bits_to_flip = rng.sample(range(64), rng.randint(0, 4))
        fingerprints.append(
            rng.choice(fingerprints[-3:]) ^ sum(1 << bit for bit in bits_to_flip)
        )
    rng.shuffle(fingerprints)
    df = spark.createDataFrame(
        enumerate(map(signed, fingerprints)), "doc_id long, fingerprint long"
    )
    with settings(spark, NO_BROADCAST):
        groups = collect_sorted_rows(
            simhash.group_fingerprints(df, radius), "doc_id", "component_id"
        )
    assert groups == list(enumerate(naive_connected_components(fingerprints, radius)))


def test_dense_cluster_has_fewer_spanning_edges_than_matching_pairs(spark):
    fingerprints = [
        1 << high_bit | 1 << low_bit
        for high_bit in range(60)
        for low_bit in range(high_bit)
    ]
    df = spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint long")
    num_matching_pairs = len(fingerprints) * 2 * 58 // 2
    assert simhash.find_spanning_edges(df, 2).count() < num_matching_pairs


def test_dedup_keeps_one_row_per_group_regardless_of_ids(documents):
    text = generate_text(1, 3000)
    other_text = generate_text(2)
    null_id_text = generate_text(3)
    rows = [
        (9, text),
        (4, text + " end"),
        (4, text + " end"),
        (None, text),
        (7, other_text),
        (5, None),
    ]
    rows += [(6, ""), (None, null_id_text), (None, null_id_text)]
    docs = documents(*[{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        rows[1],
        (5, None),
        (7, other_text),
        (None, null_id_text),
    ]


def test_dedup_shuffles_texts_only_once(spark, documents, capsys):
    with settings(spark, NO_BROADCAST):
        simhash.drop_near_duplicates(documents("a", "a", "b")).explain("formatted")
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*\b(?:lang|first)#", capsys.readouterr().out
            )
        )
        == 1
    )


def test_dedup_is_deterministic_with_tied_or_null_ids(documents):
    rows = [(1, generate_text(1)), (1, generate_text(1).upper()), (1, generate_text(2))]
    rows += [
        (None, generate_text(3)),
        (None, generate_text(3).upper()),
        (None, generate_text(4)),
        (7, generate_text(4).upper()),
    ]
    docs = documents(*[{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    deduped_rows = collect_sorted_rows(
        simhash.drop_near_duplicates(docs), "doc_id", "text"
    )
    expected = [
        (doc_id, generate_text(seed).lower())
        for seed, doc_id in enumerate([1, 1, None, 7], 1)
    ]
    assert len(deduped_rows) == 4 and {
        (doc_id, text.lower()) for doc_id, text in deduped_rows
    } == set(expected)
    assert (
        collect_sorted_rows(
            simhash.drop_near_duplicates(docs.repartition(3)), "doc_id", "text"
        )
        == deduped_rows
    )


def test_duplicate_rows_are_partially_aggregated_before_shuffle(spark, documents):
    with settings(spark, NO_BROADCAST):
        deduped_df = simhash.drop_near_duplicates(
            documents(*[{"doc_id": 1, "text": "a b"}] * 3_000)
        )
        plan = deduped_df._jdf.queryExecution().executedPlan().toString()
        assert collect_sorted_rows(deduped_df, "doc_id", "text") == [(1, "a b")]
    assert plan.index("Join") < plan.index("Exchange") < plan.index("partial_first")

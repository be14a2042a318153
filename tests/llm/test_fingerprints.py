"""Tests comparing MinHash estimates with the exact Jaccard similarity of shingle sets."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from playlog.llm.fingerprints import MinHash, _densify
from tests.llm.samples import generate_text
from tests.support import collect_sorted_rows


def jaccard(left_text, right_text):
    words = left_text.lower().split(), right_text.lower().split()
    left, right = (
        {tuple(w[n : n + 5]) for n in range(max(len(w) - 4, 1))} for w in words
    )
    return len(left & right) / len(left | right)


def estimate_similarities(spark, pairs, minhash=MinHash()):
    indexed_pairs = [(index, *pair) for index, pair in enumerate(pairs)]
    pairs_df = spark.createDataFrame(indexed_pairs, "n int, a string, b string")
    fingerprints_df = minhash.fingerprint(
        minhash.fingerprint(pairs_df, "a", "a"), "b", "b"
    )
    return np.array(
        [
            x
            for _, x in collect_sorted_rows(
                fingerprints_df.select("n", minhash.likeness("a", "b"))
            )
        ]
    )


@pytest.mark.parametrize(
    "minhash", [MinHash(), MinHash(bins=1024, bits=1), MinHash(bits=64)]
)
def test_similarity_is_accurate_and_unbiased_for_short_and_long_texts(spark, minhash):
    pairs = []
    for seed, num_words in enumerate([10, 20, 60, 300, 3000] * 30):
        text = generate_text(seed, num_words)
        prefix_len = len(text) * (seed % 7) // 6
        pairs.append(
            (
                text,
                text[:prefix_len] + generate_text(-seed - 1000, num_words)[prefix_len:],
            )
        )
    errors = estimate_similarities(spark, pairs, minhash) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors).max() < 0.16
    assert abs(errors.mean()) < 0.01


def test_distinct_single_words_have_low_similarity(spark):
    assert (
        estimate_similarities(spark, [(f"a{n}", f"b{n}") for n in range(200)]).max()
        < 0.1
    )


def test_blank_texts_match_only_other_blank_texts(spark):
    pairs = [
        (None, ""),
        (" \n", ""),
        ("One  TWO\nthree", "one two three"),
        ("", "word"),
    ]
    assert estimate_similarities(spark, pairs).round(1).tolist() == [1, 1, 1, 0]


def test_fingerprints_are_independent_of_partitioning(odd_documents):
    single_partition, multi_partition = (
        collect_sorted_rows(
            MinHash().fingerprint(odd_documents.repartition(num_partitions)),
            "doc_id",
            "fingerprint",
        )
        for num_partitions in (1, 5)
    )
    assert single_partition == multi_partition
    assert {len(fingerprint) for _, fingerprint in single_partition} == {16}


def test_similarity_to_null_fingerprint_is_null(documents):
    similarity = MinHash().likeness("fingerprint", lit(None).cast("array<long>"))
    assert collect_sorted_rows(
        MinHash().fingerprint(documents("a")).select(similarity)
    ) == [(None,)]


def test_densification_fills_empty_bins_without_neighbour_bias():
    minima = np.zeros((2, 1024), np.uint64)
    filled = np.zeros((2, 1024), bool)
    minima[:, :2], filled[:, :2] = [[1, 2], [1, 3]], True
    _densify(minima, filled)
    assert minima[0, :2].tolist() == [1, 2]
    assert 0.45 < (minima[0] == minima[1]).mean() < 0.55


def test_rejects_fingerprint_size_that_is_not_word_aligned():
    with pytest.raises(ValueError):
        MinHash(bins=10)

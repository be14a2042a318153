"""Component and held-out accuracy tests for language identification and the quality classifier."""

import random
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from playlog.llm import boosting, language, quality, queries
from playlog.llm.suffix_automaton import TextBlocks, SuffixAutomaton
from tests.llm.samples import (
    MANY_EXAMPLES,
    EDGE_CASE_TEXTS,
    read_input_rows,
    generate_text,
    write_corpus,
)
from tests.support import data_folder, collect_sorted_rows

SYLLABLES = {
    "kati": "ka ti mo ru sen lo",
    "brugh": "brugh sth ow eck ly a",
    "кира": "ки ра мо шь да",
}
SMALL_ALPHABET_BYTES = st.text("abc", max_size=40).map(str.encode)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def invented_languages(documents):
    sample_sizes = {"kati": 60, "brugh": 3, "кира": 10}
    rows = [
        {"text": generate_text(seed, syllables=SYLLABLES[lang]), "lang": lang}
        for lang, size in sample_sizes.items()
        for seed in range(size)
    ]
    rows += [{"text": "ka", "lang": "tiny"}, {"text": "12", "lang": "digits"}]
    rows += [{"text": None, "lang": "silent"}, {"text": "unlabelled", "lang": None}]
    return language.train(documents(*rows))


def naive_phrases(reference, text):
    num_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


@MANY_EXAMPLES
@given(
    SMALL_ALPHABET_BYTES,
    st.lists(SMALL_ALPHABET_BYTES, min_size=1, max_size=4),
    st.integers(1, 40),
)
def test_phrase_counts_match_naive_longest_match_parsing(reference, texts, block_bytes):
    counts = SuffixAutomaton(reference).count_phrases(TextBlocks(texts, block_bytes))
    assert counts.tolist() == [naive_phrases(reference, text) for text in texts]


def test_phrases_span_block_boundaries():
    known_text = generate_text(1, 2_000).encode()
    reference = known_text + b"x" * 7 + b"yz" * 300
    texts = [
        known_text,
        b"",
        generate_text(2, 3_000).encode(),
        b"x" * 200_001,
        b"yz" * 5_000,
        b"?" * 700,
    ]
    counts = SuffixAutomaton(reference).count_phrases(TextBlocks(texts)).tolist()
    assert (
        counts == [naive_phrases(reference, text) for text in texts] and counts[0] == 1
    )
    assert SuffixAutomaton(reference).count_phrases(TextBlocks([])).tolist() == []


def test_language_training_ignores_texts_without_letters(documents):
    letterless_rows = [
        {"text": text, "lang": "kati"} for text in (None, "", "12")
    ] * 2_000
    model = language.train(
        documents(*letterless_rows, {"text": generate_text(1), "lang": "kati"}), 5
    )
    assert list(model.automata) == ["kati"]


def test_language_filter_drops_texts_without_letters_even_with_und_label(documents):
    training_rows = [
        {"text": generate_text(1), "lang": "kati"},
        {"text": "zzz", "lang": "und"},
    ]
    filtered_df = language.train(documents(*training_rows)).keep(
        documents("Kati.", "1.", "")
    )
    assert collect_sorted_rows(filtered_df, "text") == [("Kati.",)]


def test_identifies_languages_with_imbalanced_training_data(
    documents, invented_languages
):
    assert list(invented_languages.automata) == ["brugh", "kati", "tiny", "кира"]
    texts = [
        generate_text(999, 8, syllables).upper() for syllables in SYLLABLES.values()
    ]
    predictions_df = invented_languages.identify(documents(*texts))
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred") == list(
        enumerate(SYLLABLES)
    )


def test_language_prediction_uses_full_text(invented_languages):
    text = generate_text(1, 5_000, SYLLABLES["kati"]) + generate_text(
        2, 20_000, SYLLABLES["brugh"]
    )
    assert (
        invented_languages.predict(pa.array([text]))[0]["lang_pred"].as_py() == "brugh"
    )


def test_only_texts_without_letters_are_undetermined(odd_documents, invented_languages):
    rows = collect_sorted_rows(
        invented_languages.identify(odd_documents), "doc_id", "lang_pred", "score"
    )
    for text, (_, lang, score) in zip(EDGE_CASE_TEXTS, rows, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert (lang != "und") == has_letter and 0 <= score <= has_letter


def test_language_filter_keeps_only_allowed_languages(documents, invented_languages):
    noise = "".join(random.Random(0).choices(string.ascii_lowercase + " ", k=500))
    docs = documents(
        *[generate_text(77, 50, SYLLABLES[lang]) for lang in ("kati", "кира")],
        noise,
        None,
    )
    assert collect_sorted_rows(invented_languages.keep(docs), "doc_id") == [(0,), (1,)]
    assert collect_sorted_rows(invented_languages.keep(docs, ["кира"]), "doc_id") == [
        (1,)
    ]
    assert collect_sorted_rows(
        invented_languages.keep(documents("A.", "1.")), "text"
    ) == [("A.",)]


def test_language_is_undetermined_without_training_data(documents):
    predictions_df = language.train(documents()).identify(documents("some words"))
    assert collect_sorted_rows(predictions_df, "lang_pred", "score", "margin") == [
        ("und", 0, 0)
    ]


def test_training_raises_when_max_languages_is_exceeded(documents):
    with pytest.raises(ValueError, match="more than 2"):
        language.train(
            documents(*[{"text": x, "lang": x} for x in "abc"]), max_languages=2
        )


def test_both_classifiers_are_accurate_on_held_out_documents(spark):
    language_labels = {
        row["doc_id"]: row["lang"] for row in read_input_rows("documents")
    }
    quality_labels = {
        row["doc_id"]: row["quality"] for row in read_input_rows("labels")
    }
    for query, column, labels in [
        (queries.languages, "lang_pred", language_labels),
        (queries.quality_scores, "predicted", quality_labels),
    ]:
        rows = collect_sorted_rows(
            query(spark, data_folder("sf0.01")), "doc_id", "held_out", column
        )
        assert [row[:2] for row in rows] == [
            (doc_id, is_held_out(doc_id)) for doc_id in sorted(language_labels)
        ]
        eval_pairs = [
            (labels[doc_id], y_pred)
            for doc_id, held_out, y_pred in rows
            if held_out and doc_id in labels
        ]
        for label in set(labels.values()):
            assert (
                np.mean(
                    [
                        y_pred == label
                        for y_true, y_pred in eval_pairs
                        if y_true == label
                    ]
                )
                >= 0.9
            )


def test_held_out_labels_and_sources_do_not_leak_into_predictions(spark, tmp_path):
    docs = read_input_rows("documents", "sf0.001")
    labels = read_input_rows("labels", "sf0.001")
    for row in docs + labels:
        row |= {"source": "elsewhere"}
        if is_held_out(row["doc_id"]):
            row |= {"lang": "xx", "quality": 1 - row.get("quality", 0)}
    modified_dir = write_corpus(tmp_path, docs, labels)
    for query in (queries.languages, queries.quality_scores):
        assert collect_sorted_rows(query(spark, modified_dir)) == collect_sorted_rows(
            query(spark, data_folder("sf0.001"))
        )


def test_boosted_trees_learn_xor_and_match_recursive_traversal():
    features = np.random.default_rng(0).random((3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(int)
    forest = boosting.fit(features[:2000], labels[:2000])
    assert (
        (forest.probabilities(features[2000:]) > 0.5) == labels[2000:]
    ).mean() > 0.97

    def get_leaf_value(row, root, node=1):
        if node >= 16:
            return forest.leaves[root + node - 16]
        goes_right = row[forest.features[root + node]] > forest.thresholds[root + node]
        return get_leaf_value(row, root, 2 * node + goes_right)

    roots = range(0, len(forest.leaves), 16)
    margins = np.array(
        [
            forest.bias + sum(get_leaf_value(row, root) for root in roots)
            for row in features[:20]
        ]
    )
    assert forest.probabilities(features[:20]) == pytest.approx(
        1 / (1 + np.exp(-margins))
    )


def test_quality_model_handles_edge_case_labels_and_texts(
    spark, documents, odd_documents
):
    texts = [
        generate_text(n) if n % 3 else "BUY!! NOW!! " * (20 + n) for n in range(90)
    ]
    label_rows = [(n, int(n % 3 > 0)) for n in range(60)] * 2
    label_rows += [(None, 1), (61, None), (62, 7), (999, 0)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    model = quality.train(documents(*texts), labels_df, sample_rows=80)
    assert collect_sorted_rows(model.keep(documents(*texts)), "doc_id") == [
        (n,) for n in range(90) if n % 3
    ]

    scores = [
        score
        for _, score in collect_sorted_rows(
            model.score(odd_documents), "doc_id", "score"
        )
    ]
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1] and scores[5] == scores[6]


def test_duplicate_rows_do_not_skew_training_sample(spark, documents):
    def train_and_predict(rows, label_rows):
        labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
        return quality.train(documents(*rows), labels_df, sample_rows=80).predict(
            pa.array(texts)
        )

    texts = [
        generate_text(n) if n % 3 else "BUY!! NOW!! " * (20 + n) for n in range(60)
    ]
    rows = [{"doc_id": n, "text": text} for n, text in enumerate(texts)]
    label_rows = [(n, int(n % 3 > 0)) for n in range(60)]
    assert train_and_predict(
        rows + rows[:2] * 100, label_rows + label_rows[2:4] * 100
    ) == train_and_predict(rows, label_rows)


def test_quality_score_defaults_to_half_without_labels(spark, documents):
    model = quality.train(
        documents("a"), spark.createDataFrame([], "doc_id long, quality int")
    )
    assert collect_sorted_rows(model.score(documents("a")), "score") == [(0.5,)]

"""Tests for line deduplication and index inserts and deletes, using a reference implementation."""

import random

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playlog.llm import cuckoo, line_dedup
from playlog.llm.line_dedup import LineIndex, dedup_lines
from tests.support import NO_BROADCAST, collect_sorted_rows, settings


def naive_dedup(texts):
    first_doc_by_key, deduped_rows = {}, []
    for doc_id, text in sorted(texts.items()):
        keyed_lines = [
            (line, line.encode().strip().lower().decode()) for line in text.split("\n")
        ]
        retained_lines = [
            x
            for x, key in keyed_lines
            if len(key) < 10 or first_doc_by_key.setdefault(key, doc_id) == doc_id
        ]
        deduped_rows.append((doc_id, "\n".join(retained_lines)))
    return deduped_rows


def count_index_tags(index):
    tag_arrays = [
        np.frombuffer(tags, "<u2")
        for (tags,) in collect_sorted_rows(index.filters, "tags")
    ]
    return sum(map(np.count_nonzero, tag_arrays))


def test_duplicate_line_is_kept_only_in_first_document(spark, documents):
    docs = documents(
        "shared line\nshared line\nninechars\nééééééééé\nÉCOLE NORMALE",
        "\t SHARED Line \r\nninechars\nééééééééé\nécole normale\nshared line\n",
        "only here twice\nonly here twice\n\xa0shared line\nten chars!",
        "ten chars!",
        None,
        "",
    )
    texts = [text for _, text in collect_sorted_rows(docs, "doc_id", "text")]
    with settings(spark, NO_BROADCAST):
        assert collect_sorted_rows(
            dedup_lines(docs), "doc_id", "text", "n_lines", "n_dropped"
        ) == [
            (0, texts[0], 5, 0),
            (1, "ninechars\nééééééééé\nécole normale\n", 6, 2),
            (2, texts[2], 4, 0),
            (3, "", 1, 1),
            (4, "", 1, 0),
            (5, "", 1, 0),
        ]


def test_rows_with_same_id_count_as_one_document_and_null_ids_keep_all_lines(documents):
    unique_line = "the first line"
    shared_line = "a shared line"
    rows = [
        (1, shared_line),
        (1, shared_line),
        (2, f"{unique_line}\n{shared_line}"),
        (2, f"{shared_line}\n{unique_line}"),
        (None, shared_line),
    ]
    docs = documents(*[{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    deduped_rows = collect_sorted_rows(dedup_lines(docs), "doc_id", "text")
    assert deduped_rows == [
        (1, shared_line),
        (1, shared_line),
        (2, unique_line),
        (2, unique_line),
        (None, shared_line),
    ]


def test_incremental_index_updates_match_full_recompute(
    spark, documents, tmp_path, monkeypatch
):
    monkeypatch.setattr(cuckoo, "CAPACITY", 20)
    monkeypatch.setattr(line_dedup, "PROBES_PER_LANE", 16)
    rng = random.Random(1)
    texts = {
        n: "\n".join(
            ["everyone has this", *[f"line number {rng.randrange(90)}" for _ in "abcd"]]
        )
        for n in range(60)
    }

    def make_docs(ids):
        return documents(*[{"doc_id": n, "text": texts.get(n, "")} for n in ids])

    def assert_index_consistent(index, ids):
        assert collect_sorted_rows(
            index.dedup(make_docs(ids)), "doc_id", "text"
        ) == naive_dedup({n: texts[n] for n in ids})
        assert (
            count_index_tags(index)
            == index.repeated
            == index.counts.filter(col("refs") > 1).count()
        )

    initial_index = LineIndex.empty(spark).insert(make_docs(range(45, 60)))
    expanded_index = initial_index.insert(make_docs(range(50)))
    assert expanded_index.shards > initial_index.shards
    assert_index_consistent(expanded_index, range(60))
    assert expanded_index.counts.agg(F.max("refs")).first()[0] == 60

    expanded_index.delete(make_docs([*range(30), 999])).save(str(tmp_path / "index"))
    reloaded_index = LineIndex.load(spark, str(tmp_path / "index"))
    assert_index_consistent(reloaded_index, range(30, 60))

    reverted_index = reloaded_index.delete(make_docs(range(45)))
    assert collect_sorted_rows(reverted_index.counts) == collect_sorted_rows(
        initial_index.counts
    )
    assert count_index_tags(reverted_index) == count_index_tags(initial_index)


def test_cuckoo_filter_has_no_false_negatives_when_over_capacity():
    hashes = np.random.default_rng(0).integers(
        2**63, size=cuckoo.NUM_BUCKETS * cuckoo.SLOTS_PER_BUCKET + 50
    )
    cuckoo_filter = cuckoo.CuckooFilter()
    for hash_value in hashes.tolist():
        cuckoo_filter.insert(hash_value)
    cuckoo_filter = cuckoo.CuckooFilter(cuckoo_filter.to_bytes())
    assert cuckoo_filter.contains(hashes).all()

    for hash_value in hashes[::2].tolist():
        cuckoo_filter.delete(hash_value)
    assert cuckoo_filter.contains(hashes[1::2]).all()
    assert cuckoo_filter.contains(hashes[::2]).mean() < 0.02

    for hash_value in hashes[1::2].tolist():
        cuckoo_filter.delete(hash_value)
    assert cuckoo_filter.to_bytes() == cuckoo.CuckooFilter().to_bytes()


def test_cuckoo_filter_has_low_false_positive_rate_at_capacity():
    hashes = np.random.default_rng(1).integers(2**63, size=cuckoo.CAPACITY + 200_000)
    cuckoo_filter = cuckoo.CuckooFilter()
    for hash_value in hashes[: cuckoo.CAPACITY].tolist():
        cuckoo_filter.insert(hash_value)
    assert len(cuckoo_filter.to_bytes()) == 32 * 1024
    assert cuckoo_filter.contains(hashes[cuckoo.CAPACITY :]).mean() < 2e-4


def test_filter_false_positives_do_not_drop_lines(documents, monkeypatch):
    monkeypatch.setattr(LineIndex, "_maybe_repeated", lambda self, lines: lines)
    texts = {0: "a shared line\nthe first alone", 1: "the second alone\na shared line"}
    assert collect_sorted_rows(
        dedup_lines(documents(*texts.values())), "doc_id", "text"
    ) == naive_dedup(texts)

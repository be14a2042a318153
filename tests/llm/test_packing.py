"""Tests that sequence packing matches a reference deficit round-robin and preserves all tokens."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playlog.llm import packing, queries, round_robin
from playlog.llm.round_robin import DeficitRoundRobin
from playlog.llm.vocabulary import resolve_tokenizer_path
from tests.llm.samples import (
    MANY_EXAMPLES,
    EDGE_CASE_TEXTS,
    read_input_rows,
    generate_text,
    write_corpus,
)
from tests.support import collect_sorted_rows

QUEUES = st.lists(
    st.tuples(st.integers(0, 200), st.integers(0, 9)), min_size=1, max_size=6
)


@pytest.fixture(scope="module")
def tokenizer():
    return resolve_tokenizer_path(queries.PACKING_TOKENIZER)


def naive_rounds(scheduler):
    """Compute each queue's turns sequentially, carrying deficits between windows."""
    scheduled = Counter()
    deficits = Counter()
    turns = defaultdict(list)
    for window in range(scheduler.windows):
        free_slots = scheduler.window
        for queue, (weight, remaining_weight) in scheduler._shares.items():
            quota, deficits[queue] = divmod(
                deficits[queue] + free_slots * weight, remaining_weight
            )
            if size := min(quota, scheduler.tokens[queue] - scheduled[queue]):
                turns[queue].append(
                    (scheduled[queue], window, scheduler.window - free_slots, size)
                )
            scheduled[queue] += size
            free_slots -= size
        assert free_slots == 0 or window == scheduler.windows - 1
    assert [scheduled[queue] for queue in range(len(scheduler.tokens))] == list(
        scheduler.tokens
    )
    return turns


def get_window_mixtures(pieces):
    windows = defaultdict(Counter)
    for window, source, length in collect_sorted_rows(
        pieces, "sequence_id", "source", "length"
    ):
        windows[window][source] += length
    return list(windows.values())


@MANY_EXAMPLES
@given(QUEUES, st.integers(1, 40), st.integers(0, 199))
def test_schedule_matches_reference_from_any_start_position(queues, window, start):
    scheduler = DeficitRoundRobin(*zip(*queues), window)
    for queue, turns in naive_rounds(scheduler).items():
        start_position = start % scheduler.tokens[queue]
        actual = scheduler.turns(queue, start_position, scheduler.tokens[queue])
        assert list(zip(*actual)) == [
            turn[:3] for turn in turns if turn[0] + turn[3] > start_position
        ]


def test_deficits_carry_across_round_batches_for_large_queues(monkeypatch):
    scheduler = DeficitRoundRobin([10**14, 3 * 10**13, 7], [10, 3, 1e-6], 2048)
    baseline = scheduler.turns(1, 10**13, 10**13 + 10**5)
    monkeypatch.setattr(round_robin, "_ROUNDS_AT_ONCE", 7)
    assert np.array_equal(baseline, scheduler.turns(1, 10**13, 10**13 + 10**5))
    assert set(np.diff(baseline.positions)) == {472, 473}
    assert scheduler.turns(2, 0, 7).positions.tolist() == list(range(7))


def test_each_token_is_packed_once_and_sequences_have_no_gaps(
    spark, tmp_path, tokenizer
):
    docs = read_input_rows("documents", "sf0.001")
    docs += [
        {"doc_id": -1 - n, "text": text, "source": None}
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    reference_tokenizer = Tokenizer.from_file(str(tokenizer))
    token_ids = {
        doc["doc_id"]: reference_tokenizer.encode(
            doc["text"] or "", add_special_tokens=False
        ).ids
        + [1]
        for doc in docs
    }
    pieces = queries.packed_pieces(spark, write_corpus(tmp_path, docs)).toArrow()

    packed_counts = Counter()
    sequence_lengths = Counter()
    for doc_id, start, length, checksum, num_tokens, *_ in collect_sorted_rows(pieces):
        assert (start, num_tokens) == (
            packed_counts[doc_id],
            len(token_ids[doc_id]),
        ) and length > 0
        assert checksum == zlib.crc32(
            np.array(token_ids[doc_id][start : start + length], "<u4")
        )
        packed_counts[doc_id] += length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    for sequence_id, offset, length in collect_sorted_rows(
        pieces, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    assert (
        set(list(sequence_lengths.values())[:-1]) == {2048}
        and sequence_lengths[len(sequence_lengths) - 1] <= 2048
    )


def test_sequences_preserve_source_mixture_regardless_of_partitioning(
    documents, tokenizer, monkeypatch
):
    monkeypatch.setattr(packing, "_SEGMENTS_PER_BLOCK", 3)
    rows = [
        {"text": generate_text(n, 20 + 7 * n), "source": "aaabbc"[n % 6]}
        for n in range(60)
    ]
    pieces, repartitioned_pieces = (
        packing.pack(docs, tokenizer, 1, window=256, segment_tokens=900).toArrow()
        for docs in map(documents(*rows).repartition, (1, 7))
    )
    assert collect_sorted_rows(pieces) == collect_sorted_rows(repartitioned_pieces)
    windows = get_window_mixtures(pieces)
    totals = sum(windows, Counter())
    for window in windows[:-1]:
        assert all(abs(window[s] - 256 * totals[s] / totals.total()) < 2 for s in "abc")


def test_weights_apply_until_source_is_exhausted_and_unweighted_sources_come_last(
    documents, tokenizer
):
    tokens_by_source = {"a": 300, "b": 500, "c": 100, None: 50}
    docs = documents(
        *[
            {"text": " a" * (n - 1), "source": source}
            for source, n in tokens_by_source.items()
        ]
    )
    pieces = packing.pack(docs, tokenizer, 1, {"a": 3, "b": 1, "absent": 5}, window=100)
    windows = get_window_mixtures(pieces)
    assert windows[:8] == [{"a": 75, "b": 25}] * 4 + [{"b": 100}] * 4
    assert sum(windows[8:], Counter()) == {"c": 100, None: 50}


def test_small_sources_share_a_queue_and_are_not_split(documents, tokenizer):
    docs = documents(*[{"text": " a" * 7, "source": f"site{n}"} for n in range(300)])
    assert {
        length
        for (length,) in collect_sorted_rows(packing.pack(docs, tokenizer, 1), "length")
    } == {8}


@pytest.mark.parametrize(
    ("words", "last"), [(10, [257, 257, 1] + [9] * 5), (9, [257, 1])]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    documents, tokenizer, words, last
):
    pieces = packing.pack(documents(" a" * words), tokenizer, 1, window=8)
    sequences = collect_sorted_rows(
        packing.assemble_sequences(pieces, pad_id=9, window=8)
    )
    assert [np.frombuffer(ids, "<u4").tolist() for *_, ids in sequences] == [
        [257] * 8,
        last,
    ]


def test_packs_duplicate_rows_and_null_ids(documents, tokenizer):
    docs = documents(*[{"doc_id": doc_id, "text": "a"} for doc_id in (1, 1, None)])
    pieces = packing.pack(docs, tokenizer, end_id=70_000)
    ids = np.array([64, 70_000], "<u4").tobytes()
    assert collect_sorted_rows(pieces, "doc_id", "ids") == [
        (1, ids),
        (1, ids),
        (None, ids),
    ]


def test_duplicate_rows_do_not_cause_segment_skew(documents, tokenizer, monkeypatch):
    def spy_segment_positions(queued_df):
        segment_sizes.extend(
            size
            for *_, size in collect_sorted_rows(
                queued_df.groupBy("queue", "segment").sum("tokens")
            )
        )
        return original_segment_positions(queued_df)

    original_segment_positions = packing._segment_positions
    segment_sizes = []
    monkeypatch.setattr(packing, "_segment_positions", spy_segment_positions)
    docs = documents(*[" b" * 9] * 600, *[{"doc_id": None, "text": " a" * 9}] * 307)
    pieces, repartitioned_pieces = (
        packing.pack(df, tokenizer, 1, window=100, segment_tokens=200).toArrow()
        for df in map(docs.repartition, (1, 5))
    )
    assert max(segment_sizes) < 500
    assert collect_sorted_rows(pieces) == collect_sorted_rows(repartitioned_pieces)
    assert collect_sorted_rows(pieces, "doc_id", "length") == [
        (n, 10) for n in [*range(600), *[None] * 307]
    ]
    assert collect_sorted_rows(pieces, "sequence_id", "offset") == [
        divmod(10 * n, 100) for n in range(907)
    ]

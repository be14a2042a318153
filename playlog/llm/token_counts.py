"""Token counting for SentencePiece BPE models, without materializing the tokens."""

from heapq import heapify, heappop, heappush
from itertools import filterfalse, pairwise
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from playlog.llm.kernels import make_arrow_udf, text_or_empty
from playlog.llm.vocabulary import PROBE_TEXT, WordCache, map_words


def count_tokens(
    docs: DataFrame, model_path: str | Path, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``: the number of tokens SentencePiece produces for each full text.

    BOS and EOS tokens are not counted, and their literal strings are treated as ordinary text.
    Null or empty text has zero tokens. This is a shuffle-free projection that preserves duplicates.
    """
    counter = TokenCounter(Path(model_path).read_bytes())
    count_udf = make_arrow_udf(docs.sparkSession, counter.count_all, "long")
    return docs.withColumn("n_tokens", count_udf(text_or_empty(text_col)))


class TokenCounter:
    """Counts tokens as initial symbols minus BPE merges. Requires a model with byte fallback."""

    def __init__(self, model_proto: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model_proto)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        self._ranks = {
            processor.id_to_piece(piece_id): -processor.get_score(piece_id)
            for piece_id in range(processor.vocab_size())
            if not any(check(piece_id) for check in reserved_checks)
        }
        # A merge can only cross a character boundary if some piece contains that pair of bytes.
        self._is_border = np.ones((256, 256), bool)
        self._is_border[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in self._ranks for pair in pairwise(piece.encode())
        }:
            self._is_border[pair] = False
        self._runs = WordCache(self._count_run)
        if self.count(PROBE_TEXT) != len(processor.encode(PROBE_TEXT)):
            raise ValueError("a BPE model with byte fallback is needed")

    def count_all(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        normalised = pa.array(
            list(map(self._library.normalize, texts.to_pylist())), pa.string()
        )
        run_counts = map_words(normalised, self._run_starts, self._runs, pa.int64())
        prefix_sums = np.append(0, np.cumsum(run_counts.values))
        return pa.array(np.diff(prefix_sums[run_counts.offsets]))

    def count(self, text: str) -> int:
        """Return the number of tokens in a single text."""
        return self.count_all(pa.array([text]))[0].as_py()

    def _run_starts(self, data: np.ndarray) -> np.ndarray:
        return self._is_border[np.roll(data, 1), data]

    def _count_run(self, run: str) -> int:
        """Count tokens in ``run``. Out-of-vocabulary characters start as one symbol per byte."""
        oov_chars = "".join(filterfalse(self._ranks.__contains__, run))
        return len(run) - len(oov_chars) + len(oov_chars.encode()) - self._merges(run)

    def _merges(self, run: str) -> int:
        """Count BPE merges, taking the lowest-rank adjacent pair first and the leftmost on ties.

        Symbols form a doubly linked list, indexed by their start offsets in ``run``.
        A heap entry is stale once its two symbols no longer span from ``left`` to ``end``.
        """
        get_rank, size = self._ranks.get, len(run)
        ranks = enumerate(map(get_rank, map(add, run, run[1:])))
        heap = [(rank, left, left + 2) for left, rank in ranks if rank is not None]
        heapify(heap)
        prev_start = list(range(-1, size))
        next_start = list(range(1, size + 2))
        num_merges = 0
        while heap:
            _, left, end = heappop(heap)
            right = next_start[left]
            if next_start[right] != end:
                continue
            num_merges += 1
            next_start[left], next_start[right], prev_start[end] = end, size, left
            if left and (rank := get_rank(run[prev_start[left] : end])) is not None:
                heappush(heap, (rank, prev_start[left], end))
            if (
                end < size
                and (rank := get_rank(run[left : next_start[end]])) is not None
            ):
                heappush(heap, (rank, left, next_start[end]))
        return num_merges

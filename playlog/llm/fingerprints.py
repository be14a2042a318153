"""Fixed-size fingerprints for estimating the Jaccard similarity of two texts.

This is one-permutation MinHash (Li, Owen and Zhang, 2012) with optimal densification
(Shrivastava, 2017), of which only the low bits are stored (Li and König, 2010). Each shingle is
hashed once, regardless of the number of bins.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    greatest,
    lit,
    shiftrightunsigned,
    zip_with,
)

from playlog.llm.kernels import make_arrow_udf, text_or_empty, to_utf8_bytes
from playlog.llm.shingles import shingle_hashes

_WORD_BITS = 64
_NO_WORDS = np.zeros(1, np.uint64)


@dataclass(frozen=True)
class MinHash:
    """MinHash configuration. Default fingerprints are 128 bytes, with standard error below 0.04."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self):
        if min(self.shingle_words, self.bins, self.bits) < 1:
            raise ValueError("all sizes must be positive")
        if _WORD_BITS % self.bits or self.bins * self.bits % _WORD_BITS:
            raise ValueError("bins of this many bits must fill whole 64-bit words")

    def fingerprint(
        self, docs: DataFrame, text_col: str = "text", name: str = "fingerprint"
    ) -> DataFrame:
        """Add the fingerprint of each full text as an array of longs, without a shuffle.

        It depends only on the set of shingles, so identical texts and duplicate rows get the same
        fingerprint. All texts without words, including nulls, share a distinct sentinel value.
        """
        fingerprint_udf = make_arrow_udf(
            docs.sparkSession, self.fingerprint_all, "array<long>"
        )
        return docs.withColumn(name, fingerprint_udf(text_or_empty(text_col)))

    def likeness(self, left_col: Column | str, right_col: Column | str) -> Column:
        """Estimate the Jaccard similarity in [0, 1], or return null if either fingerprint is null.

        The estimate is corrected for chance collisions between the low bits of different minima.
        """
        lowest_bits = sum(1 << shift for shift in range(0, _WORD_BITS, self.bits))
        mask = lit(int(np.uint64(lowest_bits).view(np.int64)))

        def count_mismatched_bins(left: Column, right: Column) -> Column:
            shifted = [
                shiftrightunsigned(left.bitwiseXOR(right), n) for n in range(self.bits)
            ]
            return bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(mask)
            )

        mismatches_per_word = zip_with(left_col, right_col, count_mismatched_bins)
        baseline_mismatches = self.bins * (1 - 0.5**self.bits)
        return aggregate(
            mismatches_per_word,
            lit(0),
            lambda acc, x: acc + x,
            lambda mismatches: greatest(1 - mismatches / baseline_mismatches, lit(0.0)),
        )

    def fingerprint_all(self, texts: pa.Array) -> pa.Array:
        """Compute fingerprints for a batch of texts."""
        min_hashes = np.full(
            (len(texts), self.bins), np.iinfo(np.uint64).max, np.uint64
        )
        is_filled = np.zeros(min_hashes.shape, bool)
        for row, text in enumerate(to_utf8_bytes(texts)):
            hashes = shingle_hashes(text, self.shingle_words)
            hashes = hashes if len(hashes) else _NO_WORDS
            bins = ((hashes >> 32) * self.bins >> 32).astype(np.intp)
            np.minimum.at(min_hashes[row], bins, hashes)
            is_filled[row, bins] = True
        _densify(min_hashes, is_filled)

        shifts = np.arange(0, _WORD_BITS, self.bits, dtype=np.uint64)
        low_bits = min_hashes.reshape(-1, len(shifts)) & np.uint64(2**self.bits - 1)
        packed_words = np.bitwise_or.reduce(low_bits << shifts, axis=1).view(np.int64)
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * (self.bins // len(shifts))
        return pa.ListArray.from_arrays(offsets, packed_words)


def _densify(min_hashes: np.ndarray, is_filled: np.ndarray) -> None:
    """Fill each empty bin in place from the first non-empty bin in its probe sequence.

    Copied values are rehashed with the destination bin's salt. Otherwise chance collisions with
    another text would be correlated across all the copies in a short text.
    """
    num_bins = min_hashes.shape[1]
    salts = _splitmix64_finalize(np.arange(1, num_bins + 1, dtype=np.uint64))
    rows, bins = np.nonzero(~is_filled)
    for attempt in count(1):
        if not len(rows):
            return
        source_bins = (
            _splitmix64_finalize(salts + np.uint64(attempt)) % num_bins
        ).astype(np.intp)[bins]
        found = is_filled[rows, source_bins]
        source_hashes = min_hashes[rows[found], source_bins[found]]
        min_hashes[rows[found], bins[found]] = _splitmix64_finalize(
            source_hashes ^ salts[bins[found]]
        )
        rows, bins = rows[~found], bins[~found]


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)

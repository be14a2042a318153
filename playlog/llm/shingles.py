"""Word shingle (n-gram) hashing."""

from itertools import repeat

import numpy as np
from xxhash import xxh64_intdigest

# Matches the seed of Spark's xxhash64, so that a shingle has the same hash in SQL.
SEED = 42


def shingle_hashes(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the XXH64 hash of each space-joined run of ``shingle_size`` words, keeping duplicates.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    ``shingle_size`` words yields one shingle, and a text with no words yields none.
    """
    words = text.lower().split()
    shingles = zip(*[words[offset:] for offset in range(min(shingle_size, len(words)))])
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )

"""Top-k integer inner product search by the threshold algorithm (Fagin, Lotem and Naor, 2001)."""

from typing import NamedTuple

import numpy as np

_QUERY_BATCH_SIZE = 256
_MAX_READS_PER_STEP = 4096


class TopKResult(NamedTuple):
    """Each query's top row indices and scores, highest first, and the number of rows scored."""

    rows: np.ndarray
    scores: np.ndarray
    scored: np.ndarray


class SortedLists:
    """An index of integer vectors, with one sorted list of row indices per dimension."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._lists = np.argsort(vectors, axis=0)

    def top(self, queries: np.ndarray, k: int) -> TopKResult:
        """Return the exact top ``k`` rows per query (all if fewer). Ties go to the lower index."""
        num_rows, num_dims = self._vectors.shape
        score_bound = _max_abs(self._vectors) * _max_abs(queries) * num_dims
        # float64 multiplication is fast and exact below 2**53; beyond that, use Python integers.
        queries = queries.astype(
            np.float64 if (score_bound + 2) * num_rows < 2**53 else object
        )
        batch_results = [
            self._search(
                queries[start : start + _QUERY_BATCH_SIZE],
                min(k, num_rows),
                -score_bound - 1,
            )
            for start in range(0, len(queries), _QUERY_BATCH_SIZE)
        ]
        return TopKResult(*map(np.concatenate, zip(*batch_results)))

    def _search(self, queries: np.ndarray, k: int, sentinel_score: int) -> TopKResult:
        """Scan all sorted lists from both ends, since a weight may be positive or negative.

        Each row is fully scored when first seen. An unseen row lies between the two cursors in
        every dimension, which gives an upper bound on its score; a query stops once that bound is
        below its kth best score. The score and row index are packed into a single sort key.
        """
        num_rows, num_dims = self._vectors.shape
        dtype = queries.dtype
        columns = np.arange(num_dims)
        top_keys = np.full((len(queries), k), sentinel_score * num_rows, dtype)
        num_scored = np.zeros(len(queries), np.int64)
        active = np.arange(len(queries))
        unseen = np.ones(num_rows, bool)
        depth = 0
        while len(active) and unseen.any():
            step = min(depth // 2, _MAX_READS_PER_STEP // (2 * num_dims)) + 1
            scan_range = slice(depth, depth := min(depth + step, num_rows))
            candidates = np.union1d(
                self._lists[scan_range], self._lists[::-1][scan_range]
            )
            new_rows = candidates[unseen[candidates]]
            unseen[new_rows] = False

            weights = queries[active]
            keys = weights @ self._vectors[new_rows].astype(dtype).T * num_rows
            keys = np.hstack(
                [top_keys[active], keys + (num_rows - 1 - new_rows).astype(dtype)]
            )
            top_keys[active] = np.partition(keys, -k, axis=1)[:, -k:]
            num_scored[active] += len(new_rows)

            low, high = self._vectors[self._lists[[depth - 1, -depth]], columns].astype(
                dtype
            )
            threshold = np.maximum(weights * low, weights * high).sum(axis=1)
            active = active[threshold >= top_keys[active, 0] // num_rows]
        top_keys = np.sort(top_keys, axis=1)[:, ::-1]
        return TopKResult(
            (num_rows - 1 - top_keys % num_rows).astype(np.intp),
            top_keys // num_rows,
            num_scored,
        )


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max()), -int(values.min()))

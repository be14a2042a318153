"""Vectorized per-tile computation for :func:`playlog.graphs.similar_artists.similar_artists`."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = "artist_id string, similar_artist_id string, shared_listeners long, both_audiences long"
TERMS_PER_CHUNK = 250_000


def shared_listeners(
    tile: pa.Table, min_shared: int, limit: int | None
) -> Iterator[pa.RecordBatch]:
    """Count shared listeners for artist pairs across a tile's two blocks, in both directions.

    Only pairs with at least ``min_shared`` listeners are returned. If ``limit`` is set, only each
    artist's top ``limit`` pairs by Jaccard similarity are kept.
    """
    artist_ids = tile["artist_id"].unique().sort()
    artist_idx = pc.index_in(tile["artist_id"], artist_ids).to_numpy().astype(np.int64)
    listener_idx = pc.index_in(
        tile["listener_id"], tile["listener_id"].unique()
    ).to_numpy()
    audience = np.zeros(len(artist_ids), np.int64)
    audience[artist_idx] = tile["audience"].to_numpy()
    row_mask, col_mask = (
        pc.equal(tile["block"], tile[axis]).to_numpy() for axis in ("row", "column")
    )
    is_diagonal = row_mask.all()

    def to_record_batch(entries: np.ndarray) -> pa.RecordBatch:
        rows, cols, shared = entries
        return pa.record_batch(
            {
                "artist_id": artist_ids.take(rows),
                "similar_artist_id": artist_ids.take(cols),
                "shared_listeners": shared,
                "both_audiences": audience[rows] + audience[cols],
            }
        )

    def select_top_n(chunks: list[np.ndarray]) -> np.ndarray:
        rows, cols, shared = entries = np.hstack(chunks)
        order = np.lexsort(
            (cols, -shared / (audience[rows] + audience[cols] - shared), rows)
        )
        rank = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        return entries[:, order[rank < limit]]

    buffer = []
    for entries in _sparse_product(
        listener_idx, artist_idx, row_mask, col_mask, min_shared
    ):
        symmetric_entries = (
            entries if is_diagonal else np.hstack([entries, entries[[1, 0, 2]]])
        )
        if limit is None:
            yield to_record_batch(symmetric_entries)
            continue
        buffer.append(symmetric_entries)
        if sum(chunk.shape[1] for chunk in buffer) > 2 * limit * len(artist_ids):
            buffer = [select_top_n(buffer)]
    if buffer:
        yield to_record_batch(select_top_n(buffer))


def _sparse_product(
    listener_idx: np.ndarray,
    artist_idx: np.ndarray,
    left_mask: np.ndarray,
    right_mask: np.ndarray,
    min_shared: int,
) -> Iterator[np.ndarray]:
    """Multiply two binary matrices and yield the off-diagonal entries of at least ``min_shared``.

    The ``min_shared - 1`` heaviest listeners, whose cost would be quadratic, cannot reach the
    threshold on their own. They are excluded from the product and added to its entries by lookup.

    Entries are yielded in COO format (row, column, count), in chunks of complete rows, so memory
    usage does not grow with the number of terms in the product.
    """
    num_listeners = listener_idx.max() + 1
    num_artists = artist_idx.max() + 1
    right_degree = np.bincount(listener_idx[right_mask], minlength=num_listeners)
    cost = right_degree * np.bincount(listener_idx[left_mask], minlength=num_listeners)
    heavy_listeners = np.argsort(-cost)[: min_shared - 1]
    heavy_masks = [
        np.bincount(artist_idx[listener_idx == i], minlength=num_artists) > 0
        for i in heavy_listeners
    ]

    right_artists = artist_idx[right_mask][
        np.argsort(listener_idx[right_mask], kind="stable")
    ]
    end_offsets = np.cumsum(right_degree)
    left_idx = np.flatnonzero(left_mask & ~np.isin(listener_idx, heavy_listeners))
    left_idx = left_idx[np.argsort(artist_idx[left_idx])]
    terms_by_artist = np.bincount(
        artist_idx[left_idx], right_degree[listener_idx[left_idx]], num_artists
    )
    chunk_ids = (np.cumsum(terms_by_artist) // TERMS_PER_CHUNK)[artist_idx[left_idx]]

    for chunk in np.split(left_idx, np.flatnonzero(np.diff(chunk_ids)) + 1):
        lengths = right_degree[listener_idx[chunk]]
        ends = end_offsets[listener_idx[chunk]]
        positions = np.arange(lengths.sum()) + np.repeat(
            ends - np.cumsum(lengths), lengths
        )
        pair_keys = (
            np.repeat(artist_idx[chunk], lengths) * num_artists
            + right_artists[positions]
        )
        unique_keys, shared = np.unique(pair_keys, return_counts=True)
        rows, cols = np.divmod(unique_keys, num_artists)
        for has_played in heavy_masks:
            shared += has_played[rows] & has_played[cols]
        keep_mask = (shared >= min_shared) & (rows != cols)
        yield np.stack([rows[keep_mask], cols[keep_mask], shared[keep_mask]])

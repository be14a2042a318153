"""Test matrix multiplication within a single artist overlap tile."""

import tracemalloc

import numpy as np
import pyarrow as pa

from playlog.graphs import overlap_tile


def test_dense_tile_multiplication_uses_bounded_memory():
    num_listeners, num_artists = 200, 300
    listener_ids, artist_indices = np.divmod(
        np.arange(num_listeners * num_artists), num_artists
    )
    tile = pa.table(
        {
            "listener_id": listener_ids,
            "artist_id": [f"a{index:03}" for index in artist_indices],
            "audience": np.full_like(artist_indices, num_listeners),
            **dict.fromkeys(["block", "row", "column"], np.zeros_like(artist_indices)),
        }
    )
    tracemalloc.start()
    try:
        result = pa.Table.from_batches(
            overlap_tile.shared_listeners(tile, min_shared=3, limit=1)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert result["similar_artist_id"].to_pylist() == ["a001"] + ["a000"] * (
        num_artists - 1
    )
    assert result["shared_listeners"].to_pylist() == [num_listeners] * num_artists
    assert peak_bytes < 64 * 2**20

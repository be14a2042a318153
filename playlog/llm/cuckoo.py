"""A cuckoo filter (Fan et al., 2014): approximate set membership with support for deletion."""

import numpy as np

NUM_BUCKETS = 4096
SLOTS_PER_BUCKET = 4
# 75% load factor. Insertions begin to fail at about 95%.
CAPACITY = NUM_BUCKETS * SLOTS_PER_BUCKET * 3 // 4

_MAX_KICKS = 500
_HASH_MULTIPLIER = 0x5BD1E995


class CuckooFilter:
    """A 32 KiB multiset of well-mixed 63-bit hashes, each stored as a 16-bit tag in a bucket.

    There are no false negatives, and the false positive rate is about 1 in 10,000. Tags with no
    free slot overflow into a stash, so insertion cannot fail.
    """

    def __init__(self, serialized: bytes | None = None):
        values = np.frombuffer(
            serialized or bytes(2 * NUM_BUCKETS * SLOTS_PER_BUCKET), "<u2"
        )
        self._tags = (
            values[: NUM_BUCKETS * SLOTS_PER_BUCKET]
            .reshape(NUM_BUCKETS, SLOTS_PER_BUCKET)
            .copy()
        )
        self._stash = [
            tuple(entry)
            for entry in values[NUM_BUCKETS * SLOTS_PER_BUCKET :]
            .reshape(-1, 2)
            .tolist()
        ]

    def to_bytes(self) -> bytes:
        """Serialize the filter to the format accepted by the constructor."""
        return self._tags.tobytes() + np.array(self._stash, "<u2").tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the filter."""
        buckets, tags = _get_bucket_and_tag(hashes)
        found = np.isin(tags, [tag for _, tag in self._stash])
        for candidates in (buckets, _get_alternate_bucket(buckets, tags)):
            found |= (self._tags[candidates] == tags[:, None]).any(axis=1)
        return found

    def insert(self, hash_value: int) -> None:
        """Insert a hash, evicting other tags to their alternate buckets as needed."""
        bucket, tag = _get_bucket_and_tag(hash_value)
        if self._replace(bucket, 0, tag):
            return
        for kick in range(_MAX_KICKS):
            bucket = _get_alternate_bucket(bucket, tag)
            if self._replace(bucket, 0, tag):
                return
            slot = (tag + kick) % SLOTS_PER_BUCKET
            self._tags[bucket, slot], tag = tag, int(self._tags[bucket, slot])
        self._stash.append((min(bucket, _get_alternate_bucket(bucket, tag)), tag))

    def delete(self, hash_value: int) -> None:
        """Remove an inserted hash. Deleting a non-member may remove an entry with the same tag."""
        bucket, tag = _get_bucket_and_tag(hash_value)
        alternate_bucket = _get_alternate_bucket(bucket, tag)
        if not self._replace(bucket, tag, 0) and not self._replace(
            alternate_bucket, tag, 0
        ):
            self._stash.remove((min(bucket, alternate_bucket), tag))

    def _replace(self, bucket: int, old_tag: int, new_tag: int) -> bool:
        tags = self._tags[bucket].tolist()
        if old_tag in tags:
            self._tags[bucket, tags.index(old_tag)] = new_tag
        return old_tag in tags


def _get_bucket_and_tag(hash_value):
    """Return the primary bucket and nonzero tag for a hash or an array of hashes."""
    return hash_value % NUM_BUCKETS, (hash_value >> 32) % 0xFFFF + 1


def _get_alternate_bucket(bucket, tag):
    return bucket ^ ((tag * _HASH_MULTIPLIER >> 16) % NUM_BUCKETS)

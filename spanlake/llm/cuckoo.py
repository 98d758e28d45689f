"""A cuckoo filter (Fan et al., 2014): an approximate set of 64-bit hashes that also supports deletion.

A hash is stored as a 16-bit fingerprint in one of two buckets of four slots. Either bucket can be
computed from the other and the fingerprint, so stored fingerprints can be relocated to make room. The
filter has no false negatives, and a false positive rate of about 1 in 8,000 when full.
"""

from typing import Self

import numpy as np

_SLOTS_PER_BUCKET = 4
_MAX_EVICTIONS = 500
_TARGET_LOAD_FACTOR = 0.7


class FilterFullError(Exception):
    """Raised when an insert finds no free slot. The filter has lost fingerprints and must be rebuilt at a larger size."""


class CuckooFilter:
    def __init__(self, stored: bytes):
        """Deserialize a filter from the output of `to_bytes`."""
        self._table = np.frombuffer(stored, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()

    @classmethod
    def of(cls, hashes: np.ndarray) -> Self:
        """Build a filter containing `hashes`, with spare capacity for later inserts."""
        num_buckets = (
            1 << int(len(hashes) / _SLOTS_PER_BUCKET / _TARGET_LOAD_FACTOR).bit_length()
        )
        while True:
            cuckoo_filter = cls(bytes(2 * _SLOTS_PER_BUCKET * num_buckets))
            try:
                cuckoo_filter.insert(hashes)
                return cuckoo_filter
            except FilterFullError:
                num_buckets *= 2

    def to_bytes(self) -> bytes:
        return self._table.tobytes()

    def __len__(self) -> int:
        return np.count_nonzero(self._table)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        bucket, fingerprint = self._locate(hashes)
        candidates = np.hstack(
            [self._table[bucket], self._table[self._other(bucket, fingerprint)]]
        )
        return (candidates == fingerprint[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> None:
        """Insert hashes that are not yet members. Each bucket accepts one fingerprint per round, evicting one if full."""
        bucket, fingerprint = self._locate(hashes)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_EVICTIONS):
            if not len(bucket):
                return
            targets, first_idx = np.unique(bucket, return_index=True)
            is_free = self._table[targets] == 0
            slot = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(_SLOTS_PER_BUCKET, size=len(targets)),
            )
            fingerprint[first_idx], self._table[targets, slot] = (
                self._table[targets, slot],
                fingerprint[first_idx],
            )
            bucket = self._other(bucket, fingerprint)[fingerprint != 0]
            fingerprint = fingerprint[fingerprint != 0]
        raise FilterFullError

    def delete(self, hashes: np.ndarray) -> None:
        """Delete members. Other members with the same fingerprint and bucket occupy their own slots and are unaffected."""
        bucket, fingerprint = self._locate(hashes)
        while len(bucket):
            bucket = np.where(
                (self._table[bucket] == fingerprint[:, None]).any(axis=1),
                bucket,
                self._other(bucket, fingerprint),
            )
            targets, first_idx = np.unique(bucket, return_index=True)
            matches = self._table[targets] == fingerprint[first_idx, None]
            if not matches.any(axis=1).all():
                raise KeyError("only members can be deleted from a cuckoo filter")
            self._table[targets, matches.argmax(axis=1)] = 0
            bucket = np.delete(bucket, first_idx)
            fingerprint = np.delete(fingerprint, first_idx)

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's primary bucket and fingerprint. Fingerprints are never 0, which marks an empty slot."""
        return hashes & (len(self._table) - 1), ((hashes >> 32) % 0xFFFF + 1).astype(
            np.uint16
        )

    def _other(self, bucket: np.ndarray, fingerprint: np.ndarray) -> np.ndarray:
        return (bucket ^ (fingerprint.astype(np.int64) * 0x5BD1E995 >> 8)) & (
            len(self._table) - 1
        )

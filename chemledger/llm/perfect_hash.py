"""A minimal perfect hash for byte strings, built with the hash-and-displace algorithm.

Keys are hashed into small buckets. In descending order of size, each bucket is assigned the first
displacement that maps its keys to free slots, until n keys fill exactly n slots (Belazzougui,
Botelho and Dietzfelbinger, "Hash, Displace, and Compress", 2009).
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chemledger.llm.batches import hash_strings, mix64

_KEYS_PER_BUCKET = 3
_TRIAL_BATCH_SIZE = 256


class PerfectHash:
    """Single-probe index lookup over a fixed set of distinct string keys."""

    def __init__(self, keys: pa.Array):
        hashes = hash_strings(keys)
        if not len(keys) or len(np.unique(hashes)) < len(keys):
            raise ValueError("A perfect hash needs one or more keys, all different")
        self.keys = keys.cast(pa.large_binary())
        self.displacements = np.zeros(len(keys) // _KEYS_PER_BUCKET + 1, np.uint64)
        self.key_in_slot = np.full(len(keys), -1, np.int32)
        buckets = self._buckets(hashes)
        bucket_order = np.argsort(buckets, kind="stable")
        groups = np.split(
            bucket_order, np.flatnonzero(np.diff(buckets[bucket_order])) + 1
        )
        for key_indices in sorted(groups, key=len, reverse=True):
            displacement = self._first_fit(hashes[key_indices])
            self.displacements[buckets[key_indices[0]]] = displacement
            self.key_in_slot[self._slots(hashes[key_indices], displacement)] = (
                key_indices
            )

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return the index of each string among the keys, or -1 if it is not a key."""
        hashes = hash_strings(strings)
        key_indices = self.key_in_slot[
            self._slots(hashes, self.displacements[self._buckets(hashes)])
        ]
        is_match = pc.equal(
            self.keys.take(key_indices), strings.cast(pa.large_binary())
        )
        return np.where(is_match.to_numpy(zero_copy_only=False), key_indices, -1)

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return hashes % np.uint64(len(self.displacements))

    def _slots(self, hashes: np.ndarray, displacements: np.ndarray) -> np.ndarray:
        return mix64(hashes + displacements) % np.uint64(len(self.key_in_slot))

    def _first_fit(self, hashes: np.ndarray) -> np.uint64:
        for start in count(0, _TRIAL_BATCH_SIZE):
            trials = np.arange(start, start + _TRIAL_BATCH_SIZE, dtype=np.uint64)
            slots = self._slots(hashes[:, None], trials)
            for trial in np.flatnonzero((self.key_in_slot[slots] < 0).all(0)):
                if len(set(slots[:, trial].tolist())) == len(hashes):
                    return trials[trial]

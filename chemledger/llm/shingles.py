"""Word shingle sets and prefix filter bounds for Jaccard similarity joins."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit

from chemledger.llm.batches import (
    hash_strings,
    list_array,
    map_texts,
    mix64,
    struct_array,
    tokenize,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle sets have Jaccard similarity >= ``percent``.

    Texts are split on ASCII whitespace, with A to Z lowercased. A shingle is ``shingle_words``
    consecutive words, or all words of a shorter text, and is identified by a 64-bit hash.
    ``hash_orders`` is the number of random token orderings used to filter candidates; it affects
    only performance.
    """

    shingle_words: int = 5
    percent: int = 75
    hash_orders: int = 2

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.hash_orders < 1
            or not 1 <= self.percent <= 100
        ):
            raise ValueError(f"Out of range: {self}")

    def outline(self, text: Column) -> Column:
        """Summarize a text's shingle set: 128-bit digest, size and extended prefix in hash order.

        A set has no matches if more than ``spare`` of its prefix tokens appear in no other prefix.
        """
        fields = "digest_high bigint, digest_low bigint, size bigint, spare bigint"
        return map_texts(text, self._outlines, f"{fields}, prefix array<bigint>")

    def full_set(self, text: Column) -> Column:
        """Return a text's ``shingles`` and their ``prefixes`` under each hash ordering."""
        return map_texts(
            text, self._sets, "shingles array<bigint>, prefixes array<array<int>>"
        )

    def reach(self, size: Column, n_skipped: Column) -> Column:
        """Return the maximum size of a match sharing none of a set's first ``n_skipped`` tokens."""
        numerator = 100 * size - (100 + self.percent) * n_skipped
        return call_function("div", numerator, lit(self.percent))

    def in_prefix(self, size: Column, n_skipped: Column) -> Column:
        """Check whether a set can match without sharing any of its first ``n_skipped`` tokens."""
        return 100 * (size - n_skipped) >= self.percent * size

    def _least_overlap(self, size: int) -> int:
        return -(-size * self.percent // 100)

    def _prefix_hits(self, size: int) -> int:
        """Return the prefix overlap n: matches share n tokens in prefixes extended by n - 1."""
        return -(-self._least_overlap(size) // 6)

    def _outlines(self, texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, self.shingle_words)
        digests = b"".join(
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
        )
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        sizes = np.fromiter(map(len, sets), np.int64)
        min_match_sizes = self._least_overlap(sizes)
        prefix_lengths = sizes - min_match_sizes + self._prefix_hits(sizes)
        return struct_array(
            digest_high=high,
            digest_low=low,
            size=sizes,
            spare=prefix_lengths - self._prefix_hits(min_match_sizes),
            prefix=list_array(
                [shingles[:n] for shingles, n in zip(sets, prefix_lengths)], np.int64
            ),
        )

    def _sets(self, texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, self.shingle_words)
        prefixes = []
        for shingles in sets:
            prefix_length = len(shingles) - self._least_overlap(len(shingles)) + 1
            for seed in range(self.hash_orders):
                prefixes.append(
                    np.sort(mix64(shingles + np.uint64(seed)))[:prefix_length]
                )
        # The low 32 bits suffice: a hash collision only adds a candidate pair to verify.
        prefix_offsets = np.arange(len(sets) + 1, dtype=np.int32) * self.hash_orders
        return struct_array(
            shingles=list_array(sets, np.int64),
            prefixes=pa.ListArray.from_arrays(
                prefix_offsets, list_array(prefixes, np.int32)
            ),
        )


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    tokens = tokenize(pc.ascii_lower(texts))
    word_hashes = hash_strings(tokens.distinct)[tokens.codes]
    # Zero-pad each text so shingles never span two texts and short texts still fill one shingle.
    padded = np.insert(word_hashes, np.repeat(tokens.offsets[1:], shingle_size), 0)
    hashes = np.zeros(max(len(padded) - shingle_size, 0), np.uint64)
    for offset in range(shingle_size):
        hashes = mix64(hashes + padded[offset : offset + len(hashes)])
    starts = tokens.offsets[:-1] + shingle_size * np.arange(len(texts))
    shingle_counts = np.maximum(tokens.counts - shingle_size + 1, tokens.counts > 0)
    return [
        _dedup_sorted(hashes[start : start + n])
        for start, n in zip(starts, shingle_counts)
    ]


def _dedup_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])

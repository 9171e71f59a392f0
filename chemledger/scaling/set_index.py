"""Set similarity search within one tile, probing an inverted index with the rarest features first."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chemledger.scaling.pairs import expand_index_ranges

_MAX_PAIRS_PER_CHUNK = 1 << 16
_SKETCH_WORDS = 4
# Widen bounds by this much so that floating-point error cannot prune a valid candidate.
_ROUNDING_TOLERANCE = 1e-6


class _EncodedSets:
    """Dictionary-encoded sets. Out-of-vocabulary features affect only sizes and sketches.

    ``members`` holds ``set * len(vocabulary) + code`` in ascending order. A sketch hashes a set
    into a bitmap, so the Hamming distance between two sketches is a lower bound on the size of the
    sets' symmetric difference.
    """

    def __init__(self, sets: pa.ListArray, vocabulary: pa.Array):
        features = sets.flatten().to_numpy()
        self.width = len(vocabulary)
        self.sizes = sets.value_lengths().to_numpy()
        set_ids = np.repeat(np.arange(len(sets)), self.sizes)
        self.sketches = np.zeros((_SKETCH_WORDS, len(sets)), np.uint64)
        bits = np.uint64(1) << (features & 63).astype(np.uint64)
        np.bitwise_or.at(
            self.sketches, ((features >> 6) % _SKETCH_WORDS, set_ids), bits
        )
        codes = pc.index_in(sets.flatten(), vocabulary).fill_null(-1).to_numpy()
        self.members = np.sort((set_ids * self.width + codes)[codes >= 0])
        offsets = np.searchsorted(self.members, np.arange(len(sets) + 1) * self.width)
        self.begin, self.end = offsets[:-1], offsets[1:]


class _InvertedIndex:
    """Posting lists per feature, sorted by set size and then the feature's position in the set."""

    def __init__(self, corpus: _EncodedSets, floor: float):
        set_ids, codes = np.divmod(corpus.members, corpus.width)
        positions = np.arange(len(set_ids)) - corpus.begin[set_ids]
        sizes = corpus.sizes[set_ids]
        prefix_idx = np.flatnonzero((sizes - positions) / sizes > floor)
        self._span = int(sizes.max()) + 1
        self._runs, run_idx = np.unique(
            (codes * self._span + sizes)[prefix_idx], return_inverse=True
        )
        keys = run_idx * self._span + positions[prefix_idx]
        order = np.argsort(keys)
        self._keys = keys[order]
        self._holders = set_ids[prefix_idx[order]]
        self._starts = np.searchsorted(
            self._keys, np.arange(len(self._runs)) * self._span
        )

    def rivals(
        self,
        codes: np.ndarray,
        sizes: np.ndarray,
        remaining: np.ndarray,
        thresholds: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate (query, set) indices from the posting list of each query's code.

        Both sets must have enough features remaining, from that code on, to exceed the threshold.
        """
        overlap_ratio = thresholds / (1 + thresholds)
        begin, end = (
            np.searchsorted(
                self._runs, codes * self._span + size.clip(0, self._span).astype(int)
            )
            for size in (thresholds * sizes, remaining / overlap_ratio - sizes + 2)
        )
        for query_idx, run_idx in _chunked_index_ranges(begin, end):
            size = self._runs[run_idx] % self._span
            min_overlap = np.ceil(
                overlap_ratio[query_idx] * (sizes[query_idx] + size)
                - _ROUNDING_TOLERANCE
            ).astype(int)
            stop = np.searchsorted(
                self._keys, run_idx * self._span + (size - min_overlap + 1).clip(0)
            )
            for row_idx, posting_idx in _chunked_index_ranges(
                self._starts[run_idx], stop
            ):
                yield query_idx[row_idx], self._holders[posting_idx]


def find_nearest_in_tile(
    query_sets: pa.ListArray,
    corpus_sets: pa.ListArray,
    thresholds: np.ndarray,
    places: range,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and Jaccard similarity of each query's best match above its threshold.

    The index is -1 if there is no such match. The search covers every set whose rarest shared
    feature is at one of the query positions in ``places``.
    """
    features, counts = np.unique(corpus_sets.flatten().to_numpy(), return_counts=True)
    vocabulary = pa.array(features[np.argsort(counts, kind="stable")])
    queries = _EncodedSets(query_sets, vocabulary)
    corpus = _EncodedSets(corpus_sets, vocabulary)
    index = _InvertedIndex(corpus, thresholds.min())
    match_idx = np.full(len(query_sets), -1)
    best_similarity = thresholds.copy()
    for position in places:
        remaining = queries.end - queries.begin - position
        active = np.flatnonzero(remaining / queries.sizes > best_similarity)
        if not len(active):
            break
        codes = queries.members[queries.begin[active] + position] % queries.width
        active = active[np.argsort(codes)]
        for probe_idx, set_idx in index.rivals(
            np.sort(codes),
            queries.sizes[active],
            remaining[active],
            best_similarity[active],
        ):
            query_idx = active[probe_idx]
            total_size = queries.sizes[query_idx] + corpus.sizes[set_idx]
            words = zip(queries.sketches, corpus.sketches)
            max_overlap = (
                total_size
                - sum(
                    np.bitwise_count(x[query_idx] ^ y[set_idx]).astype(int)
                    for x, y in words
                )
            ) // 2
            max_overlap = np.minimum(max_overlap, remaining[query_idx])
            can_improve = (
                max_overlap / (total_size - max_overlap) > best_similarity[query_idx]
            )
            query_idx, set_idx = query_idx[can_improve], set_idx[can_improve]
            overlap = _intersection_sizes(queries, query_idx, corpus, set_idx)
            similarity = overlap / (total_size[can_improve] - overlap)
            improved = similarity > best_similarity[query_idx]
            np.maximum.at(best_similarity, query_idx, similarity)
            improved &= similarity == best_similarity[query_idx]
            match_idx[query_idx[improved]] = set_idx[improved]
    return match_idx, best_similarity


def _intersection_sizes(
    queries: _EncodedSets,
    query_idx: np.ndarray,
    corpus: _EncodedSets,
    set_idx: np.ndarray,
) -> np.ndarray:
    counts = np.zeros(len(query_idx), np.int64)
    for pair_idx, member_idx in _chunked_index_ranges(
        queries.begin[query_idx], queries.end[query_idx]
    ):
        keys = (
            queries.members[member_idx] + (set_idx - query_idx)[pair_idx] * corpus.width
        )
        found = (
            corpus.members.take(np.searchsorted(corpus.members, keys), mode="clip")
            == keys
        )
        counts += np.bincount(pair_idx[found], minlength=len(query_idx))
    return counts


def _chunked_index_ranges(
    begin: np.ndarray, end: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the result of ``expand_index_ranges`` in chunks of bounded size."""
    chunk_ids = np.cumsum(end - begin) // _MAX_PAIRS_PER_CHUNK
    for low, high in pairwise(
        np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
    ):
        i, j = expand_index_ranges(begin[low:high], end[low:high])
        yield i + low, j

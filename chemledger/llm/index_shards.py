"""Inverted index shards: posting lists for a subset of documents, with MaxScore top-k retrieval."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Shard(NamedTuple):
    """An index shard stored as int32 arrays.

    Terms are numbered by descending frequency and documents by ascending id. The postings of term
    ``t`` span ``starts[t]`` to ``starts[t + 1]`` in ``docs`` and ``impacts``, and ``maxima[t]`` is
    its maximum impact.

    Two frequent terms a > b have the pair list at index a * (a - 1) / 2 + b, stored the same way in
    ``pair_impacts``. It holds both impacts of each document in the intersection of their posting
    lists, except documents dominated by another on both impacts. This Pareto frontier contains
    their joint maximum for any weights.
    """

    starts: np.ndarray
    docs: np.ndarray
    impacts: np.ndarray
    maxima: np.ndarray
    pair_starts: np.ndarray
    pair_impacts: np.ndarray

    @classmethod
    def of(
        cls,
        starts: np.ndarray,
        docs: np.ndarray,
        impacts: np.ndarray,
        n_paired_terms: int,
    ) -> Shard:
        """Build a shard with maximum impacts, and pair lists for the first ``n_paired_terms``."""
        n_paired_terms = min(n_paired_terms, len(starts) - 1)
        impact_matrix = np.zeros((docs.max() + 1, n_paired_terms), np.int32)
        lengths = [[0]]
        frontiers = [np.zeros((0, 2), np.int32)]
        for term in range(n_paired_terms):
            term_slice = slice(starts[term], starts[term + 1])
            impact_matrix[docs[term_slice], term] = impacts[term_slice]
            rows = impact_matrix[
                docs[term_slice][np.argsort(-impacts[term_slice])], : term + 1
            ]
            # In descending impact order, keep entries that raise the other term's running maximum.
            is_new_max = (
                np.diff(np.maximum.accumulate(rows[:, :term]), axis=0, prepend=0) > 0
            )
            other_terms, row_indices = np.nonzero(is_new_max.T)
            lengths.append(np.bincount(other_terms, minlength=term))
            frontiers.append(
                np.column_stack(
                    [rows[row_indices, term], rows[row_indices, other_terms]]
                )
            )
        maxima = np.maximum.reduceat(impacts, starts[:-1])
        pair_lists = (
            np.cumsum(np.concatenate(lengths)),
            np.concatenate(frontiers).ravel(),
        )
        return cls(
            *(
                np.asarray(a, np.int32)
                for a in (starts, docs, impacts, maxima, *pair_lists)
            )
        )

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted documents that contain ``term``, and its impact in each."""
        term_slice = slice(self.starts[term], self.starts[term + 1])
        return self.docs[term_slice], self.impacts[term_slice]

    def ceilings(self, terms: Sequence[int], weights: Sequence[int]) -> list[int]:
        """Return an upper bound on the score contribution of the first n terms, for each n from 0.

        Each bound is the minimum-cost cover of those terms by single terms and adjacent pairs.
        """
        term_bounds = [
            weight * int(self.maxima[term]) for term, weight in zip(terms, weights)
        ]
        upper_bounds = [0]
        for n, bound in enumerate(term_bounds):
            upper_bounds.append(upper_bounds[n] + bound)
            pair = slice(n - 1, n + 1)
            if (
                n
                and (joint_max := self._joint_maximum(terms[pair], weights[pair]))
                is not None
            ):
                upper_bounds[-1] = min(
                    upper_bounds[-1],
                    upper_bounds[n - 1] + max(joint_max, *term_bounds[pair]),
                )
        return upper_bounds

    def top(
        self,
        n_docs: int,
        terms: np.ndarray,
        weights: np.ndarray,
        k: int,
        threshold: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` documents that reach a positive ``threshold``, and their scores.

        Posting lists are scanned in full, highest maximum score first, as long as an unseen
        document could still reach the threshold from the remaining lists. The non-essential lists
        are only probed for the remaining candidates. The threshold rises with the scores found.
        """
        order = np.argsort(weights * self.maxima[terms])
        terms = terms[order].tolist()
        weights = weights[order]
        upper_bounds = self.ceilings(terms, weights.tolist())
        n_remaining = len(terms)
        scores = np.zeros(n_docs, np.int64)
        while upper_bounds[n_remaining] >= threshold:
            n_remaining -= 1
            docs, impacts = self.postings(terms[n_remaining])
            scores[docs] = updated_scores = (
                scores[docs] + weights[n_remaining] * impacts
            )
            threshold = max(threshold, kth_largest(updated_scores, k))
        candidates = np.flatnonzero(
            scores >= threshold - upper_bounds[n_remaining]
        ).astype(np.int32)
        scores = scores[candidates]
        while n_remaining and len(candidates):
            n_remaining -= 1
            docs, impacts = self.postings(terms[n_remaining])
            positions = docs[:-1].searchsorted(candidates)
            scores += (
                weights[n_remaining]
                * impacts[positions]
                * (docs[positions] == candidates)
            )
            threshold = max(threshold, kth_largest(scores, k))
            is_competitive = scores >= threshold - upper_bounds[n_remaining]
            candidates = candidates[is_competitive]
            scores = scores[is_competitive]
        top_indices = np.argsort(-scores, kind="stable")[:k]
        return candidates[top_indices], scores[top_indices]

    def _joint_maximum(
        self, terms: Sequence[int], weights: Sequence[int]
    ) -> int | None:
        """Return two terms' maximum score where they co-occur, or None without a pair list."""
        (b, weight_b), (a, weight_a) = sorted(zip(terms, weights))
        pair_index = a * (a - 1) // 2 + b
        if pair_index + 1 >= len(self.pair_starts):
            return None
        start, end = self.pair_starts[pair_index : pair_index + 2].tolist()
        impacts = self.pair_impacts[2 * start : 2 * end].tolist()
        return max(
            (weight_a * x + weight_b * y for x, y in zip(impacts[::2], impacts[1::2])),
            default=0,
        )


def kth_largest(scores: np.ndarray, k: int) -> int:
    """Return the k-th largest score, or 0 if there are fewer than ``k`` scores."""
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0

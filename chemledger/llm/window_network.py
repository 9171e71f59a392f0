"""A small neural network that predicts a masked token from its left and right context.

Context embeddings pass through one tanh layer. The output is a hierarchical softmax (Morin and
Bengio, 2005) over a tree with one leaf per vocabulary token. Each internal node (fork) has prior
log-odds from its subtree counts, which the context adjusts. Probabilities are therefore exactly
normalized, and rare tokens are predicted from context in the same way as frequent ones.

Tokens are identified by frequency rank. The weights have a fixed size regardless of the vocabulary:
frequent tokens and their internal nodes have dedicated vectors, and the rest share hash buckets.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from chemledger.llm.batches import mix64

# Logit for a node with only one possible branch.
_SATURATION_LOGIT = 40


class TreePaths(NamedTuple):
    """The internal nodes on the paths to a batch of leaves, with one row per leaf.

    ``turns`` is 1 for a right branch and -1 for a left branch. ``odds`` is the log ratio of a
    node's right and left subtree counts. Short paths are padded with right branches of probability 1.
    """

    forks: np.ndarray
    turns: np.ndarray
    odds: np.ndarray


@dataclass(frozen=True)
class RankTree:
    """A binary tree over 1-based ranks that branches on a rank's bit length, then on its bits.

    This gives frequent tokens short paths. ``totals[i]`` is the cumulative count of the ranks below
    ``edges[i]``, and all ranks between two edges have the same count.
    """

    edges: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, n_tokens: np.ndarray) -> RankTree:
        """Build a tree from descending counts and the tokens per count, plus an ``unseen`` leaf."""
        counts = np.append(counts, 1)
        n_tokens = np.append(n_tokens, 1)
        return cls(
            np.cumsum(np.append(1, n_tokens)),
            np.cumsum(np.append(0, counts * n_tokens)),
        )

    @property
    def unseen(self) -> int:
        """The last rank, reserved for out-of-vocabulary tokens."""
        return int(self.edges[-1]) - 1

    def paths(
        self, ranks: np.ndarray, id_fn: Callable[[np.ndarray], np.ndarray]
    ) -> TreePaths:
        """Return the tree paths to the given ranks.

        A node's id is ``id_fn`` applied to the first rank in its right subtree, or to 0 for padding.
        Adjacent inputs reuse the computation for shared nodes, so sorted ranks are faster.
        """
        levels = np.frexp(ranks)[1].astype(np.int64) - 1
        bits = np.arange(levels.max())[:, None]
        within_level = ((ranks >> bits | 1) << bits) * (bits < levels)
        bits = np.arange((self.unseen.bit_length() - 1).bit_length())[:, None]
        nodes = np.concatenate(
            [within_level, 1 << np.minimum((levels >> bits | 1) << bits, 62)]
        )
        nodes[nodes > self.unseen] = 0
        flat = nodes.ravel()
        run_starts = np.flatnonzero(np.append(True, flat[1:] != flat[:-1])[: len(flat)])
        run_values = flat[run_starts]
        run_lengths = np.diff(run_starts, append=len(flat))
        node_ids, log_odds = (
            f(run_values).repeat(run_lengths).reshape(nodes.shape)
            for f in (id_fn, self._odds)
        )
        return TreePaths(
            node_ids.T, (np.float32(2) * (ranks >= nodes) - 1).T, log_odds.T
        )

    def _odds(self, nodes: np.ndarray) -> np.ndarray:
        """Compute each node's prior log-odds from its subtree counts.

        A node's lowest set bit gives its span. Nodes between levels use their level's lowest set bit.
        """
        span = nodes & -nodes
        level = np.frexp(nodes)[1] - 1
        factor = np.exp2(level & -level)
        low = np.where(span == nodes, nodes / factor, nodes - span)
        high = np.where(span == nodes, nodes * factor, nodes + span)
        cumulative_counts = np.interp(
            np.stack([low, nodes, high]), self.edges, self.totals
        )
        left, right = np.maximum(np.diff(cumulative_counts, axis=0), 1)
        return np.where(nodes > 0, np.log(right / left), _SATURATION_LOGIT).astype(
            np.float32
        )


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture. Its weights stack embeddings, node vectors and the hidden layer.

    ``context`` holds the weight ``rows`` of each token's context, and ``paths`` those of its nodes.
    """

    n_rows: int = 1 << 15
    radius: int = 2
    width: int = 16

    def rows(self, ids: np.ndarray) -> np.ndarray:
        """Map each token rank or internal node to the row index of its vector."""
        n_dedicated = self.n_rows // 2
        buckets = mix64(ids.astype(np.uint64)) % np.uint64(self.n_rows - n_dedicated)
        rows = np.where(ids < n_dedicated, ids, n_dedicated + buckets.astype(np.int64))
        return rows.astype(np.min_scalar_type(self.n_rows))

    def initial_weights(self) -> np.ndarray:
        """Return initial weights that predict the unigram distribution for any context."""
        rng = np.random.default_rng(0)
        fan_in = 2 * self.radius * self.width
        layers = (
            rng.normal(0, 0.1, (self.n_rows, self.width)),
            np.zeros((self.n_rows, self.width)),
            rng.normal(0, fan_in**-0.5, (fan_in, self.width)),
        )
        return np.concatenate(layers, dtype=np.float32)

    def log_probabilities(
        self, weights: np.ndarray, context: np.ndarray, paths: TreePaths
    ) -> np.ndarray:
        """Return log P(token | context) for each token."""
        *_, margins = self._forward(weights, context, paths)
        return np.minimum(margins, 0).sum(1) - np.log(
            (1 + np.exp(-np.abs(margins))).prod(1)
        )

    def gradient(
        self, weights: np.ndarray, context: np.ndarray, paths: TreePaths
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse gradient of the summed ``log_probabilities`` as (rows, values)."""
        w_hidden = weights[2 * self.n_rows :]
        inputs, hidden, node_vectors, margins = self._forward(weights, context, paths)
        d_logits = paths.turns / (1 + np.exp(np.minimum(margins, _SATURATION_LOGIT)))
        d_hidden = np.einsum("nf,nfw->nw", d_logits, node_vectors) * (
            1 - hidden * hidden
        )
        non_padding = np.nonzero(paths.odds < _SATURATION_LOGIT)
        layers = (
            _sum_by_row(
                context.ravel(), (d_hidden @ w_hidden.T).reshape(-1, self.width).T
            ),
            _sum_by_row(
                paths.forks[non_padding],
                d_logits[non_padding] * hidden.T.take(non_padding[0], 1),
            ),
            (np.arange(len(w_hidden)), inputs.T @ d_hidden),
        )
        rows = [rows + layer * self.n_rows for layer, (rows, _) in enumerate(layers)]
        return np.concatenate(rows), np.concatenate([grads for _, grads in layers])

    def _forward(
        self, weights: np.ndarray, context: np.ndarray, paths: TreePaths
    ) -> tuple:
        inputs = weights.take(context, 0).reshape(len(context), -1)
        hidden = np.tanh(inputs @ weights[2 * self.n_rows :])
        node_vectors = weights[self.n_rows :].take(paths.forks, 0)
        logits = np.einsum("nfw,nw->nf", node_vectors, hidden) + paths.odds
        return inputs, hidden, node_vectors, paths.turns * logits


def _sum_by_row(rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_used = np.bincount(rows) > 0
    group_ids = (np.cumsum(is_used) - 1).take(rows)
    sums = np.array(
        [np.bincount(group_ids, column) for column in columns], columns.dtype
    )
    return np.flatnonzero(is_used), sums.T.copy()

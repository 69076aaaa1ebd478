"""Gradient-boosted regression trees for a yes-or-no target, in NumPy.

Small enough to fit on a bounded sample in seconds, and quick to apply to all rows of an
Arrow batch at once. Trees are complete: a node that cannot be split sends all rows left.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """``features`` and ``edges`` hold inner nodes level by level, a row per tree."""

    depth: int = 4
    rounds: int = 40
    rate: float = 0.3
    start: float = 0.0
    features: list[np.ndarray] = field(default_factory=list)
    edges: list[np.ndarray] = field(default_factory=list)
    leaves: list[np.ndarray] = field(default_factory=list)

    def fit(self, rows: np.ndarray, truth: np.ndarray) -> BoostedTrees:
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in rows.T]
        binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T, strict=True)], axis=1)
        share = np.clip(truth.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        score = np.full(len(rows), self.start)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-score))
            score += self._grow(binned, cuts, truth - p, p * (1 - p))
        return self

    def _grow(self, binned: np.ndarray, cuts: list[np.ndarray], gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
        features, edges = np.zeros(2 ** self.depth - 1, int), np.full(2 ** self.depth - 1, np.inf)
        at = np.zeros(len(binned), int)
        for node in range(len(features)):
            inside = np.flatnonzero(at == node)
            best = 1e-6
            right = np.zeros(len(inside), bool)
            for j, cut in enumerate(cuts):
                if not len(cut) or len(inside) < 20:
                    continue
                g = np.cumsum(np.bincount(binned[inside, j], gradient[inside], len(cut) + 1))
                h = np.cumsum(np.bincount(binned[inside, j], weight[inside], len(cut) + 1))
                gain = (g ** 2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1))[:-1]
                if gain.max() > best:
                    k = int(gain.argmax())
                    best, features[node], edges[node] = gain[k], j, cut[k]
                    right = binned[inside, j] > k
            at[inside] = 2 * node + 1 + right
        at -= len(features)
        size = 2 ** self.depth
        leaves = self.rate * np.bincount(at, gradient, size) / (np.bincount(at, weight, size) + 1)
        self.features.append(features)
        self.edges.append(edges)
        self.leaves.append(leaves)
        return leaves[at]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        score, every = np.full(len(rows), self.start), np.arange(len(rows))
        for features, edges, leaves in zip(self.features, self.edges, self.leaves, strict=True):
            at = np.zeros(len(rows), int)
            for _ in range(self.depth):
                at = 2 * at + 1 + (rows[every, features[at]] > edges[at])
            score += leaves[at - len(features)]
        return score

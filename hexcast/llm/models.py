"""Small models, fitted with numpy on bounded samples of labelled rows."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, rounds: int = 15) -> np.ndarray:
    """Weights of a logistic regression, the intercept last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = sigmoid(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (y - p) - penalty * w)
        w += step
        if np.abs(step).max(initial=0) < 1e-6:
            break
    return w


def logistic(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return sigmoid(x @ w[:-1] + w[-1])


class BoostedTrees:
    """Gradient-boosted trees of one depth for a 0/1 label, held as flat node arrays.

    Node i of a tree has the children 2i + 1 and 2i + 2.  A feature with direction +1 or -1
    can only raise or only lower the score: splits the other way are refused, and the middle
    of a split's two values bounds what stands below it.
    """

    def __init__(self, directions: list[int], trees: int = 40, depth: int = 3, bins: int = 32, rate: float = 0.3, least: float = 5.0):
        self.directions, self.depth, self.bins, self.rate, self.least, self.trees = directions, depth, bins, rate, least, trees
        inner = 2**depth - 1
        self.feature = np.zeros((trees, inner), np.int64)
        self.threshold = np.full((trees, inner), np.inf)
        self.value = np.zeros((trees, inner + 1))
        self.base = 0.0

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins + 1)[1:-1])) for c in x.T]
        binned = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)], axis=1)
        score = np.full(len(y), self.base)
        for tree in range(self.trees):
            p = sigmoid(score)
            self._grow(tree, binned, cuts, y - p, p * (1 - p) + 1e-9)
            score += self._leaf_values(tree, x)
        return self

    def _grow(self, tree: int, binned: np.ndarray, cuts: list[np.ndarray], g: np.ndarray, h: np.ndarray) -> None:
        node = np.zeros(len(g), np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for i in range(2**self.depth - 1):
            rows = np.flatnonzero(node == i)
            low, high = bounds[i]
            best = (1e-6, None)
            for f, direction in enumerate(self.directions):
                at = binned[rows, f]
                gs, hs = (np.cumsum(np.bincount(at, v[rows], len(cuts[f]) + 1)) for v in (g, h))
                left, right = (np.clip(a / (b + 1), low, high) for a, b in ((gs[:-1], hs[:-1]), (gs[-1] - gs[:-1], hs[-1] - hs[:-1])))
                whole = np.clip(gs[-1] / (hs[-1] + 1), low, high)
                gain = sum(2 * v * a - v * v * (b + 1) for v, a, b in ((left, gs[:-1], hs[:-1]), (right, gs[-1] - gs[:-1], hs[-1] - hs[:-1])))
                gain = gain - (2 * whole * gs[-1] - whole * whole * (hs[-1] + 1))
                gain[(direction * (right - left) < 0) | (hs[:-1] < self.least / 20) | (hs[-1] - hs[:-1] < self.least / 20)] = 0
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], (f, k, (left[k] + right[k]) / 2))
            if best[1] is None:
                node[rows] = 2 * i + 1
                bounds[2 * i + 1] = bounds[2 * i + 2] = (low, high)
                continue
            f, k, middle = best[1]
            self.feature[tree, i], self.threshold[tree, i] = f, cuts[f][k]
            node[rows] = 2 * i + 1 + (binned[rows, f] > k)
            up = self.directions[f]
            bounds[2 * i + 1] = (middle if up < 0 else low, middle if up > 0 else high)
            bounds[2 * i + 2] = (middle if up > 0 else low, middle if up < 0 else high)
        for leaf in range(2**self.depth):
            rows = node == 2**self.depth - 1 + leaf
            self.value[tree, leaf] = self.rate * np.clip(g[rows].sum() / (h[rows].sum() + 1), *bounds[2**self.depth - 1 + leaf])

    def _leaf_values(self, tree: int, x: np.ndarray) -> np.ndarray:
        node, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[rows, self.feature[tree, node]] > self.threshold[tree, node])
        return self.value[tree, node - (2**self.depth - 1)]

    def predict(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.base + sum(self._leaf_values(t, x) for t in range(self.trees)))

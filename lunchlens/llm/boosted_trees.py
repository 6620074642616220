"""Small gradient-boosted trees for yes-or-no labels, kept as flat numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class BoostedTrees:
    """All trees have the same depth; node ``k`` has the children ``2k + 1`` and ``2k + 2``."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # goes right where the feature is above it
    leaf: np.ndarray  # trees x leaves, added up to the log-odds
    start: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total, inner = np.full(len(x), self.start), self.feature.shape[1]
        rows = np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(x)))


def fit_trees(
    x: np.ndarray, y: np.ndarray, monotonic: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, ridge: float = 5.0
) -> BoostedTrees:
    """Fit by second-order boosting of the logistic loss over binned features.

    ``monotonic`` has 1 for features that may only raise the probability, -1 for those that may
    only lower it and 0 for the others. A split against its sign is not taken, and the two sides
    keep their leaves apart at the middle of their values, so the whole model is monotonic.
    """
    rate_of_yes = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    start = float(np.log(rate_of_yes / (1 - rate_of_yes)))
    inner, leaves = 2**depth - 1, 2**depth
    model = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves)), start)
    if not len(y):
        return model
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T, strict=True)])
    score = np.full(len(y), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = y - p, p * (1 - p)
        node, low, high = np.zeros(len(y), np.int64), np.full(inner + leaves, -np.inf), np.full(inner + leaves, np.inf)
        for k in range(inner):
            here = np.flatnonzero(node == k)
            low[2 * k + 1 : 2 * k + 3], high[2 * k + 1 : 2 * k + 3] = low[k], high[k]
            best = 1e-6
            all_slope, all_curve = slope[here].sum(), curve[here].sum()
            for f, c in enumerate(cuts):
                left_slope = np.cumsum(np.bincount(binned[f, here], slope[here], len(c) + 1))[:-1]
                left_curve = np.cumsum(np.bincount(binned[f, here], curve[here], len(c) + 1))[:-1]
                right_slope, right_curve = all_slope - left_slope, all_curve - left_curve
                left, right = left_slope / (left_curve + ridge), right_slope / (right_curve + ridge)
                gain = left * left_slope + right * right_slope - all_slope**2 / (all_curve + ridge)
                gain[(right - left) * monotonic[f] < 0] = 0
                if len(c) and gain.max() > best:
                    at = int(gain.argmax())
                    best = gain[at]
                    model.feature[t, k], model.threshold[t, k] = f, c[at]
                    if monotonic[f]:
                        middle = np.clip((left[at] + right[at]) / 2, low[k], high[k])
                        below, above = (2 * k + 1, 2 * k + 2)[:: int(monotonic[f])]
                        low[2 * k + 1 : 2 * k + 3], high[2 * k + 1 : 2 * k + 3] = low[k], high[k]
                        high[below] = low[above] = middle
                    else:
                        low[2 * k + 1 : 2 * k + 3], high[2 * k + 1 : 2 * k + 3] = low[k], high[k]
            node[here] = 2 * k + 1 + (x[here, model.feature[t, k]] > model.threshold[t, k])
        sums, curves = np.bincount(node - inner, slope, leaves), np.bincount(node - inner, curve, leaves)
        model.leaf[t] = rate * np.clip(sums / (curves + ridge), low[inner:], high[inner:])
        score += model.leaf[t][node - inner]
    return model

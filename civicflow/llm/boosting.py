"""A small gradient-boosted tree classifier with monotonic constraints, kept as flat
node arrays so that a batch is scored without a loop over rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    """Trees of one depth as arrays of shape (trees, nodes); node k has children 2k+1, 2k+2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of ``x``."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            at = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                at = 2 * at + 1 + (x[rows, feature[at]] > threshold[at])
            total += value[at]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, monotone: list[int], trees: int = 60, depth: int = 3, rate: float = 0.2,
        bins: int = 64, ridge: float = 1.0) -> Forest:
    """Fit logistic loss. ``monotone`` has -1 or 1 for a feature whose rise may only
    lower or raise the score, else 0."""
    nodes = 2 ** (depth + 1) - 1
    feature, threshold, value = np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf), np.zeros((trees, nodes))
    mean = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    base = float(np.log(mean / (1 - mean)))
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else np.zeros(1) for c in x.T]
    binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T)], 1) if len(x) else x.astype(int)
    total = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        at = np.zeros(len(y), np.int64)
        limits = {0: (-np.inf, np.inf)}
        for node in range(nodes):
            low, high = limits[node]
            own = np.flatnonzero(at == node)
            s, b = slope[own].sum(), bend[own].sum() + ridge
            value[t, node] = np.clip(s / b, low, high) * rate
            if node >= 2**depth - 1:
                continue
            limits[2 * node + 1] = limits[2 * node + 2] = (low, high)
            best = (1e-6, None)
            for f, sign in enumerate(monotone):
                left_s = np.cumsum(np.bincount(binned[own, f], slope[own], len(cuts[f]) + 1))[:-1]
                left_b = np.cumsum(np.bincount(binned[own, f], bend[own], len(cuts[f]) + 1))[:-1]
                right_s, right_b = s - left_s, b - ridge - left_b
                left, right = np.clip(left_s / (left_b + ridge), low, high), np.clip(right_s / (right_b + ridge), low, high)
                gain = left * left_s - left**2 * (left_b + ridge) / 2 + right * right_s - right**2 * (right_b + ridge) / 2
                gain = gain - np.clip(s / b, low, high) * s + np.clip(s / b, low, high) ** 2 * b / 2
                gain[(left_b < 1e-3) | (right_b < 1e-3) | (sign * (right - left) < 0)] = 0
                cut = int(gain.argmax())
                if gain[cut] > best[0]:
                    best = (gain[cut], (f, cut, float(left[cut]), float(right[cut]), sign))
            if best[1]:
                f, cut, left, right, sign = best[1]
                feature[t, node], threshold[t, node] = f, cuts[f][cut]
                at[own] = 2 * node + 1 + (binned[own, f] > cut)
                middle = (left + right) / 2
                if sign > 0:
                    limits[2 * node + 1], limits[2 * node + 2] = (low, middle), (middle, high)
                elif sign < 0:
                    limits[2 * node + 1], limits[2 * node + 2] = (middle, high), (low, middle)
            else:
                at[own] = 2 * node + 1  # an infinite threshold sends every row left
        total += value[t, at]
    return Forest(feature, threshold, value, depth, base)

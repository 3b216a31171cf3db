"""Small gradient-boosted trees, fitted on a bounded sample and applied as column expressions."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import when

_BINS = 64
_L2_PENALTY = 1.0
_MIN_LEAF_ROWS = 3
_LEARNING_RATE = 0.3
_SEED = 7


@dataclass(frozen=True)
class Tree:
    """A leaf with a `value`, or a split that routes rows with `feature <= threshold` to `low`."""

    value: float = 0.0
    feature: int | None = None
    threshold: float = 0.0
    low: Self | None = None
    high: Self | None = None

    def predict(self, x: np.ndarray) -> np.ndarray:
        if self.feature is None:
            return np.full(len(x), self.value)
        is_low = x[:, self.feature] <= self.threshold
        return np.where(is_low, self.low.predict(x), self.high.predict(x))

    def column(self, features: list[Column]) -> Column | float:
        if self.feature is None:
            return self.value
        is_low = features[self.feature] <= self.threshold
        return when(is_low, self.low.column(features)).otherwise(
            self.high.column(features)
        )


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def prior_margin(y: np.ndarray) -> float:
    """Return the log-odds of label 1, smoothed to stay finite for single-class or empty input."""
    return float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))


def fit_boosted_trees(
    x: np.ndarray, y: np.ndarray, count: int, depth: int, feature_share: float
) -> list[Tree]:
    """Fit an intercept and `count` trees whose sum estimates the log-odds of `y`.

    Each tree is a Newton step on the logistic loss and subsamples `feature_share` of the features,
    so that the ensemble does not depend on just one of several equally predictive features.
    """
    trees = [Tree(prior_margin(y))]
    if len(np.unique(y)) < 2:
        return trees
    bin_edges = [_cut_points(column, y) for column in x.T]
    bins = np.stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, x.T, strict=True)
        ]
    )
    margin = trees[0].predict(x)
    rng = np.random.default_rng(_SEED)
    for _ in range(count):
        prob = sigmoid(margin)
        sampled_features = np.sort(
            rng.permutation(len(bin_edges))[
                : max(1, round(feature_share * len(bin_edges)))
            ]
        )
        builder = _TreeBuilder(x, bins, sampled_features, y - prob, prob * (1 - prob))
        trees.append(builder.grow(np.arange(len(y)), depth))
        margin += trees[-1].predict(x)
    return trees


def _cut_points(values: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return per-class quantiles as bin edges, so the minority class gets an equal number of bins."""
    quantiles = np.linspace(0, 1, _BINS // 2 - 1)
    return np.unique(
        [np.quantile(values[y == label], quantiles, method="lower") for label in (0, 1)]
    )


@dataclass(frozen=True)
class _TreeBuilder:
    x: np.ndarray
    bins: np.ndarray
    usable: np.ndarray
    residual: np.ndarray
    curvature: np.ndarray

    def grow(self, rows: np.ndarray, depth: int) -> Tree:
        weights = (self.residual[rows], self.curvature[rows], None)
        leaf = Tree(
            float(_LEARNING_RATE * weights[0].sum() / (weights[1].sum() + _L2_PENALTY))
        )
        if depth == 0:
            return leaf
        binned = [self.bins[feature][rows] for feature in self.usable]
        low_sums = np.array(
            [[np.bincount(b, w, _BINS) for b in binned] for w in weights]
        ).cumsum(axis=2)
        high_sums = low_sums[:, :, -1:] - low_sums
        gain = (
            _structure_score(low_sums)
            + _structure_score(high_sums)
            - _structure_score(low_sums + high_sums)
        )
        gain[np.minimum(low_sums[2], high_sums[2]) < _MIN_LEAF_ROWS] = 0
        feature_idx, split_bin = np.unravel_index(gain.argmax(), gain.shape)
        if gain[feature_idx, split_bin] <= 1e-6:
            return leaf
        feature = int(self.usable[feature_idx])
        is_low = binned[feature_idx] <= split_bin
        low_rows, high_rows = rows[is_low], rows[~is_low]
        threshold = (
            float(self.x[low_rows, feature].max() + self.x[high_rows, feature].min())
            / 2
        )
        return Tree(
            0.0,
            feature,
            threshold,
            self.grow(low_rows, depth - 1),
            self.grow(high_rows, depth - 1),
        )


def _structure_score(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)

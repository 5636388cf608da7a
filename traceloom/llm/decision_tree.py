"""A binary decision tree on numeric features, grown greedily by Gini impurity."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Tree:
    """A leaf that predicts `verdict`, or a split that routes values <= `threshold` to `low`."""

    verdict: bool = False
    feature: int | None = None
    threshold: float = 0.0
    low: "Tree | None" = None
    high: "Tree | None" = None

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
    ) -> "Tree":
        """Fit a tree. Tied splits use the lowest feature index, and tied leaves predict False."""
        leaf = cls(bool(2 * labels.sum() > len(labels)))
        if max_depth == 0 or labels.all() or not labels.any():
            return leaf
        impurity, feature, threshold = min(
            (impurity, feature, threshold)
            for feature, values in enumerate(features.T)
            for impurity, threshold in [_find_best_split(values, labels, min_leaf)]
        )
        if impurity == np.inf:
            return leaf
        is_low = features[:, feature] <= threshold
        low, high = (
            cls.fit(features[mask], labels[mask], max_depth - 1, min_leaf)
            for mask in (is_low, ~is_low)
        )
        return low if low == high else cls(False, feature, threshold, low, high)

    def predict(self, features: np.ndarray) -> np.ndarray:
        predictions = np.full(len(features), self.verdict)
        if self.feature is not None and len(features):
            is_low = features[:, self.feature] <= self.threshold
            predictions[is_low] = self.low.predict(features[is_low])
            predictions[~is_low] = self.high.predict(features[~is_low])
        return predictions


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    """Return the impurity and threshold of the best split on a single feature."""
    order = np.argsort(values)
    values = values[order]
    n_pos_low = np.cumsum(labels[order])[:-1]
    n_low = np.arange(1, len(values))
    n_high = len(values) - n_low
    n_pos_high = labels.sum() - n_pos_low
    impurity = n_pos_low * (1 - n_pos_low / n_low) + n_pos_high * (
        1 - n_pos_high / n_high
    )
    impurity[(values[1:] == values[:-1]) | (np.minimum(n_low, n_high) < min_leaf)] = (
        np.inf
    )
    best_index = np.argmin(impurity)
    return (
        float(impurity[best_index]),
        float(values[best_index] + values[best_index + 1]) / 2,
    )

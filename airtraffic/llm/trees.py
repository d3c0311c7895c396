"""Lightweight models for small labelled datasets: a decision tree, gradient-boosted trees and isotonic calibration.

The models are plain arrays and tuples, so a task can score the feature arrays it has just computed without converting
them to rows.
"""

from dataclasses import dataclass

import numpy as np

MAX_BINS = 64
MIN_GAIN = 1e-9


@dataclass(frozen=True)
class Tree:
    """A leaf with a `value`, or a split node that routes rows to `low` if their `feature` is at most `threshold`."""

    value: float
    feature: int = 0
    threshold: float = 0.0
    low: "Tree | None" = None
    high: "Tree | None" = None

    def predict(self, features: np.ndarray) -> np.ndarray:
        if self.low is None:
            return np.full(len(features), self.value)
        is_low = features[:, self.feature] <= self.threshold
        return np.where(is_low, self.low.predict(features), self.high.predict(features))


class TreeBuilder:
    """Histogram-based tree builder for one feature matrix, with at most `MAX_BINS` bins per feature."""

    def __init__(
        self, features: np.ndarray, min_leaf_rows: int = 1, ridge: float = 1e-9
    ) -> None:
        self.min_leaf_rows = min_leaf_rows
        self.ridge = ridge
        self.thresholds = [_compute_bin_thresholds(column) for column in features.T]
        bins = [
            np.searchsorted(thresholds, column)
            for thresholds, column in zip(self.thresholds, features.T)
        ]
        self.cells = np.column_stack(bins) + MAX_BINS * np.arange(features.shape[1])

    def grow(
        self,
        targets: np.ndarray,
        weights: np.ndarray,
        depth: int,
        row_indices: np.ndarray | None = None,
    ) -> Tree:
        """Grow a tree in which each leaf value is the sum of its targets divided by the sum of its weights.

        Labels and unit weights give a Gini tree; residuals and Hessians give a Newton boosting step.
        """
        row_indices = np.arange(len(targets)) if row_indices is None else row_indices
        target_sum = targets[row_indices].sum()
        weight_sum = weights[row_indices].sum() + self.ridge
        if not depth or len(row_indices) < 2 * self.min_leaf_rows:
            return Tree(target_sum / weight_sum)
        bin_ids = self.cells[row_indices]
        num_features = self.cells.shape[1]
        low_target, low_weight, low_count = (
            np.bincount(bin_ids.ravel(), values, MAX_BINS * num_features)
            .reshape(num_features, MAX_BINS)
            .cumsum(axis=1)
            .ravel()
            for values in (
                targets[row_indices].repeat(num_features),
                weights[row_indices].repeat(num_features),
                None,
            )
        )
        valid_splits = np.flatnonzero(
            np.minimum(low_count, len(row_indices) - low_count) >= self.min_leaf_rows
        )
        low_target = low_target[valid_splits]
        low_weight = low_weight[valid_splits]
        scores = low_target**2 / (low_weight + self.ridge) + (
            target_sum - low_target
        ) ** 2 / (weight_sum - low_weight)
        if scores.max(initial=0) < target_sum**2 / weight_sum + MIN_GAIN:
            return Tree(target_sum / weight_sum)
        best_split = valid_splits[scores.argmax()]
        feature, split_bin = divmod(int(best_split), MAX_BINS)
        is_low = bin_ids[:, feature] <= best_split
        low, high = (
            self.grow(targets, weights, depth - 1, row_indices[mask])
            for mask in (is_low, ~is_low)
        )
        return Tree(
            target_sum / weight_sum,
            feature,
            self.thresholds[feature][split_bin],
            low,
            high,
        )


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    return (
        midpoints
        if len(midpoints) < MAX_BINS
        else np.quantile(midpoints, np.linspace(0, 1, MAX_BINS - 1), method="nearest")
    )


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, trees: int, depth: int, rate: float
) -> list[Tree]:
    """Fit gradient-boosted trees with logistic loss. Their predictions sum to the log-odds of the positive class."""
    builder = TreeBuilder(features, min_leaf_rows=max(2, len(labels) // 500), ridge=1.0)
    ensemble = [Tree(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))]
    margins = np.zeros(len(labels))
    for _ in range(trees):
        margins += ensemble[-1].predict(features)
        probabilities = 1 / (1 + np.exp(-margins))
        ensemble.append(
            builder.grow(
                rate * (labels - probabilities),
                probabilities * (1 - probabilities),
                depth,
            )
        )
    return ensemble


def predict_log_odds(ensemble: list[Tree], features: np.ndarray) -> np.ndarray:
    return sum(tree.predict(features) for tree in ensemble)


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators and return each pool's mean score and mean label as increasing interpolation points."""
    values, inverse, counts = np.unique(scores, return_inverse=True, return_counts=True)
    pools = []
    for count, score_sum, label_sum in zip(
        counts.tolist(),
        (values * counts).tolist(),
        np.bincount(inverse, labels).tolist(),
    ):
        while pools and pools[-1][2] * count >= label_sum * pools[-1][0]:
            previous = pools.pop()
            count = count + previous[0]
            score_sum = score_sum + previous[1]
            label_sum = label_sum + previous[2]
        pools.append((count, score_sum, label_sum))
    count, score_sum, label_sum = np.array(pools).T
    return score_sum / count, label_sum / count

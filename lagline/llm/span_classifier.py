"""Gradient-boosted trees with calibrated probabilities, trained on a bounded sample of labelled candidates."""

from typing import NamedTuple

import numpy as np

# Features are small integers; they are shifted by one and clipped to this many bins.
_NUM_BINS = 64
_L2_PENALTY = 1.0


class BoostedTrees(NamedTuple):
    """Complete binary trees in heap order. Node ``i`` branches right if feature ``features[i]`` exceeds ``cuts[i]``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @staticmethod
    def fit(
        rows: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 80,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit by Newton boosting on the logistic loss, growing each tree level by level from histograms."""
        binned, (n_rows, n_features) = _bin_features(rows), rows.shape
        bin_indices = np.arange(n_features) * _NUM_BINS + binned
        margins = np.zeros(n_rows)
        model = BoostedTrees(
            *np.zeros((2, n_trees, 2**depth - 1), np.int64),
            np.zeros((n_trees, 2**depth))
        )
        for features, thresholds, leaves in zip(*model):
            probs = sigmoid(margins)
            residuals, hessians, nodes = (
                labels - probs,
                probs * (1 - probs),
                np.zeros(n_rows, np.int64),
            )
            for n_nodes in 2 ** np.arange(depth):
                hist_indices = (
                    nodes[:, None] * n_features * _NUM_BINS + bin_indices
                ).ravel()
                left = [
                    np.bincount(
                        hist_indices,
                        np.repeat(values, n_features),
                        n_nodes * n_features * _NUM_BINS,
                    )
                    .reshape(-1, _NUM_BINS)
                    .cumsum(1)
                    for values in (residuals, hessians)
                ]
                right = [sums[:, -1:] - sums for sums in left]
                gains = sum(
                    residual_sum**2 / (hessian_sum + _L2_PENALTY)
                    for residual_sum, hessian_sum in (left, right)
                )
                level = slice(n_nodes - 1, 2 * n_nodes - 1)
                features[level], thresholds[level] = np.divmod(
                    gains.reshape(n_nodes, -1).argmax(axis=1), _NUM_BINS
                )
                nodes = 2 * nodes + (
                    binned[np.arange(n_rows), features[level][nodes]]
                    > thresholds[level][nodes]
                )
            residual_sum, hessian_sum = (
                np.bincount(nodes, values, len(leaves))
                for values in (residuals, hessians)
            )
            leaves[:] = learning_rate * residual_sum / (hessian_sum + _L2_PENALTY)
            margins += leaves[nodes]
        return model

    def margins(self, rows: np.ndarray) -> np.ndarray:
        binned = _bin_features(rows)
        n_internal_nodes = self.features.shape[1]
        total = np.zeros(len(rows))
        for features, thresholds, leaves in zip(*self):
            nodes = np.zeros(len(rows), np.int64)
            for _ in range(n_internal_nodes.bit_length()):
                nodes = (
                    2 * nodes
                    + 1
                    + (
                        binned[np.arange(len(rows)), features[nodes]]
                        > thresholds[nodes]
                    )
                )
            total += leaves[nodes - n_internal_nodes]
        return total


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling on held-out rows and return the slope and intercept that map margins to probabilities."""
    n_positives = labels.sum()
    targets = np.where(
        labels,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    inputs = np.column_stack((margins, np.ones(len(margins))))
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(inputs @ coefficients)
        hessian = inputs.T @ (
            inputs * (probs * (1 - probs))[:, None]
        ) + _L2_PENALTY * np.eye(2)
        coefficients += np.linalg.solve(hessian, inputs.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])


def find_best_threshold(probs: np.ndarray, labels: np.ndarray, beta: float) -> float:
    """Return the probability threshold that maximizes the F-beta score, where recall counts ``beta`` times as much
    as precision. Ties go to the threshold closest to 0.5."""
    thresholds = np.linspace(0.05, 0.95, 19)
    thresholds = thresholds[np.argsort(np.abs(thresholds - 0.5), kind="stable")]
    predictions = probs >= thresholds[:, None]
    scores = (predictions & labels).sum(axis=1) / np.maximum(
        beta**2 * labels.sum() + predictions.sum(axis=1), 1
    )
    return float(thresholds[scores.argmax()])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _bin_features(rows: np.ndarray) -> np.ndarray:
    return np.clip(rows + 1, 0, _NUM_BINS - 1).astype(np.uint8)

"""Gradient-boosted trees with isotonic calibration, trained on a feature matrix of bounded size."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_DEPTH = 3
_N_TREES = 50
_N_FOLDS = 4
_N_BINS = 64
_LEARNING_RATE = 0.25
# Added to each leaf's Hessian sum to shrink the values of leaves with few examples.
_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 0.5


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, each stored in level order in one row per array."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(cls, examples: np.ndarray, labels: np.ndarray) -> Forest:
        """Fit trees by Newton boosting on the logistic loss, using histogram-based splits."""
        edges = np.array([_bin_edges(column) for column in examples.T])
        bins = np.column_stack(list(map(np.searchsorted, edges, examples.T)))
        prior = np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
        margins, trees = np.full(len(labels), prior), []
        for _ in range(_N_TREES):
            probabilities = 1 / (1 + np.exp(-margins))
            residuals, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            features, split_bins, leaf = _grow_tree(bins, residuals, hessians)
            resid_sum, hess_sum = (
                np.bincount(leaf, w, 2**_DEPTH) for w in (residuals, hessians)
            )
            leaf_values = _LEARNING_RATE * resid_sum / (hess_sum + _L2_REGULARIZATION)
            margins += leaf_values[leaf]
            trees.append(
                (features, edges[features, split_bins], leaf_values + prior / _N_TREES)
            )
        return cls(*map(np.array, zip(*trees, strict=True)))

    def margins(self, examples: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each example."""
        rows = np.arange(len(examples))[:, None]
        trees = np.arange(len(self.leaves))
        nodes = np.zeros((len(examples), len(trees)), np.int64)
        for _ in range(_DEPTH):
            is_above = (
                examples[rows, self.features[trees, nodes]]
                > self.thresholds[trees, nodes]
            )
            nodes = 2 * nodes + 1 + is_above
        return self.leaves[trees, nodes - (2**_DEPTH - 1)].sum(axis=1)


@dataclass(frozen=True)
class CalibratedTrees:
    """One forest per fold, with an isotonic mapping from their mean margin to a probability."""

    forests: list[Forest]
    margins: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, examples: np.ndarray, labels: np.ndarray) -> CalibratedTrees:
        """Fit one forest per fold and calibrate on the out-of-fold margins.

        If all labels are equal, the calibrated probability is that label. With no examples it is 0.
        """
        folds = np.argsort(np.argsort(labels, kind="stable")) % _N_FOLDS
        forests = []
        holdout_margins = np.zeros(len(labels))
        for is_holdout in (folds == fold for fold in range(_N_FOLDS)):
            forests.append(Forest.fit(examples[~is_holdout], labels[~is_holdout]))
            holdout_margins[is_holdout] = forests[-1].margins(examples[is_holdout])
        return cls(forests, *fit_isotonic(holdout_margins, labels))

    def predict(self, examples: np.ndarray) -> np.ndarray:
        margins = np.mean([forest.margins(examples) for forest in self.forests], axis=0)
        calibrated = np.interp(margins, self.margins, self.chances)
        # The isotonic curve has flat regions, so blend in the uncalibrated score to break ties.
        return 0.999 * calibrated + 0.001 / (1 + np.exp(-margins))


def fit_isotonic(
    values: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression by pooling adjacent violators and return its breakpoints."""
    distinct, inverse, counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    pools: list[tuple[float, float, float, int]] = []
    for high, positives, count in zip(
        distinct, np.bincount(inverse, labels), counts, strict=True
    ):
        low = high
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            low, _, prev_positives, prev_count = pools.pop()
            positives, count = positives + prev_positives, count + prev_count
        pools.append((low, high, positives, count))
    breakpoints = [
        (x, positives / count) for *span, positives, count in pools for x in span
    ]
    return tuple(np.array(breakpoints or [(0.0, 0.0)]).T)


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Sample bin edges evenly from the midpoints between distinct values, padding with infinity."""
    distinct = np.unique(column)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    indices = np.linspace(
        0, len(midpoints) - 1, min(len(midpoints), _N_BINS - 1)
    ).astype(np.int64)
    return np.pad(
        midpoints[indices], (0, _N_BINS - len(indices)), constant_values=np.inf
    )


def _grow_tree(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree and return its split features, its split bins and each example's leaf index.

    A node with no split that reaches the minimum gain sends all examples to its left child.
    """
    rows = np.arange(len(bins))
    nodes, features, split_bins = np.zeros_like(rows), [], []
    for n_nodes in 2 ** np.arange(_DEPTH):
        histogram_indices = [nodes * _N_BINS + column for column in bins.T]
        resid, hess = (
            np.array(
                [
                    np.bincount(indices, w, n_nodes * _N_BINS)
                    for indices in histogram_indices
                ]
            )
            .reshape(len(histogram_indices), n_nodes, _N_BINS)
            .swapaxes(0, 1)
            .cumsum(axis=2)
            for w in (residuals, hessians)
        )
        right_gains = (resid[..., -1:] - resid) ** 2 / (
            hess[..., -1:] - hess + _L2_REGULARIZATION
        )
        gains = resid**2 / (hess + _L2_REGULARIZATION) + right_gains
        gains[..., -1] += _MIN_SPLIT_GAIN
        feature, split_bin = np.divmod(
            gains.reshape(n_nodes, -1).argmax(axis=1), _N_BINS
        )
        nodes = 2 * nodes + (bins[rows, feature[nodes]] > split_bin[nodes])
        features.append(feature)
        split_bins.append(split_bin)
    return np.concatenate(features), np.concatenate(split_bins), nodes

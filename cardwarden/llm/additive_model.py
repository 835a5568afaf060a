"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke, Hooker, 2013).

The log-odds are a sum of lookup table entries: one table per binned feature and one per selected
feature pair. A score can therefore be explained by the contribution of each table.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

Term = tuple[int, ...]

# Added to each leaf's Hessian sum, so that a leaf with few rows can't produce a large update.
_L2_PENALTY = 3.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model with bin ``edges`` per feature and ``tables`` keyed by feature indices."""

    intercept: float
    edges: Sequence[np.ndarray]
    tables: Mapping[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row of features."""
        binned = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(binned[feature] for feature in term)]
        return _sigmoid(log_odds)


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    max_bins: int = 64,
    pairs: int = 8,
    num_rounds: int = 40,
    learning_rate: float = 0.1,
) -> AdditiveModel:
    """Fit main effects by cyclic boosting, then the ``pairs`` that best explain the residuals.

    Each step adds the best tree with one split per feature of the term, scaled by the learning
    rate. Round-robin rather than greedy selection spreads attribution across correlated features.
    """
    intercept = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    if not len(labels):
        return AdditiveModel(intercept, [], {})
    edges = [_compute_bin_edges(column, max_bins) for column in features.T]
    binned = _bin_features(features, edges)
    log_odds = np.full(len(labels), intercept)
    tables = {}

    def fit_term_tree(term: Term) -> tuple[float, np.ndarray]:
        shape = [len(edges[feature]) + 1 for feature in term]
        cell_indices = np.ravel_multi_index(
            [binned[feature] for feature in term], shape
        )
        probs = _sigmoid(log_odds)
        gradients, hessians = (
            np.bincount(cell_indices, weights, np.prod(shape)).reshape(shape)
            for weights in (labels - probs, probs * (1 - probs))
        )
        return _fit_best_tree(gradients, hessians)

    def boost(terms: Sequence[Term]) -> None:
        for term in list(terms) * num_rounds:
            update = learning_rate * fit_term_tree(term)[1]
            tables[term] = tables.get(term, 0) + update
            log_odds[:] += update[tuple(binned[feature] for feature in term)]

    boost(list(combinations(range(len(edges)), 1)))
    boost(
        sorted(combinations(range(len(edges)), 2), key=lambda p: -fit_term_tree(p)[0])[
            :pairs
        ]
    )
    return AdditiveModel(intercept, edges, tables)


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return bin edges near the quantiles, each the midpoint of two observed values."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, max_bins) / max_bins, method="lower")
    lower_idx = np.unique(np.searchsorted(distinct[:-2], quantiles))[
        : len(distinct) - 1
    ]
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _bin_features(
    features: np.ndarray, edges: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [
        np.searchsorted(bin_edges, column)
        for bin_edges, column in zip(edges, features.T)
    ]


def _fit_best_tree(
    gradients: np.ndarray, hessians: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the gain of the best tree over a histogram and its Newton step for every cell."""
    gradient_sums = _leaf_totals(gradients)
    leaf_values = gradient_sums / (_leaf_totals(hessians) + _L2_PENALTY)
    gains = (leaf_values * gradient_sums).sum(axis=-1)
    splits = np.unravel_index(gains.argmax(), gains.shape)
    branches = (
        (np.arange(size) > split).astype(int)
        for size, split in zip(gains.shape, splits)
    )
    return (
        gains[splits],
        leaf_values[splits].reshape((2,) * gains.ndim)[np.ix_(*branches)],
    )


def _leaf_totals(histogram: np.ndarray) -> np.ndarray:
    """Return the leaf sums for every choice of one split per axis, along a new last axis."""
    leaves = [histogram]
    for axis in range(histogram.ndim):
        left_sums = [leaf.cumsum(axis) for leaf in leaves]
        leaves = [
            child
            for left in left_sums
            for child in (left, left.take([-1], axis) - left)
        ]
    return np.stack(leaves, axis=-1)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)

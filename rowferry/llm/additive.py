"""A generalized additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

A row's log-odds are a sum of lookup table entries: one table per feature, indexed by the feature's
bin, and one per selected feature pair. Cyclic boosting adds one shallow tree to each table in turn.
Each tree is fitted only on the table's gradient histogram, so it can be stored as a table too.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# L2 regularization added to each leaf's Hessian; shrinks the values of leaves with few samples.
_L2_PENALTY = 2.0


@dataclass(frozen=True)
class AdditiveTerm:
    """A lookup table over one or two binned features, with one axis per feature."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bin_indices = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept (the baseline log-odds) and the terms that are added to it."""

    intercept: float
    terms: tuple[AdditiveTerm, ...]

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each sample."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(samples))
        return _sigmoid(log_odds)


def fit_additive_model(
    samples: np.ndarray,
    labels: np.ndarray,
    *,
    max_bins: int = 128,
    max_interaction_bins: int = 16,
    pairs: int = 8,
    cycles: int = 60,
    learning_rate: float = 0.1,
) -> AdditiveModel:
    """Boost one term per feature, then the top ``pairs`` interaction terms ranked by gain on the residuals.

    With no training samples, the model always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)

    def boost(terms: list[AdditiveTerm]) -> None:
        indices_per_term = [term.cells(samples) for term in terms]
        for _ in range(cycles):
            for term, cell_indices in zip(terms, indices_per_term):
                update = (
                    learning_rate
                    * _fit_shallow_tree(
                        _build_histogram(term, cell_indices, labels, log_odds)
                    )[1]
                )
                term.table[...] += update
                log_odds[...] += update.take(cell_indices)

    def compute_gain(term: AdditiveTerm) -> float:
        return _fit_shallow_tree(
            _build_histogram(term, term.cells(samples), labels, log_odds)
        )[0]

    main_effects = _init_terms(samples, 1, max_bins)
    boost(main_effects)
    interactions = sorted(
        _init_terms(samples, 2, max_interaction_bins), key=compute_gain, reverse=True
    )[:pairs]
    boost(interactions)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _init_terms(samples: np.ndarray, arity: int, max_bins: int) -> list[AdditiveTerm]:
    edges = [_compute_bin_edges(column, max_bins) for column in samples.T]
    return [
        AdditiveTerm(
            features,
            tuple(edges[f] for f in features),
            np.zeros([len(edges[f]) + 1 for f in features]),
        )
        for features in combinations(range(len(edges)), arity)
    ]


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute bin edges at the midpoint between each quantile and the next distinct value."""
    distinct_values = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, max_bins) / max_bins, method="lower")
    lower_indices = np.unique(
        np.searchsorted(distinct_values, quantiles[quantiles < distinct_values[-1]])
    )
    return (distinct_values[lower_indices] + distinct_values[lower_indices + 1]) / 2


def _build_histogram(
    term: AdditiveTerm,
    cell_indices: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
) -> np.ndarray:
    """Sum the negative gradient and the Hessian of the log loss per cell, stacked along the last axis."""
    probs = _sigmoid(log_odds)
    sums = [
        np.bincount(cell_indices, weights, term.table.size)
        for weights in (labels - probs, probs * (1 - probs))
    ]
    return np.stack(sums, axis=-1).reshape(*term.table.shape, 2)


def _fit_shallow_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split per axis and return its gain and per-cell leaf values."""
    cumulative_sums = histogram
    for axis in range(histogram.ndim - 1):
        cumulative_sums = cumulative_sums.cumsum(axis)
    # Leaf sums for every candidate split: along each axis, the cells up to the split or the cells after it.
    leaf_sums = [cumulative_sums]
    for axis in range(histogram.ndim - 1):
        leaf_sums += [leaf.take([-1], axis) - leaf for leaf in leaf_sums]
    gradient, hessian = np.moveaxis(np.stack(leaf_sums), -1, 0)
    leaf_values = gradient / (hessian + _L2_PENALTY)
    gains = (gradient * leaf_values).sum(axis=0)
    best_split = np.unravel_index(gains.argmax(), gains.shape)
    leaf_indices = sum(
        (bin_indices > best_split[axis]) << axis
        for axis, bin_indices in enumerate(np.indices(gains.shape))
    )
    return float(gains[best_split]), leaf_values[:, *best_split][leaf_indices]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)

"""A generalized additive classifier with pairwise interactions (GA2M).

A sample's log-odds are a sum of table lookups: one table per feature (main effects) and one per
selected feature pair (interactions). The tables are learned by cyclic gradient boosting of shallow
trees, one term at a time (Lou et al., "Accurate Intelligible Models with Pairwise Interactions",
2013).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``ridge`` is an L2 penalty that shrinks low-support leaves."""

    cycles: int = 60
    pair_cycles: int = 30
    learning_rate: float = 0.04
    bins: int = 128
    pair_bins: int = 16
    pairs: int = 8
    leaves: int = 3
    ridge: float = 2.0


@dataclass(frozen=True)
class Term:
    """A lookup table with one axis per feature, and the bin edges for each axis."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        bin_indices = [
            np.searchsorted(e, samples[:, f]) for f, e in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...] = ()

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(samples)]
        return _sigmoid(log_odds)


def fit(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    If either class is missing, return an intercept-only model with the smoothed base rate.
    """
    num_positives = int(labels.sum())
    intercept = float(np.log((num_positives + 1) / (len(labels) - num_positives + 1)))
    if num_positives in (0, len(labels)):
        return AdditiveModel(intercept)
    log_odds = np.full(len(labels), intercept)
    edges = [_compute_bin_edges(values, params.bins) for values in samples.T]
    main_effects = [
        _create_empty_term((feature,), edges)
        for feature in range(len(edges))
        if len(edges[feature])
    ]
    _boost(main_effects, samples, labels, log_odds, params.cycles, params)
    interactions = _select_top_interactions(samples, labels, log_odds, params)
    _boost(interactions, samples, labels, log_odds, params.pair_cycles, params)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute quantile bin edges, each at the midpoint of two adjacent observed values."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    lower_indices = np.unique(np.searchsorted(distinct, quantiles))
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _create_empty_term(features: tuple[int, ...], edges: Sequence[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features,
        term_edges,
        np.zeros([len(feature_edges) + 1 for feature_edges in term_edges]),
    )


def _compute_residuals_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the residual and the log-loss Hessian for each sample."""
    predicted = _sigmoid(log_odds)
    return labels - predicted, predicted * (1 - predicted)


def _build_histogram(
    cell_indices: np.ndarray, shape: tuple[int, ...], gradient_stats: Sequence
) -> np.ndarray:
    """Sum the residuals and Hessians per cell, stacked along a new first axis."""
    return np.stack(
        [
            np.bincount(cell_indices, stat, np.prod(shape)).reshape(shape)
            for stat in gradient_stats
        ]
    )


def _boost(
    terms: Sequence[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    num_cycles: int,
    params: BoostingParams,
) -> None:
    """Fit one shallow tree per term per cycle, updating its table and ``log_odds`` in place."""
    cell_indices_by_term = [term.cells(samples) for term in terms]
    for _ in range(num_cycles):
        for term, cell_indices in zip(terms, cell_indices_by_term):
            histogram = _build_histogram(
                cell_indices,
                term.table.shape,
                _compute_residuals_and_hessians(labels, log_odds),
            )
            if term.table.ndim == 1:
                _, tree_values = _fit_tree_1d(histogram, params.leaves, params.ridge)
            else:
                _, tree_values = _fit_tree_2d(histogram, params.ridge)
            update = params.learning_rate * tree_values
            term.table[...] += update
            log_odds += update.ravel()[cell_indices]


def _leaf_gain(leaf_sums: np.ndarray, ridge: float) -> np.ndarray:
    """Compute a leaf's loss reduction from its residual and Hessian sums."""
    return leaf_sums[0] ** 2 / (leaf_sums[1] + ridge)


def _fit_tree_1d(
    histogram: np.ndarray, max_leaves: int, ridge: float
) -> tuple[float, np.ndarray]:
    """Grow a tree by greedy best-first splitting and return its gain and per-bin values."""
    prefix_sums = np.cumulative_sum(histogram, axis=1, include_initial=True)
    candidates = np.arange(histogram.shape[1])
    splits = np.array([0, histogram.shape[1]])
    for _ in range(max_leaves - 1):
        leaf_indices = np.searchsorted(splits, candidates, side="right")
        left = prefix_sums[:, candidates] - prefix_sums[:, splits[leaf_indices - 1]]
        right = prefix_sums[:, splits[leaf_indices]] - prefix_sums[:, candidates]
        gains = (
            _leaf_gain(left, ridge)
            + _leaf_gain(right, ridge)
            - _leaf_gain(left + right, ridge)
        )
        splits = np.union1d(splits, [gains.argmax()])
    leaf_sums = np.stack(
        [
            prefix_sums[:, end] - prefix_sums[:, start]
            for start, end in pairwise(splits)
        ],
        1,
    )
    values = np.repeat(leaf_sums[0] / (leaf_sums[1] + ridge), np.diff(splits))
    return _leaf_gain(leaf_sums, ridge).sum(), values


def _fit_tree_2d(histogram: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """Fit the best depth-2 tree, splitting the root on one feature and each child on the other."""
    rows_first = _split_rows_first(histogram, ridge)
    gain, values = _split_rows_first(histogram.transpose(0, 2, 1), ridge)
    return rows_first if rows_first[0] >= gain else (gain, values.T)


def _split_rows_first(histogram: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    prefix_sums = histogram.cumsum(axis=1).cumsum(axis=2)
    gains = sum(
        (_leaf_gain(side, ridge) + _leaf_gain(side[:, :, -1:] - side, ridge)).max(
            axis=1
        )
        for side in (prefix_sums, prefix_sums[:, -1:] - prefix_sums)
    )
    best_split = gains.argmax() + 1
    values = np.zeros(histogram.shape[1:])
    for side in (slice(None, best_split), slice(best_split, None)):
        values[side] = _fit_tree_1d(histogram[:, side].sum(axis=1), 2, ridge)[1]
    return gains.max(), values


def _select_top_interactions(
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    params: BoostingParams,
) -> list[Term]:
    """Select the feature pairs where a single tree has the highest gain on the residuals."""
    edges = [_compute_bin_edges(values, params.pair_bins) for values in samples.T]
    bin_indices = [
        np.searchsorted(feature_edges, values)
        for feature_edges, values in zip(edges, samples.T)
    ]
    gradient_stats = _compute_residuals_and_hessians(labels, log_odds)

    def score_interaction(term: Term) -> float:
        first, second = term.features
        cell_indices = bin_indices[first] * term.table.shape[1] + bin_indices[second]
        return _fit_tree_2d(
            _build_histogram(cell_indices, term.table.shape, gradient_stats),
            params.ridge,
        )[0]

    non_constant_features = [
        feature for feature, feature_edges in enumerate(edges) if len(feature_edges)
    ]
    candidates = [
        _create_empty_term(pair, edges)
        for pair in combinations(non_constant_features, 2)
    ]
    return sorted(candidates, key=score_interaction, reverse=True)[: params.pairs]

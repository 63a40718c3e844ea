"""A generalised additive classifier with pairwise interactions (Lou et al., 2012 and 2013).

The log odds are a sum of table lookups: one table per feature, and one per selected feature pair. Cyclic
boosting updates each table in turn with a shallow tree fitted only on that table's features. Each table
can be inspected or plotted independently.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np


@dataclass(frozen=True)
class AdditiveSettings:
    max_bins: int = 64
    pair_bins: int = 16
    cycles: int = 60
    pair_cycles: int = 30
    n_pairs: int = 8
    rate: float = 0.05
    ridge: float = 5.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds contributions for one or two features, binned by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...] = ()

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(samples))
        return _logistic(log_odds)


def fit_additive(
    samples: np.ndarray,
    labels: np.ndarray,
    settings: AdditiveSettings = AdditiveSettings(),
) -> AdditiveModel:
    """Fit to 0/1 labels. If either class is missing, predict the smoothed positive rate (0.5 with no labels)."""
    n_positives = float(labels.sum())
    intercept = float(np.log((n_positives + 1) / (len(labels) - n_positives + 1)))
    if n_positives in (0, len(labels)):
        return AdditiveModel(intercept)
    log_odds = np.full(len(labels), intercept)
    features = range(samples.shape[1])

    def init_term(edges: list[np.ndarray], *term_features: int) -> Term:
        term_edges = tuple(edges[feature] for feature in term_features)
        return Term(
            term_features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def build_histograms(table: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Sum the residuals and log-loss Hessians for each table cell."""
        probs = _logistic(log_odds)
        totals = [
            np.bincount(cells, weights, table.size)
            for weights in (labels - probs, probs * (1 - probs))
        ]
        return np.reshape(totals, (2, *table.shape))

    def boost(terms: list[Term], cycles: int, fit_tree: Callable) -> None:
        cells = [term.cells(samples) for term in terms]
        for _ in range(cycles):
            for term, term_cells in zip(terms, cells):
                step = (
                    settings.rate
                    * fit_tree(
                        build_histograms(term.table, term_cells), settings.ridge
                    )[1]
                )
                term.table[...] += step
                log_odds[...] += step.take(term_cells)

    fine_edges = [_compute_bin_edges(column, settings.max_bins) for column in samples.T]
    main_effects = [init_term(fine_edges, feature) for feature in features]
    boost(main_effects, settings.cycles, _fit_single_feature_tree)

    coarse_edges = [
        _compute_bin_edges(column, settings.pair_bins) for column in samples.T
    ]
    bins = [
        np.searchsorted(edges, column) for edges, column in zip(coarse_edges, samples.T)
    ]

    def score_pair(pair: Term) -> float:
        cells = np.ravel_multi_index(
            [bins[feature] for feature in pair.features], pair.table.shape
        )
        return _fit_interaction_tree(
            build_histograms(pair.table, cells), settings.ridge
        )[0]

    pairs = sorted(
        (init_term(coarse_edges, *pair) for pair in combinations(features, 2)),
        key=score_pair,
        reverse=True,
    )
    boost(pairs[: settings.n_pairs], settings.pair_cycles, _fit_interaction_tree)
    return AdditiveModel(intercept, (*main_effects, *pairs[: settings.n_pairs]))


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return bin edges near the quantiles, each at the midpoint of two observed values."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, max_bins) / max_bins, method="lower")
    upper_idx = np.unique(
        np.searchsorted(distinct, quantiles, side="right").clip(max=len(distinct) - 1)
    )
    return ((distinct[upper_idx] + distinct[upper_idx - 1]) / 2)[upper_idx > 0]


def _leaf_gain(sums: np.ndarray, ridge: float) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + ridge)


def _running(sums: np.ndarray, axis: int) -> np.ndarray:
    return np.cumulative_sum(sums, axis=axis, include_initial=True)


def _leaf_values(cumsums: np.ndarray, splits: list[int], ridge: float) -> np.ndarray:
    """Return, for each bin, the Newton step of the leaf that contains it."""
    values = np.zeros(cumsums.shape[1] - 1)
    for start, end in pairwise([0, *splits, len(values)]):
        residual, hessian = cumsums[:, end] - cumsums[:, start]
        values[start:end] = residual / (hessian + ridge)
    return values


def _fit_single_feature_tree(
    sums: np.ndarray, ridge: float
) -> tuple[float, np.ndarray]:
    """Return the gain and per-bin values of the best three-leaf tree for one feature."""
    cumsums = _running(sums, axis=1)
    first, second = np.triu_indices(cumsums.shape[1])
    leaves = (
        cumsums[:, first],
        cumsums[:, second] - cumsums[:, first],
        cumsums[:, -1:] - cumsums[:, second],
    )
    gains = sum(_leaf_gain(leaf, ridge) for leaf in leaves)
    best = gains.argmax()
    return gains[best], _leaf_values(cumsums, [first[best], second[best]], ridge)


def _fit_interaction_tree(sums: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """Fit the best tree that splits on one feature of a pair, then splits each child on the other."""
    gain, values = _split_rows_then_columns(sums, ridge)
    transposed_gain, transposed_values = _split_rows_then_columns(
        sums.transpose(0, 2, 1), ridge
    )
    return (
        (gain, values)
        if gain >= transposed_gain
        else (transposed_gain, transposed_values.T)
    )


def _split_rows_then_columns(
    sums: np.ndarray, ridge: float
) -> tuple[float, np.ndarray]:
    cumsums = _running(_running(sums, axis=1), axis=2)
    sides = (cumsums, cumsums[:, -1:] - cumsums)
    gains = [
        _leaf_gain(side, ridge) + _leaf_gain(side[:, :, -1:] - side, ridge)
        for side in sides
    ]
    row_gains = gains[0].max(axis=1) + gains[1].max(axis=1)
    best_row = row_gains.argmax()
    values = [
        _leaf_values(side[:, best_row], [gain[best_row].argmax()], ridge)
        for side, gain in zip(sides, gains)
    ]
    return row_gains[best_row], np.repeat(
        values, [best_row, sums.shape[1] - best_row], axis=0
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))

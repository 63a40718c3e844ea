"""Train a classifier from noisy labeler votes, without ground-truth labels.

Both the label model and the classifier are fitted on the counts of each combination of votes and features.
The number of combinations is bounded by the labelers and features, regardless of corpus size.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelers are assumed to beat chance, and a candidate is presumed negative without a positive vote.
# The bounds exclude the label-flipped solution, and the priors dominate when there are few candidates.
ACCURACY_PRIOR = 0.85
ACCURACY_BOUNDS = (0.6, 0.99)
SHARE_PRIOR, SHARE_BOUNDS = 0.4, (0.3, 0.48)
PRIOR_WEIGHT = 20.0
RIDGE = 0.01


@dataclass(frozen=True)
class WeakClassifier:
    """A fitted model with each labeler's estimated ``accuracy`` and a log-odds weight per column value."""

    accuracy: Mapping[str, float]
    weights: Mapping[str, Mapping[int | str, float]]

    def probability(self) -> Column:
        log_odds = F.lit(0.0)
        for name, weights in self.weights.items():
            weight_map = F.create_map(
                *(F.lit(part) for entry in weights.items() for part in entry)
            )
            log_odds += F.coalesce(
                F.try_element_at(weight_map, F.col(name)), F.lit(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))


def fit_weak_classifier(
    candidates: DataFrame,
    kind_col: str,
    labeler_cols: Sequence[str],
    feature_cols: Sequence[str],
) -> WeakClassifier:
    """Estimate labeler accuracy with EM, then fit a logistic regression to the resulting soft labels.

    ``labeler_cols`` hold votes of -1, 0 or 1. ``kind_col`` and ``feature_cols`` must have low cardinality.
    """
    columns = [kind_col, *labeler_cols, *feature_cols]
    group_counts = sorted(candidates.groupBy(*columns).count().collect())
    if not group_counts:
        return WeakClassifier(dict.fromkeys(labeler_cols, ACCURACY_PRIOR), {})
    values = {
        name: np.array([row[name] for row in group_counts])
        for name in (*columns, "count")
    }
    kind_codes = np.unique(values[kind_col], return_inverse=True)[1]
    votes = np.column_stack([values[name] for name in labeler_cols])
    accuracy, soft_labels = estimate_accuracy(votes, kind_codes, values["count"])

    levels = [
        (name, level) for name in columns for level in np.unique(values[name]).tolist()
    ]
    design_matrix = np.column_stack(
        [values[name] == level for name, level in levels]
    ).astype(float)
    # Log-scale the counts so that heavily duplicated passages don't outweigh rare cases.
    coefficients = _fit_logistic(
        design_matrix, soft_labels, 1 + np.log(values["count"])
    )
    weights = {name: {} for name in columns}
    for (name, level), weight in zip(levels, coefficients.tolist()):
        weights[name][level] = weight
    return WeakClassifier(dict(zip(labeler_cols, accuracy.tolist())), weights)


def estimate_accuracy(
    votes: np.ndarray, kind_codes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each row's probability of being positive (Dawid and Skene, 1979).

    Labeler errors are assumed independent, and each kind has its own positive rate. Rows with a single
    vote carry no agreement signal, so they are excluded from the accuracy estimates.
    """
    accuracy = np.full(votes.shape[1], ACCURACY_PRIOR)
    positive_rate = np.full(kind_codes.max() + 1, SHARE_PRIOR)
    overlap_counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    for _ in range(200):
        posterior = _logistic(
            _logit(positive_rate)[kind_codes] + votes @ _logit(accuracy)
        )
        expected_correct = (overlap_counts * posterior) @ (votes > 0) + (
            overlap_counts * (1 - posterior)
        ) @ (votes < 0)
        accuracy = _smooth_rate(
            expected_correct, overlap_counts @ (votes != 0), ACCURACY_PRIOR
        ).clip(*ACCURACY_BOUNDS)
        expected_positives = np.bincount(kind_codes, counts * posterior)
        positive_rate = _smooth_rate(
            expected_positives, np.bincount(kind_codes, counts), SHARE_PRIOR
        ).clip(*SHARE_BOUNDS)
    return accuracy, posterior


def _fit_logistic(
    design_matrix: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularized logistic regression using damped Newton steps."""
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(100):
        probs = _logistic(design_matrix @ coefficients)
        gradient = (
            design_matrix.T @ (sample_weights * (targets - probs))
            - RIDGE * coefficients
        )
        hessian = design_matrix.T * (
            sample_weights * probs * (1 - probs)
        ) @ design_matrix + RIDGE * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-8:
            break
    return coefficients


def _smooth_rate(successes: np.ndarray, trials: np.ndarray, prior: float) -> np.ndarray:
    return (successes + PRIOR_WEIGHT * prior) / (trials + PRIOR_WEIGHT)


def _logit(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)

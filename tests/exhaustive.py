"""Reference Tweedie boosting with exhaustive split search on raw rows, used to verify the distributed learner."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from shelfcast.learning.settings import BoostSettings


class BoostingRound(NamedTuple):
    gain: float
    rmse: float


def boost(
    features: pd.DataFrame, label: pd.Series, settings: BoostSettings
) -> Iterator[BoostingRound]:
    sales = label.to_numpy()
    scores = np.zeros(len(label))
    masks = [
        (values <= threshold).to_numpy()
        for _, values in features.items()
        for threshold in sorted(set(values))
    ]
    for _ in range(settings.rounds):
        observed = sales * np.exp(-0.1 * scores)
        expected = np.exp(0.9 * scores)
        gradient, hessian = expected - observed, 0.1 * observed + 0.9 * expected
        leaves, total_gain = [np.ones(len(sales), bool)], 0.0
        splits = []
        while len(splits) < len(leaves) < settings.max_leaves:
            splits = [
                (*_find_best_split(leaf, masks, gradient, hessian, settings), leaf)
                for leaf in leaves
            ]
            splits.sort(key=lambda split: -split[0])
            remaining_splits, leaves = settings.max_leaves - len(leaves), []
            for rank, (gain, mask, leaf) in enumerate(splits):
                should_split = rank < remaining_splits and gain > settings.min_gain
                leaves += [leaf & mask, leaf & ~mask] if should_split else [leaf]
                total_gain += gain if should_split else 0
        for leaf in leaves:
            scores[leaf] -= settings.rate * gradient[leaf].sum() / hessian[leaf].sum()
        yield BoostingRound(total_gain, np.sqrt(np.mean((np.exp(scores) - sales) ** 2)))


def _find_best_split(leaf, masks, gradient, hessian, settings):
    def score_leaf(rows):
        return gradient[rows].sum() ** 2 / hessian[rows].sum()

    def is_valid_leaf(rows):
        return (
            rows.sum() >= settings.min_leaf_rows
            and hessian[rows].sum() >= settings.min_leaf_hessian
        )

    splits = [
        (score_leaf(leaf & mask) + score_leaf(leaf & ~mask) - score_leaf(leaf), mask)
        for mask in masks
        if is_valid_leaf(leaf & mask) and is_valid_leaf(leaf & ~mask)
    ]
    return max(splits, key=lambda split: split[0], default=(-np.inf, None))

"""Recompute the delayed features of one forecast block after its sales have changed."""

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from shelfcast.columns import DAY_KEY
from shelfcast.operators.history import WINDOWS, rolling_features
from shelfcast.operators.panel import apply_updates
from shelfcast.operators.rolling import Rolling, delayed, names, reach, with_rolling
from shelfcast.operators.selection import filter_day_range


def partial_diff_means(
    windows: Iterable[int] = WINDOWS, min_changes: int = 4
) -> list[Rolling]:
    """Define mean day-over-day change features that allow partial windows with at least ``min_changes`` changes."""
    return [
        replace(feature, min_days=min_changes)
        for feature in rolling_features("diff_mean", windows)
    ]


def partial_zero_counts(windows: Iterable[int] = WINDOWS) -> list[Rolling]:
    """Define zero-sales day count features that require only a third of their window."""
    return [
        replace(feature, min_days=feature.days // 3)
        for feature in rolling_features("zeros", windows)
    ]


def refresh_block(
    target_df: DataFrame,
    panel: DataFrame,
    features: Sequence[Rolling],
    end_day: int,
    shift: int,
) -> DataFrame:
    """Overwrite the features for the ``shift`` days ending on ``end_day``, even when the new value is null.

    Feature values are lagged by ``shift`` days. Only the days of ``panel`` that those
    values depend on are read, and all other rows and columns of ``target_df`` are unchanged.
    """
    features = delayed(features, shift)
    first_day = end_day - shift + 1
    lookback_df = filter_day_range(
        panel.select(*DAY_KEY, "sales"), first_day - reach(features), end_day
    )
    updates = filter_day_range(with_rolling(lookback_df, features), first_day)
    return apply_updates(target_df, updates, DAY_KEY, names(features))

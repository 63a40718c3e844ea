"""Rolling and lag features used to train the forecasters.

Features include the current day, so ``lag_0`` is the label itself. Forecasters always read
them with a delay; see ``shelfcast.operators.training_tables``.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import DAY_KEY
from shelfcast.operators.rolling import (
    Rolling,
    all_features_present,
    reach,
    with_rolling,
)

# Window lengths, shifts and lags, in days.
WINDOWS = (7, 14, 30, 60, 180)
RECURSIVE_WINDOWS = (7, 14, 30, 60)
SHIFTS = (1, 7, 14)
LAGS = range(15)

PREFIXES = {
    "zeros": "rolling_zero",
    "mean": "rm",
    "std": "std",
    "diff_mean": "diff_rm",
    "max": "max",
}


def rolling_features(statistic: str, windows: Iterable[int] = WINDOWS) -> list[Rolling]:
    """Define one ``statistic`` feature per window, using standard column names such as ``rm_7``."""
    return [
        Rolling(f"{PREFIXES[statistic]}_{days}", statistic, days) for days in windows
    ]


def lags(offsets: Iterable[int] = LAGS) -> list[Rolling]:
    """Define one lagged sales feature per day offset."""
    return [Rolling(f"lag_{days}", "lag", shift=days) for days in offsets]


def shifted_mean_features(
    shifts: Iterable[int] = SHIFTS, windows: Sequence[int] = RECURSIVE_WINDOWS
) -> list[Rolling]:
    """Define a rolling mean feature for each combination of shift and window."""
    return [
        Rolling(f"rm_shifted_{shift}_{days}", "mean", days, shift)
        for shift in shifts
        for days in windows
    ]


HISTORY_FEATURES = (
    *(feature for statistic in PREFIXES for feature in rolling_features(statistic)),
    *lags(),
)
RECURSIVE_FEATURES = (
    *rolling_features("mean", RECURSIVE_WINDOWS),
    *rolling_features("diff_mean", RECURSIVE_WINDOWS),
    *[
        Rolling(f"rm_shifted_{days}", "mean", days, max(SHIFTS))
        for days in RECURSIVE_WINDOWS
    ],
    *lags(),
)


def drop_warmup(df: DataFrame, last_day: int, is_complete: Column) -> DataFrame:
    """Drop incomplete history rows. Horizon rows are always kept."""
    return df.filter((F.col("d") > last_day) | is_complete)


def build_feature_table(
    panel: DataFrame, last_day: int, features: Sequence[Rolling] = HISTORY_FEATURES
) -> DataFrame:
    """Compute the features for each series and day, dropping incomplete history rows."""
    features_df = with_rolling(panel.select(*DAY_KEY, "sales"), features).drop("sales")
    return drop_warmup(features_df, last_day, all_features_present(features))


def get_latest_features(
    panel: DataFrame, features: Sequence[Rolling] = HISTORY_FEATURES
) -> DataFrame:
    """Return each series' features on its latest day with non-null sales. Incomplete features are null."""
    observed_df = panel.filter(F.col("sales").isNotNull())
    latest_days = observed_df.groupBy("id").agg(F.max("d").alias("newest_day"))
    lookback_df = (
        panel.select(*DAY_KEY, "sales")
        .join(latest_days.hint("shuffle_hash"), "id")
        .filter(f"d BETWEEN newest_day - {reach(features)} AND newest_day")
    )
    return (
        with_rolling(lookback_df, features)
        .filter("d = newest_day")
        .drop("sales", "newest_day")
    )

"""Build model input tables from features known in advance and lagged sales features.

Sales features include the current day. Lagging them by the forecast lead time prevents the label,
and anything else unknown at forecast time, from leaking into the inputs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import (
    DAY_KEY,
    EVENT_NAME_COLUMNS,
    PRICE_COLUMNS,
    PROMOTION_FLAGS,
    SEGMENTATIONS,
)
from shelfcast.functions.days import assign_split, forecast_step
from shelfcast.functions.flags import all_not_null
from shelfcast.operators.grid import input_columns
from shelfcast.operators.history import (
    HISTORY_FEATURES,
    RECURSIVE_FEATURES,
    drop_warmup,
)
from shelfcast.operators.levels import ITEM_FEATURES, item_rolling_means
from shelfcast.operators.panel import build_released_panel
from shelfcast.operators.prices import weekly_promotions
from shelfcast.operators.rolling import (
    Rolling,
    all_features_present,
    delayed,
    names,
    reach,
    with_rolling,
)
from shelfcast.sources.retail import RetailData
from shelfcast.timeline import Timeline

# Number of days forecast by one direct model, and by one pass of the recursive model.
DIRECT_BLOCK_DAYS = 2
RECURSIVE_BLOCK_DAYS = 14
# Length of the recursive model's training window, which ends on the last observed day.
RECURSIVE_HISTORY_DAYS = 242

SEGMENT_KEY = ["segmentation", "store_id", "group_id"]


def delay(features: DataFrame, lag_days: int) -> DataFrame:
    """Lag a feature table by shifting its day key forward by ``lag_days``."""
    return features.withColumn("d", F.col("d") + lag_days)


def join_feature_tables(grid: DataFrame, *feature_tables: DataFrame) -> DataFrame:
    """Left join each feature table to the grid, leaving its columns null on unmatched days.

    Tables bucketed identically by series, as in a ``FeatureStore``, join without a shuffle.
    """
    for table in feature_tables:
        grid = grid.join(table.hint("merge"), DAY_KEY, "left")
    return grid


def with_lagged_features(
    grid: DataFrame, feature_tables: Sequence[DataFrame], lag_days: int
) -> DataFrame:
    """Add features lagged by ``lag_days``, preserving the grid's rows and columns."""
    return join_feature_tables(
        grid, *(delay(table, lag_days) for table in feature_tables)
    )


def explode_segmentations(df: DataFrame) -> DataFrame:
    """Explode each row into one per segmentation, with its department, category or ``all`` as ``group_id``."""
    segments = [
        F.struct(
            F.lit(name).alias("segmentation"),
            (F.col(by[1]) if len(by) > 1 else F.lit("all")).alias("group_id"),
        )
        for name, by in SEGMENTATIONS.items()
    ]
    return df.select("*", F.inline(F.array(*segments)))


def direct_training_table(
    grid: DataFrame,
    feature_tables: Sequence[DataFrame],
    timeline: Timeline,
    step: int,
    block_days: int = DIRECT_BLOCK_DAYS,
) -> DataFrame:
    """Build the training table for the direct models that forecast the block ending ``step`` days ahead."""
    df = with_lagged_features(grid, feature_tables, step)
    days_ahead = F.col("d") - timeline.last_day
    df = df.filter((days_ahead <= 0) | (forecast_step(days_ahead, block_days) == step))
    is_complete = all_not_null(["sales", *input_columns(df)])
    return drop_warmup(df, timeline.last_day, is_complete).withColumn(
        "role", assign_split(timeline)
    )


def direct_horizon_rows(
    grid: DataFrame,
    feature_tables: Sequence[DataFrame],
    timeline: Timeline,
    block_days: int = DIRECT_BLOCK_DAYS,
) -> DataFrame:
    """Build the prediction rows for every ``step`` at once, using features from the last block of history."""
    last_day = timeline.last_day
    horizon = grid.filter(F.col("d") > last_day).withColumn(
        "step", forecast_step(F.col("d") - last_day, block_days)
    )
    latest_features = [
        table.filter(F.col("d").between(last_day - block_days + 1, last_day))
        for table in feature_tables
    ]
    joined = join_feature_tables(
        horizon.withColumn("d", F.expr("d - step")), *latest_features
    )
    return joined.withColumn("d", F.expr("d + step"))


def direct_training_plan(
    grid: DataFrame, timeline: Timeline, block_days: int = DIRECT_BLOCK_DAYS
) -> DataFrame:
    """Count rows by role for every segment and step, without computing the features.

    A day has all of its features if and only if the sales in their lookback window are present.
    """
    steps = timeline.steps(block_days)
    warmup_checks = [
        Rolling(f"warm_{step}", "mean", reach(HISTORY_FEATURES) + 1, step)
        for step in steps
    ]
    keys = sorted({name for by in SEGMENTATIONS.values() for name in by})
    daily_df = grid.select(
        *DAY_KEY,
        *keys,
        "sales",
        F.when(all_not_null(["sales", *PRICE_COLUMNS]), assign_split(timeline)).alias(
            "role"
        ),
        forecast_step(F.col("d") - timeline.last_day, block_days).alias("predicted_at"),
    )
    counts = [F.expr(f"""struct(
            {step} AS step,
            count_if(role = 'train' AND warm_{step} IS NOT NULL) AS n_train,
            count_if(role = 'valid' AND warm_{step} IS NOT NULL) AS n_valid,
            count_if(predicted_at = {step}) AS n_predict)""") for step in steps]
    per_series = (
        with_rolling(daily_df, warmup_checks)
        .groupBy("id", *keys)
        .agg(F.array(*counts).alias("counts"))
    )
    return (
        explode_segmentations(per_series.select(*keys, F.inline("counts")))
        .groupBy(*SEGMENT_KEY, "step")
        .agg(
            F.count("*").alias("n_series"),
            *[F.sum(name).alias(name) for name in ("n_train", "n_valid", "n_predict")],
        )
    )


def first_day_for_scoring(day: int, block_days: int = RECURSIVE_BLOCK_DAYS) -> int:
    """Return the first day of sales needed to compute the recursive features for ``day``."""
    return day - block_days - reach(RECURSIVE_FEATURES)


def first_day_for_training(
    timeline: Timeline, history_days: int = RECURSIVE_HISTORY_DAYS
) -> int:
    """Return the first day of sales needed to build the recursive training table."""
    return timeline.last_day - history_days + 1 - reach(RECURSIVE_FEATURES)


def recursive_inputs(
    grid: DataFrame,
    timeline: Timeline,
    keys: Sequence[str] = ("id",),
    block_days: int = RECURSIVE_BLOCK_DAYS,
) -> DataFrame:
    """Add the recursive features, lagged by one block.

    If the source day is in the history and any feature is missing, all features are set to null.
    If it is in the horizon, each feature is kept independently.
    """
    features = delayed(RECURSIVE_FEATURES, block_days)
    is_available = (F.col("d") - block_days > timeline.last_day) | all_features_present(
        features
    )
    return (
        with_rolling(grid, features, keys)
        .withColumn("available", is_available)
        .selectExpr(
            *grid.columns,
            *[f"IF(available, {n}, NULL) AS {n}" for n in names(features)],
        )
    )


def recursive_training_table(
    grid: DataFrame,
    timeline: Timeline,
    keys: Sequence[str] = ("id",),
    block_days: int = RECURSIVE_BLOCK_DAYS,
    history_days: int = RECURSIVE_HISTORY_DAYS,
) -> DataFrame:
    """Return complete rows of recent history and all rows of the first forecast block, with their ``role``."""
    first_day = timeline.last_day - history_days + 1 + block_days
    df = recursive_inputs(grid, timeline, keys, block_days).filter(
        F.col("d").between(first_day, timeline.last_day + block_days)
    )
    is_complete = all_not_null(["sales", *input_columns(grid)]) & all_features_present(
        RECURSIVE_FEATURES
    )
    return drop_warmup(df, timeline.last_day, is_complete).withColumn(
        "role", assign_split(timeline)
    )


def optional_inputs(
    data: RetailData, first_day: int = 1, lag_days: int = RECURSIVE_BLOCK_DAYS
) -> DataFrame:
    """Build optional features per panel row: promotion flags, price interactions and item-level means.

    Flags and prices are known in advance. Item means are derived from sales, so they are lagged by
    ``lag_days`` and are null if the series had not been released on the source day.
    """
    item_panel = build_released_panel(data, first_day - lag_days - reach(ITEM_FEATURES))
    item_means = item_rolling_means(item_panel).join(
        F.broadcast(data.calendar.selectExpr("d", "wm_yr_wk AS source_week")), "d"
    )
    events = data.calendar.select(
        "d", F.coalesce(*EVENT_NAME_COLUMNS).isNotNull().alias("has_event")
    )
    return (
        build_released_panel(data, first_day, weekly_promotions(data.prices))
        .join(F.broadcast(events), "d")
        .join(delay(item_means, lag_days), ["item_id", "d"], "left")
        .fillna(False, PROMOTION_FLAGS)
        .selectExpr(
            *DAY_KEY,
            *PROMOTION_FLAGS,
            "sell_price * int(has_event) AS event_price",
            "sell_price * int(on_promotion) AS promo_price",
            *[
                f"IF(source_week >= release_week, {n}, NULL) AS {n}"
                for n in names(ITEM_FEATURES)
            ],
        )
    )

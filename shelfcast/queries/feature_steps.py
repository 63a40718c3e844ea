"""Queries for individual feature families over all rows, and the steps that assemble model inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import DAY_KEY, PRICE_KEY
from shelfcast.functions.days import assign_split
from shelfcast.functions.flags import is_zero
from shelfcast.operators import (
    grid,
    history,
    levels,
    prices,
    selection,
    training_tables,
)
from shelfcast.operators.panel import build_released_panel
from shelfcast.operators.rolling import Rolling, with_rolling
from shelfcast.plans.feature_store import SALES_FEATURES
from shelfcast.queries.features import (
    FLAGGED_PRICES_SQL,
    HISTORY_FEATURES_SQL,
    TARGET_ENCODINGS_SQL,
    lags_sql,
    rolling_sql,
    with_daily_terms_sql,
)
from shelfcast.queries.grid import BASE_GRID_SQL, PANEL_SQL, new_feature_store
from shelfcast.queries.training import KNOWN_INPUTS_SQL
from shelfcast.sources.retail import RetailData, read_source


def price_expanding_max(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the expanding maximum of the weekly price per store and item."""
    return _weekly_price_feature(spark, sf_dir, "price_max")


def price_expanding_min(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the expanding minimum of the weekly price per store and item."""
    return _weekly_price_feature(spark, sf_dir, "price_min")


def price_expanding_std(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the expanding sample standard deviation of the price; null with fewer than two prices."""
    return _weekly_price_feature(spark, sf_dir, "price_std")


def price_expanding_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the expanding mean of the weekly price per store and item."""
    return _weekly_price_feature(spark, sf_dir, "price_mean")


def price_previous(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each weekly price with the price from the previous listed week."""
    return _weekly_price_feature(spark, sf_dir, "prev_sell_price")


def promo_sigma(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag prices more than two standard deviations below their expanding mean."""
    return _weekly_price_feature(spark, sf_dir, "on_promotion")


def promo_vs_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag prices more than 10% below their expanding mean."""
    return _weekly_price_feature(spark, sf_dir, "ten_prc_promo")


def promo_vs_previous(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag prices more than 10% below the previous price."""
    return _weekly_price_feature(spark, sf_dir, "prev_wk_promo")


def zero_flag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag each panel row with 1 if sales are zero and 0 otherwise, including when sales are null."""
    panel = build_released_panel(RetailData.read(spark, sf_dir))
    return panel.select(*DAY_KEY, is_zero(F.col("sales")).alias("is_zero"))


def rolling_zero_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count zero-sales days over rolling windows of 7, 14, 30, 60 and 180 days."""
    return _daily_sales_features(spark, sf_dir, history.rolling_features("zeros"))


def rolling_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the rolling mean of sales over 7, 14, 30, 60 and 180 days."""
    return _daily_sales_features(spark, sf_dir, history.rolling_features("mean"))


def rolling_std(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the rolling sample standard deviation of sales over 7, 14, 30, 60 and 180 days."""
    return _daily_sales_features(spark, sf_dir, history.rolling_features("std"))


def rolling_diff_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the rolling mean of day-over-day sales differences over 7, 14, 30, 60 and 180 days."""
    return _daily_sales_features(spark, sf_dir, history.rolling_features("diff_mean"))


def rolling_max(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the rolling maximum of daily sales over 7, 14, 30, 60 and 180 days."""
    return _daily_sales_features(spark, sf_dir, history.rolling_features("max"))


def sales_lags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute sales lags of 0 to 14 days."""
    return _daily_sales_features(spark, sf_dir, history.lags())


def level_daily_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean sales per item and day across the stores that have released the item."""
    return levels.level_daily_mean(build_released_panel(RetailData.read(spark, sf_dir)))


def level_rolling_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute rolling means of the item-level daily mean, keyed by item and day."""
    return levels.item_rolling_means(
        build_released_panel(RetailData.read(spark, sf_dir))
    )


def drop_warmup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the series and day keys of the history feature table, which excludes the warm-up period."""
    data = RetailData.read(spark, sf_dir)
    return history.build_feature_table(
        build_released_panel(data), data.timeline.last_day
    ).select(*DAY_KEY)


def feature_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the key, label and model input columns from the grid."""
    grid_df = grid.build_unencoded_grid(RetailData.read(spark, sf_dir))
    return grid_df.select(*DAY_KEY, "sales", *grid.input_columns(grid_df))


def drop_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop grid rows with a null in the label or any known input."""
    return feature_columns(spark, sf_dir).dropna()


def semi_join_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter the rolling means to the series in the export template."""
    template = read_source(spark, sf_dir, "forecast_template")
    return selection.filter_by_series(rolling_mean(spark, sf_dir), template)


def horizon_shift(spark: SparkSession, sf_dir: str, step: int = 14) -> DataFrame:
    """Return the grid with all 47 sales features lagged by ``step`` days; grid columns are not lagged."""
    feature_store = new_feature_store(spark, sf_dir, by_series=True)
    return training_tables.with_lagged_features(
        feature_store.get("base_grid"), feature_store.get_all(SALES_FEATURES), step
    )


def join_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join the stored grid with its history features and target encodings, without applying a lag."""
    feature_store = new_feature_store(spark, sf_dir, by_series=True)
    return training_tables.join_feature_tables(
        feature_store.get("base_grid"), *feature_store.get_all(SALES_FEATURES)
    )


def time_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each panel row to the train, valid or predict split by day."""
    data = RetailData.read(spark, sf_dir)
    return build_released_panel(data).select(
        *DAY_KEY, assign_split(data.timeline).alias("role")
    )


def _weekly_price_feature(spark: SparkSession, sf_dir: str, column: str) -> DataFrame:
    price_stats = prices.price_statistics(read_source(spark, sf_dir, "sell_prices"))
    return prices.with_promotion_flags(price_stats).select(
        *PRICE_KEY, "sell_price", column
    )


def _daily_sales_features(
    spark: SparkSession, sf_dir: str, features: Sequence[Rolling]
) -> DataFrame:
    panel = build_released_panel(RetailData.read(spark, sf_dir))
    return with_rolling(panel.select(*DAY_KEY, "sales"), features).drop("sales")


def _weekly_price_feature_sql(column: str) -> str:
    return f"SELECT store_id, item_id, wm_yr_wk, sell_price, {column} FROM ({FLAGGED_PRICES_SQL})"


def _daily_sales_features_sql(columns: str) -> str:
    return f"SELECT id, d, {columns} FROM ({with_daily_terms_sql(PANEL_SQL)})"


PRICE_MAX_SQL = _weekly_price_feature_sql("price_max")
PRICE_MIN_SQL = _weekly_price_feature_sql("price_min")
PRICE_STD_SQL = _weekly_price_feature_sql("price_std")
PRICE_MEAN_SQL = _weekly_price_feature_sql("price_mean")
PREVIOUS_PRICE_SQL = _weekly_price_feature_sql("prev_sell_price")
BELOW_BAND_SQL = _weekly_price_feature_sql("on_promotion")
BELOW_MEAN_SQL = _weekly_price_feature_sql("ten_prc_promo")
BELOW_PREVIOUS_SQL = _weekly_price_feature_sql("prev_wk_promo")

ZERO_FLAG_SQL = _daily_sales_features_sql("is_zero")
ROLLING_ZEROS_SQL = _daily_sales_features_sql(rolling_sql("rolling_zero"))
ROLLING_MEAN_SQL = _daily_sales_features_sql(rolling_sql("rm"))
ROLLING_STD_SQL = _daily_sales_features_sql(rolling_sql("std"))
ROLLING_DIFF_MEAN_SQL = _daily_sales_features_sql(rolling_sql("diff_rm"))
ROLLING_MAX_SQL = _daily_sales_features_sql(rolling_sql("max"))
LAGS_SQL = _daily_sales_features_sql(lags_sql())
DAY_ROLES_SQL = _daily_sales_features_sql(
    "IF(d <= 1913, 'train', IF(d <= 1941, 'valid', 'predict')) AS role"
)

POST_WARMUP_DAYS_SQL = f"SELECT id, d FROM ({HISTORY_FEATURES_SQL})"
COMPLETE_ROWS_SQL = f"FROM ({KNOWN_INPUTS_SQL}) WHERE COLUMNS(*) IS NOT NULL"
TEMPLATE_MEANS_SQL = f"FROM ({ROLLING_MEAN_SQL}) SEMI JOIN forecast_template USING (id)"
JOINED_FEATURES_SQL = f"""
FROM ({BASE_GRID_SQL})
LEFT JOIN ({HISTORY_FEATURES_SQL}) USING (id, d)
LEFT JOIN ({TARGET_ENCODINGS_SQL}) USING (id, d)
"""
LAGGED_FEATURES_SQL = f"""
FROM ({BASE_GRID_SQL}) JOIN (
    SELECT id, d, lag(COLUMNS('^(rolling_zero|rm|std|diff_rm|max|lag)_[0-9]+$|_enc$'), 14)
        OVER (PARTITION BY id ORDER BY d)
    FROM ({JOINED_FEATURES_SQL})) USING (id, d)
"""

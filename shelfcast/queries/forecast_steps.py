"""Queries for the individual pipeline steps from training table to export."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import DAY_KEY
from shelfcast.learning import scoring
from shelfcast.learning.settings import QUICK_SETTINGS, BoostSettings
from shelfcast.operators import forecasts
from shelfcast.operators.grid import build_unencoded_grid
from shelfcast.operators.panel import build_released_panel
from shelfcast.operators.reports import updated_panel
from shelfcast.operators.training_tables import (
    first_day_for_scoring,
    first_day_for_training,
)
from shelfcast.plans.recursive import PER_STORE, fit_recursive, forecast_block
from shelfcast.queries.export import ENSEMBLE_MEAN_SQL, LATEST_ORIGIN_SQL
from shelfcast.queries.forecasting import (
    BASELINE_FORECAST_SQL,
    RECURSIVE_BASELINE_SQL,
    baseline_forecast,
    recursive_baseline,
)
from shelfcast.queries.training import (
    leaf_values_sql,
    build_recursive_table,
    rows_with_role_sql,
)
from shelfcast.queries.updates import UPDATED_PANEL_SQL
from shelfcast.sources.retail import RetailData, read_source
from shelfcast.sources.table import save_table


def fit_tweedie_trees(
    spark: SparkSession, sf_dir: str, settings: BoostSettings = QUICK_SETTINGS
) -> DataFrame:
    """Fit one model per store and return its learning curve: leaf count, gain and RMSE per tree."""
    data = RetailData.read(spark, sf_dir)
    grid = build_unencoded_grid(data, first_day_for_training(data.timeline))
    return fit_recursive(grid, data.timeline, settings).selectExpr(
        *PER_STORE,
        "tree_no",
        "size(array_compact(nodes.leaf_value)) AS n_leaves",
        "aggregate(gains, 0D, (total, gain) -> total + gain) AS gain",
        "train_rmse",
        "valid_rmse",
        "best_round",
    )


def model_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save and reload a copy of the store models, then score the validation split with it."""
    models = save_table(read_source(spark, sf_dir, "store_models"), "store_models")
    validation_df = build_recursive_table(RetailData.read(spark, sf_dir)).filter(
        "role = 'valid'"
    )
    return (
        scoring.predict(validation_df, models, PER_STORE, DAY_KEY)
        .drop("n_trees")
        .dropna()
    )


def predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the first horizon block using all trees of the saved store models."""
    data = RetailData.read(spark, sf_dir)
    models = read_source(spark, sf_dir, "store_models")
    grid = build_unencoded_grid(data, first_day_for_scoring(data.timeline.last_day + 1))
    return (
        forecast_block(grid, models, data.timeline, block_no=1)
        .select(*DAY_KEY, "sales")
        .dropna()
    )


def write_back(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update panel sales with the latest reported values, without persisting the result."""
    panel = build_released_panel(RetailData.read(spark, sf_dir)).select(
        *DAY_KEY, "sales"
    )
    return updated_panel(panel, read_source(spark, sf_dir, "sales_reports"))


def union_forecasts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the two baseline forecasts into one long-format table for comparison or ensembling."""
    return forecasts.stack_forecasts(
        {
            "delayed_mean": baseline_forecast(spark, sf_dir),
            "recursive_mean": recursive_baseline(spark, sf_dir),
        }
    )


def pivot_horizon(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot the latest ensemble forecast to one column per day; missing forecasts are null."""
    runs, origin = forecasts.get_latest_runs(
        read_source(spark, sf_dir, "past_forecasts")
    )
    day_columns = forecasts.get_template_day_columns(
        read_source(spark, sf_dir, "forecast_template")
    )
    return forecasts.to_wide(forecasts.ensemble_mean(runs), origin, day_columns)


def join_template(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join the template ids with the wide ensemble forecast, leaving nulls unfilled."""
    template = read_source(spark, sf_dir, "forecast_template")
    return forecasts.conform_to_template(pivot_horizon(spark, sf_dir), template)


def fill_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill nulls in the wide ensemble forecast, including for series that are not in the template."""
    return pivot_horizon(spark, sf_dir).fillna(forecasts.FILL_VALUE)


VALIDATION_FORECAST_SQL = f"""
SELECT id, d, exp(sum(leaf_value)) AS forecast
FROM ({leaf_values_sql(rows_with_role_sql("valid"))}) GROUP BY ALL
"""
UPDATED_SALES_SQL = f"SELECT id, d, sales FROM ({UPDATED_PANEL_SQL})"
BASELINES_SQL = f"""
SELECT 'delayed_mean' AS forecaster, id, d, sales FROM ({BASELINE_FORECAST_SQL})
UNION ALL SELECT 'recursive_mean', id, d, sales FROM ({RECURSIVE_BASELINE_SQL})
"""

_DAYS_SQL = ", ".join(
    f"max(sales) FILTER (d = origin_d + {day}) AS f{day}" for day in range(1, 29)
)

WIDE_ENSEMBLE_SQL = f"SELECT id, {_DAYS_SQL} FROM ({ENSEMBLE_MEAN_SQL}) WHERE {LATEST_ORIGIN_SQL} GROUP BY id"
TEMPLATE_ENSEMBLE_SQL = f"FROM (SELECT id FROM forecast_template) LEFT JOIN ({WIDE_ENSEMBLE_SQL}) USING (id)"
FILLED_ENSEMBLE_SQL = (
    f"SELECT id, coalesce(COLUMNS('^f[0-9]+$'), 1) FROM ({WIDE_ENSEMBLE_SQL})"
)

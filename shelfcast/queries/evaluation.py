"""Accuracy metrics for stored forecast runs."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import accuracy, scaled_error
from shelfcast.queries.export import ENSEMBLE_MEAN_SQL, FORECASTS_SQL
from shelfcast.queries.grid import CALENDAR_SQL, LONG_SALES_SQL
from shelfcast.sources.retail import RetailData, read_source


def forecast_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the RMSE of every stored run and of the ensemble, by store and department."""
    return accuracy.forecast_accuracy(*_read_forecasts_and_sales(spark, sf_dir))


def accuracy_by_step(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare direct and recursive errors by forecast step, on the same series and days."""
    return accuracy.accuracy_by_step(*_read_forecasts_and_sales(spark, sf_dir))


def ensemble_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit per-store ensemble weights for the three direct forecasts and compare them with equal weights."""
    return accuracy.fit_ensemble_weights(*_read_forecasts_and_sales(spark, sf_dir))


def weighted_scaled_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the revenue-weighted scaled error (WRMSSE) of every stored run at twelve hierarchy levels."""
    forecasts = read_source(spark, sf_dir, "past_forecasts")
    return scaled_error.weighted_scaled_error(forecasts, RetailData.read(spark, sf_dir))


def _read_forecasts_and_sales(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_source(spark, sf_dir, "past_forecasts"), read_source(
        spark, sf_dir, "unit_sales"
    )


_ACTUALS_SQL = (
    f"SELECT * RENAME (sales AS actual) FROM ({LONG_SALES_SQL}) WHERE sales IS NOT NULL"
)

FORECAST_ACCURACY_SQL = f"""
WITH runs AS (
    {FORECASTS_SQL} UNION ALL BY NAME SELECT 'ensemble' AS forecaster, * FROM ({ENSEMBLE_MEAN_SQL}))
SELECT forecaster, origin_d, actuals.store_id, dept_id, count(*) AS n_pairs,
    sum(actual)::BIGINT AS actual_units, sum(sales) AS forecast_units,
    sqrt(avg((sales - actual) ^ 2)) AS rmse
FROM runs JOIN ({_ACTUALS_SQL}) actuals USING (id, d)
WHERE sales IS NOT NULL
GROUP BY ALL
"""

ACCURACY_BY_STEP_SQL = f"""
WITH shared AS (
    FROM ({FORECASTS_SQL}) WHERE forecaster IN ('stores', 'depts', 'cats', 'recursive')
    QUALIFY count(sales) OVER (PARTITION BY origin_d, id, d) = 4)
SELECT forecaster, cat_id, (d - origin_d + 1) // 2 * 2 AS step, count(*) AS n_cells,
    sqrt(avg((sales - actual) ^ 2)) AS rmse, avg(abs(sales - actual)) AS mae
FROM shared JOIN ({_ACTUALS_SQL}) USING (id, d)
GROUP BY ALL
"""

_MEMBERSHIP_SQL = " UNION ALL ".join(
    f"SELECT id, '{name}' AS level_name, [{', '.join(columns)}]::VARCHAR[]::VARCHAR AS grp FROM unit_sales"
    for name, columns in scaled_error.LEVELS.items()
)

WEIGHTED_SCALED_ERROR_SQL = f"""
WITH members AS ({_MEMBERSHIP_SQL}),
daily AS (
    SELECT level_name, grp, d,
        coalesce(sum(sales), 0) AS units, coalesce(sum(sales * sell_price), 0) AS revenue
    FROM ({LONG_SALES_SQL})
    JOIN ({CALENDAR_SQL}) USING (d)
    LEFT JOIN (SELECT DISTINCT * FROM sell_prices) USING (store_id, item_id, wm_yr_wk)
    JOIN members USING (id)
    GROUP BY ALL),
changes AS (
    SELECT *, units - lag(units) OVER (PARTITION BY level_name, grp ORDER BY d) AS change,
        min(d) FILTER (units != 0) OVER (PARTITION BY level_name, grp) AS first_sale
    FROM daily),
predicted AS (
    SELECT forecaster, origin_d, level_name, grp, d, sum(sales) AS forecast
    FROM ({FORECASTS_SQL}) JOIN members USING (id) GROUP BY ALL),
groups AS (
    SELECT forecaster, origin_d, level_name, grp,
        avg(change ^ 2) FILTER (d > first_sale AND d <= origin_d) AS scale,
        avg((coalesce(forecast, 0) - units) ^ 2) FILTER (d > origin_d) AS mean_square,
        sum(revenue) FILTER (d BETWEEN origin_d - 27 AND origin_d) AS weight
    FROM changes
    JOIN (SELECT DISTINCT forecaster, origin_d FROM past_forecasts) ON d <= origin_d + 28
    LEFT JOIN predicted USING (forecaster, origin_d, level_name, grp, d)
    GROUP BY ALL)
SELECT forecaster, origin_d, level_name, count(*) AS n_groups,
    sum(weight * sqrt(mean_square / scale)) / nullif(sum(weight), 0) AS score
FROM groups WHERE scale > 0
GROUP BY ALL
"""

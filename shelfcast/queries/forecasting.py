"""Forecasting queries for the baselines and the direct and recursive strategies.

Queries that train boosted models default to ``QUICK_SETTINGS``. They write their models,
forecasts and exports under ``output``, which defaults to a new path in the shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import DAY_KEY, RUN_KEY
from shelfcast.learning import explaining
from shelfcast.learning.scoring import predict
from shelfcast.learning.settings import QUICK_SETTINGS, BoostSettings
from shelfcast.operators import baselines
from shelfcast.operators.forecasts import build_export_table
from shelfcast.operators.grid import build_unencoded_grid
from shelfcast.operators.panel import build_released_panel
from shelfcast.operators.prices import deduplicate_prices
from shelfcast.operators.reports import updated_panel
from shelfcast.operators.training_tables import (
    RECURSIVE_BLOCK_DAYS,
    first_day_for_scoring,
    first_day_for_training,
)
from shelfcast.plans import publishing, recursive
from shelfcast.plans.direct import DirectForecaster, run_direct
from shelfcast.plans.recursive import PER_STORE
from shelfcast.queries.features import (
    RECURSIVE_COLUMNS_SQL,
    feature_table_sql,
    full_window_sql,
)
from shelfcast.queries.grid import CALENDAR_SQL, PANEL_SQL, new_feature_store
from shelfcast.queries.ingest import as_csv
from shelfcast.queries.training import (
    KNOWN_INPUTS_SQL,
    VALIDATION_CURVE_SQL,
    leaf_values_sql,
    build_recursive_table,
    rows_with_role_sql,
    early_stopping_curve,
    visited_nodes_sql,
)
from shelfcast.queries.updates import UPDATED_PANEL_SQL
from shelfcast.session import checkpoint, new_scratch_path
from shelfcast.sources.export import Export
from shelfcast.sources.retail import (
    CSV_READERS,
    RetailData,
    read_source,
    sales_timeline,
)
from shelfcast.sources.table import Partitioning, Table, save_table
from shelfcast.timeline import Timeline

# Offset of each backtest origin, in horizons before the last observed day.
BACKTEST_HORIZONS_BACK = (5, 4, 3)


def baseline_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each horizon day as the series' 30-day mean lagged by one horizon; include date and price."""
    data = RetailData.read(spark, sf_dir)
    first_day = data.timeline.last_day - data.timeline.horizon - baselines.BASELINE_DAYS
    panel = build_released_panel(
        data, first_day, weekly=deduplicate_prices(data.prices)
    )
    return (
        baselines.delayed_mean_forecast(panel, data.timeline)
        .join(F.broadcast(data.calendar.select("d", "date")), "d")
        .select(*DAY_KEY, "date", "sell_price", "sales")
    )


def recursive_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each horizon day as the mean of the preceding 30 days, including earlier forecasts."""
    data = RetailData.read(spark, sf_dir)
    panel = build_released_panel(data, data.timeline.last_day - baselines.BASELINE_DAYS)
    return baselines.recursive_mean_forecast(panel, data.timeline)


def direct_by_store(
    spark: SparkSession,
    sf_dir: str,
    settings: BoostSettings = QUICK_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Compute and save a direct forecast using one model per store and two-day step."""
    return DirectForecaster(
        new_feature_store(spark, sf_dir, output, by_series=True), "stores", settings
    ).forecast()


def direct_by_store_dept(
    spark: SparkSession,
    sf_dir: str,
    settings: BoostSettings = QUICK_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Compute and save a direct forecast using one model per store, department and two-day step."""
    return DirectForecaster(
        new_feature_store(spark, sf_dir, output, by_series=True), "depts", settings
    ).forecast()


def direct_by_store_cat(
    spark: SparkSession,
    sf_dir: str,
    settings: BoostSettings = QUICK_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Compute and save a direct forecast using one model per store, category and two-day step."""
    return DirectForecaster(
        new_feature_store(spark, sf_dir, output, by_series=True), "cats", settings
    ).forecast()


def direct_end_to_end(
    spark: SparkSession,
    sf_dir: str,
    settings: BoostSettings = QUICK_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Run the direct pipeline on the four CSV inputs and export the ensemble of its three forecasts."""
    input_dir = as_csv(spark, sf_dir, *CSV_READERS)
    return run_direct(
        spark, input_dir, output or new_scratch_path(spark, "direct"), settings, "csv"
    ).read()


def recursive_end_to_end(
    spark: SparkSession,
    sf_dir: str,
    settings: BoostSettings = QUICK_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Run the recursive pipeline end to end: fit new store models and export their forecast."""
    return recursive.run_recursive(
        spark, sf_dir, output or new_scratch_path(spark, "recursive"), settings
    ).read()


def publish_forecast_runs(
    spark: SparkSession,
    sf_dir: str,
    settings: BoostSettings = QUICK_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Publish all four runs twice to exercise idempotency, then join the archive with the CSV exports."""
    output = output or new_scratch_path(spark, "published")
    publishing.publish_runs(spark, sf_dir, output, settings)
    archive = publishing.publish_runs(spark, sf_dir, output, settings)
    origin = sales_timeline(read_source(spark, sf_dir, "unit_sales")).last_day
    return archive.join(
        publishing.exported_cells(spark, output, origin), [*RUN_KEY, *DAY_KEY], "left"
    )


def recursive_forecast(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Compute, save and export a recursive forecast using the saved store models."""
    data = RetailData.read(spark, sf_dir)
    models = read_source(spark, sf_dir, "store_models")
    last_day = data.timeline.last_day
    grid = build_unencoded_grid(data, first_day_for_scoring(last_day + 1))
    blocks = recursive.forecast_recursively(grid, models, data.timeline)
    output = output or new_scratch_path(spark, "recursive")
    forecast = Table(spark, f"{output}/forecast").write(
        blocks.select(*DAY_KEY, "block_no", "sales").dropna()
    )
    export = Export(spark, f"{output}/export")
    export.write(
        build_export_table(
            forecast, read_source(spark, sf_dir, "forecast_template"), last_day
        )
    )
    return forecast


def explain_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decompose the saved store models' first-block forecasts into a baseline times one factor per feature."""
    features_df = checkpoint(build_recursive_table(RetailData.read(spark, sf_dir)))
    models = read_source(spark, sf_dir, "store_models")
    models_with_counts = explaining.with_node_rows(
        models, features_df.filter("role = 'train'"), PER_STORE
    )
    return explaining.explain(
        features_df.filter("role = 'predict'"), models_with_counts, PER_STORE, DAY_KEY
    )


def reforecast_after_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reforecast the second block from reported rather than predicted sales, and save the result."""
    data = RetailData.read(spark, sf_dir)
    models = read_source(spark, sf_dir, "store_models")
    as_of_day = data.timeline.last_day + RECURSIVE_BLOCK_DAYS
    reports = read_source(spark, sf_dir, "sales_reports").filter(
        F.col("d") <= as_of_day
    )
    grid = updated_panel(
        build_unencoded_grid(data, first_day_for_scoring(as_of_day + 1)), reports
    )
    forecast = recursive.forecast_block(grid, models, data.timeline, block_no=2)
    return save_table(forecast.select(*DAY_KEY, "sales").dropna(), "reforecast")


def predict_best_round(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the first block with each saved model truncated at its best validation round."""
    models = read_source(spark, sf_dir, "store_models")
    features_df = checkpoint(
        build_recursive_table(RetailData.read(spark, sf_dir)).filter("role != 'train'")
    )
    best_rounds = (
        early_stopping_curve(features_df, models)
        .select(*PER_STORE, "best_round")
        .distinct()
    )
    truncated_models = models.join(best_rounds, list(PER_STORE), "left").filter(
        "tree_no <= nvl(best_round, tree_no)"
    )
    predictions = predict(
        features_df.filter("role = 'predict'"),
        truncated_models,
        PER_STORE,
        [*DAY_KEY, *PER_STORE],
    )
    return predictions.dropna().selectExpr(
        *DAY_KEY, *PER_STORE, "n_trees AS best_round", "forecast AS sales"
    )


def rolling_backtest(
    spark: SparkSession, sf_dir: str, settings: BoostSettings = QUICK_SETTINGS
) -> DataFrame:
    """Backtest the recursive strategy at three historical origins and save the forecasts."""
    data = RetailData.read(spark, sf_dir)
    timeline = data.timeline
    origins = [
        timeline.last_day - n_horizons * timeline.horizon
        for n_horizons in BACKTEST_HORIZONS_BACK
    ]
    grid = build_unencoded_grid(
        data, first_day_for_training(Timeline(min(origins))), reused=True
    )
    forecasts = recursive.backtest(grid, timeline, origins, settings)
    return save_table(forecasts, "backtest", Partitioning("origin_d"))


BASELINE_FORECAST_SQL = f"""
SELECT id, d, date, sell_price, {full_window_sql("avg", "sales", 30, shift=28)} AS sales
FROM ({PANEL_SQL})
JOIN ({CALENDAR_SQL}) USING (d, wm_yr_wk)
LEFT JOIN (SELECT DISTINCT * FROM sell_prices) USING (store_id, item_id, wm_yr_wk)
QUALIFY d > 1941
"""

RECURSIVE_BASELINE_SQL = f"""
WITH RECURSIVE panel AS ({PANEL_SQL}),
days AS (
    SELECT id, 1941 AS d, list(sales ORDER BY d) AS history
    FROM panel WHERE d BETWEEN 1912 AND 1941 GROUP BY id
    UNION ALL
    SELECT id, d + 1, list_append(history, list_avg(history[-least(len(history), 30):]))
    FROM days WHERE d < 1969)
SELECT id, d, history[-1] AS sales FROM panel LEFT JOIN days USING (id, d) WHERE d > 1941
"""


def _block_forecast_sql(panel_sql: str, first_day: int) -> str:
    """Build SQL that scores a 14-day block with all saved trees, using the sales in ``panel_sql``."""
    features_sql = feature_table_sql(RECURSIVE_COLUMNS_SQL, panel_sql)
    inputs_sql = f"""
        FROM ({KNOWN_INPUTS_SQL}) LEFT JOIN (SELECT * REPLACE (d + 14 AS d) FROM ({features_sql})) USING (id, d)
        WHERE d BETWEEN {first_day} AND {first_day + 13}"""
    return f"SELECT id, d, exp(sum(leaf_value)) AS sales FROM ({leaf_values_sql(inputs_sql)}) GROUP BY ALL"


FIRST_BLOCK_SQL = _block_forecast_sql(PANEL_SQL, 1942)

_PANEL_WITH_FORECASTS_SQL = f"""
SELECT id, d, coalesce(first_block.sales, panel.sales) AS sales
FROM ({PANEL_SQL}) panel LEFT JOIN first_block USING (id, d)
"""

RECURSIVE_FORECAST_SQL = f"""
WITH first_block AS MATERIALIZED ({FIRST_BLOCK_SQL})
SELECT id, d, 1 AS block_no, sales FROM first_block
UNION ALL SELECT id, d, 2, sales FROM ({_block_forecast_sql(_PANEL_WITH_FORECASTS_SQL, 1956)})
"""

REFORECAST_SQL = _block_forecast_sql(UPDATED_PANEL_SQL, 1956)

BEST_ROUND_FORECAST_SQL = f"""
SELECT id, d, store_id, max(tree_no) AS best_round, exp(sum(leaf_value)) AS sales
FROM ({leaf_values_sql(rows_with_role_sql("predict"))})
LEFT JOIN (FROM ({VALIDATION_CURVE_SQL}) WHERE is_best) USING (store_id)
WHERE tree_no <= coalesce(round_no, tree_no)
GROUP BY ALL
"""

FORECAST_FACTORS_SQL = f"""
WITH RECURSIVE reached AS MATERIALIZED (
    SELECT store_id, tree_no, node, count(*) AS n FROM ({visited_nodes_sql(rows_with_role_sql("train"))})
    GROUP BY ALL),
all_nodes AS (
    SELECT store_id, tree_no, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true)
    FROM store_models),
branches AS MATERIALIZED (
    SELECT store_id, tree_no, node, parent, feature,
        coalesce(coalesce(n, 0) / sum(n) OVER (PARTITION BY store_id, tree_no, parent), 0.5) AS share
    FROM (SELECT store_id, tree_no, node AS parent, feature, unnest([left_node, right_node]) AS node
          FROM all_nodes WHERE feature IS NOT NULL)
    LEFT JOIN reached USING (store_id, tree_no, node)),
climbing AS (
    SELECT store_id, tree_no, node, leaf_value AS part FROM all_nodes WHERE feature IS NULL
    UNION ALL
    SELECT store_id, tree_no, parent, part * share FROM climbing JOIN branches USING (store_id, tree_no, node)),
worth AS (SELECT store_id, tree_no, node, sum(part) AS own FROM climbing GROUP BY ALL)
SELECT id, d, coalesce(branches.feature, 'baseline') AS feature, count(parent) AS n_splits,
    exp(sum(own - coalesce(above, 0))) AS factor
FROM ({visited_nodes_sql(rows_with_role_sql("predict"))})
JOIN worth USING (store_id, tree_no, node)
LEFT JOIN branches USING (store_id, tree_no, node)
LEFT JOIN worth parents (store_id, tree_no, parent, above) USING (store_id, tree_no, parent)
GROUP BY ALL
"""

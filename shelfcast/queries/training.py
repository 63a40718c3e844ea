"""Queries that build training tables and fit, inspect and tune models.

Boosting queries take their settings as an argument, and most default to ``QUICK_SETTINGS``. Queries that
save models write them to a ``Table`` at ``output``, or by default to a new one in the checkpoint directory.
"""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.columns import DAY_KEY
from shelfcast.learning import bins, explaining, regression, scoring
from shelfcast.learning.settings import QUICK_SETTINGS, BoostSettings
from shelfcast.learning.stopping import best_trees, stop_early
from shelfcast.operators import training_tables
from shelfcast.operators.grid import input_columns, build_unencoded_grid
from shelfcast.plans import tuning
from shelfcast.plans.direct import DirectForecaster
from shelfcast.plans.feature_store import SALES_FEATURES
from shelfcast.plans.recursive import PER_STORE, fit_on_table, save_store_models
from shelfcast.queries.features import (
    HISTORY_FEATURES_SQL,
    RECURSIVE_FEATURES_SQL,
    TARGET_ENCODINGS_SQL,
)
from shelfcast.queries.grid import BASE_GRID_SQL, new_feature_store
from shelfcast.session import checkpoint, new_scratch_path
from shelfcast.sources.retail import RetailData, read_source
from shelfcast.sources.table import save_table

# One exact split per round with no row or feature subsampling, so that training is deterministic.
STUMP_SETTINGS = BoostSettings(
    rounds=20,
    max_leaves=2,
    min_leaf_rows=1,
    min_gain=-math.inf,
    max_bins=None,
    row_fraction=1.0,
    input_fraction=1.0,
)
STUMP_INPUT_PREFIXES = ("lag_", "snap_", "tm_")
CANDIDATE_SETTINGS = (
    QUICK_SETTINGS,
    replace(QUICK_SETTINGS, rounds=12, rate=0.3, max_leaves=8, input_fraction=1.0),
    replace(QUICK_SETTINGS, rounds=40, patience=10, rate=0.1, min_leaf_rows=400),
    replace(QUICK_SETTINGS, rounds=12, rate=0.3, max_bins=100, row_fraction=1.0),
    replace(
        QUICK_SETTINGS, rounds=40, patience=10, rate=0.1, max_leaves=16, max_bins=100
    ),
)
# Up to 600 splits per model, so that each of the 67 features has many chances to be selected.
FEATURE_IMPORTANCE_SETTINGS = replace(
    QUICK_SETTINGS, rounds=40, rate=0.1, max_leaves=16, min_leaf_rows=50
)


def build_recursive_table(data: RetailData) -> DataFrame:
    """Build the recursive training table from only the required days, leaving the hierarchy unencoded."""
    grid = build_unencoded_grid(
        data, training_tables.first_day_for_training(data.timeline)
    )
    return training_tables.recursive_training_table(grid, data.timeline)


def recursive_training_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the recursive models' train, valid and first-block rows, with features lagged 14 days."""
    return _select_model_columns(build_recursive_table(RetailData.read(spark, sf_dir)))


def direct_training_table(
    spark: SparkSession, sf_dir: str, step: int = 14
) -> DataFrame:
    """Return the train, valid and predict rows for one step's direct models, with their 67 features."""
    feature_store = new_feature_store(spark, sf_dir)
    feature_tables = feature_store.get_all(SALES_FEATURES)
    grid = feature_store.get("base_grid")
    timeline = feature_store.data.timeline
    return _select_model_columns(
        training_tables.direct_training_table(grid, feature_tables, timeline, step)
    )


def direct_training_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every direct model with its row counts, to detect segments with too little data before fitting."""
    data = RetailData.read(spark, sf_dir)
    return training_tables.direct_training_plan(
        build_unencoded_grid(data), data.timeline
    )


def feature_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-store percentiles of each recursive feature over the training rows."""
    train_df = build_recursive_table(RetailData.read(spark, sf_dir)).filter(
        "role = 'train'"
    )
    return bins.quantile_edges(train_df, PER_STORE, input_columns(train_df, ["role"]))


def fit_tweedie_stumps(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save decision stumps per store, and return each round's split and training error."""
    data = RetailData.read(spark, sf_dir)
    table = build_recursive_table(data).filter("role = 'train'")
    feature_cols = [
        name for name in table.columns if name.startswith(STUMP_INPUT_PREFIXES)
    ]
    train_df = checkpoint(table.select(*DAY_KEY, *PER_STORE, "sales", *feature_cols))
    cumulative_window = Window.partitionBy(*PER_STORE).orderBy("tree_no")
    stumps = (
        fit_on_table(train_df, data.timeline, STUMP_SETTINGS)
        .withColumn(
            "still_splitting", F.every(F.size("nodes") > 1).over(cumulative_window)
        )
        .filter("still_splitting")
    )
    save_table(
        scoring.to_store_models(stumps, PER_STORE), "stump_models", output=output
    )
    return stumps.selectExpr(
        *PER_STORE,
        "tree_no AS round_no",
        "nodes[0].feature AS feature",
        "nodes[0].threshold AS threshold",
        "gains[0] AS gain",
        "train_rmse",
    )


def tweedie_regression(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a five-term log-linear model per store, and forecast the validation days."""
    table = build_recursive_table(RetailData.read(spark, sf_dir))
    models = regression.fit_regression(table.filter("role = 'train'"), PER_STORE)
    saved_models = save_table(models, "regression_models", output=output)
    predictions = regression.predict_regression(
        table.filter("role = 'valid'"), saved_models, PER_STORE
    )
    return predictions.select(*DAY_KEY, *PER_STORE, "sales", "forecast")


def recursive_fit(
    spark: SparkSession,
    sf_dir: str,
    settings: BoostSettings = QUICK_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Fit and save a boosted model per store with training rows, then score validation days with the saved models."""
    data = RetailData.read(spark, sf_dir)
    table = checkpoint(build_recursive_table(data))
    saved_models = save_table(
        fit_on_table(table, data.timeline, settings), "recursive_models", output=output
    )
    passthrough_cols = [*DAY_KEY, *PER_STORE, "sales"]
    predictions = scoring.predict(
        table.filter("role = 'valid'"),
        best_trees(saved_models),
        PER_STORE,
        passthrough_cols,
    )
    return predictions.filter("n_trees > 0").withColumnRenamed("n_trees", "best_round")


def train_store_models(
    spark: SparkSession,
    sf_dir: str,
    settings: BoostSettings = BoostSettings(),
    output: str | None = None,
) -> DataFrame:
    """Train the full-size store models, save them for scoring, and return one row per tree node."""
    data = RetailData.read(spark, sf_dir)
    table = checkpoint(build_recursive_table(data))
    trees = save_store_models(
        table,
        data.timeline,
        settings,
        output or new_scratch_path(spark, "store_models"),
    )
    trees_with_counts = explaining.with_node_rows(
        trees, table.filter("role = 'train'"), PER_STORE
    )
    nodes = trees_with_counts.selectExpr(
        "*", "posexplode(arrays_zip(nodes, node_rows)) AS (node_no, node)"
    )
    return nodes.selectExpr(
        *PER_STORE,
        "tree_no",
        "node_no",
        "node.nodes.*",
        "node.node_rows AS n_rows",
        "valid_rmse",
        "best_round",
    )


def validation_early_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each saved model's validation RMSE per round up to early stopping, flagging the best round."""
    table = build_recursive_table(RetailData.read(spark, sf_dir))
    return early_stopping_curve(
        table, read_source(spark, sf_dir, "store_models")
    ).selectExpr(
        *PER_STORE,
        "tree_no AS round_no",
        "n_valid AS n_rows",
        "valid_rmse AS rmse",
        "tree_no = best_round AS is_best",
    )


def feature_importance(
    spark: SparkSession,
    sf_dir: str,
    settings: BoostSettings = FEATURE_IMPORTANCE_SETTINGS,
) -> DataFrame:
    """Rank the 67 features by their share of split gain across all trees of each store and step."""
    forecaster = DirectForecaster(new_feature_store(spark, sf_dir), "stores", settings)
    grid, feature_tables = forecaster.inputs
    feature_cols = [
        name for table in (grid, *feature_tables) for name in input_columns(table)
    ]
    return scoring.compute_feature_importance(
        forecaster.models(), [*forecaster.by, "step"], feature_cols
    )


def tune_learner(
    spark: SparkSession,
    sf_dir: str,
    candidates: Sequence[BoostSettings] = CANDIDATE_SETTINGS,
) -> DataFrame:
    """Save every candidate's validation RMSE per store, and return the best candidate for each store."""
    data = RetailData.read(spark, sf_dir)
    optional_features = training_tables.optional_inputs(
        data, training_tables.first_day_for_training(data.timeline)
    )
    scores = tuning.score_candidates(
        build_recursive_table(data), optional_features, data.timeline, candidates
    )
    return tuning.best_candidates(save_table(scores, "tuning_scores"))


def early_stopping_curve(table: DataFrame, models: DataFrame) -> DataFrame:
    """Compute the store models' curves on a training table's validation rows, truncated by early stopping."""
    curve = scoring.validation_curve(table.filter("role = 'valid'"), models, PER_STORE)
    return stop_early(curve, PER_STORE, BoostSettings.patience)


def _select_model_columns(table: DataFrame) -> DataFrame:
    return table.select(*DAY_KEY, "role", "sales", *input_columns(table, ["role"]))


KNOWN_INPUTS_SQL = f"""
SELECT * EXCLUDE (item_id, dept_id, cat_id, store_id, state_id, wm_yr_wk, date) FROM ({BASE_GRID_SQL})
"""


def _with_roles_sql(source_sql: str) -> str:
    return f"""
    WITH candidates AS ({source_sql})
    SELECT id, d, IF(d <= 1913, 'train', 'valid') AS role, * EXCLUDE (id, d)
    FROM candidates WHERE d <= 1941 AND COLUMNS(*) IS NOT NULL
    UNION ALL SELECT id, d, 'predict', * EXCLUDE (id, d) FROM candidates WHERE d > 1941"""


RECURSIVE_TRAINING_TABLE_SQL = _with_roles_sql(f"""
    FROM ({KNOWN_INPUTS_SQL})
    LEFT JOIN (SELECT * REPLACE (d + 14 AS d) FROM ({RECURSIVE_FEATURES_SQL}) WHERE d >= 1700) USING (id, d)
    WHERE d BETWEEN 1700 AND 1955""")

_DIRECT_SOURCES_SQL = f"""
WITH known AS MATERIALIZED ({KNOWN_INPUTS_SQL}),
from_sales AS MATERIALIZED (FROM ({HISTORY_FEATURES_SQL}) RIGHT JOIN ({TARGET_ENCODINGS_SQL}) USING (id, d))
"""


def _direct_rows_sql(step: int) -> str:
    return _with_roles_sql(f"""
        FROM known LEFT JOIN (SELECT * REPLACE (d + {step} AS d) FROM from_sales) USING (id, d)
        WHERE d <= 1941 OR d - {step} IN (1940, 1941)""")


DIRECT_TRAINING_TABLE_SQL = f"{_DIRECT_SOURCES_SQL} FROM ({_direct_rows_sql(14)})"

_ROLES_BY_STEP_SQL = " UNION ALL ".join(
    f"SELECT id, {step} AS step, role FROM ({_direct_rows_sql(step)})"
    f" UNION ALL SELECT DISTINCT id, {step}, NULL FROM known"
    for step in range(2, 29, 2)
)

DIRECT_TRAINING_PLAN_SQL = f"""
{_DIRECT_SOURCES_SQL},
segments AS (
    SELECT id, store_id, unnest(['stores', 'depts', 'cats']) AS segmentation,
        unnest(['all', dept_id, cat_id]) AS group_id
    FROM unit_sales)
SELECT segmentation, store_id, group_id, step, count(DISTINCT id) AS n_series,
    count(*) FILTER (role = 'train') AS n_train, count(*) FILTER (role = 'valid') AS n_valid,
    count(*) FILTER (role = 'predict') AS n_predict
FROM ({_ROLES_BY_STEP_SQL}) JOIN segments USING (id)
GROUP BY ALL
"""


def leaf_values_sql(source_sql: str) -> str:
    """Build SQL for the leaf value that each input row reaches in each of its store's saved trees."""
    return f"SELECT id, d, store_id, tree_no, leaf_value FROM ({visited_nodes_sql(source_sql)}) WHERE feature IS NULL"


def visited_nodes_sql(source_sql: str) -> str:
    """Build SQL for every node that each input row visits in its store's saved trees.

    Every split has a matching feature. The outer join only prevents joining all nodes to all inputs first.
    """
    return f"""
    WITH RECURSIVE inputs AS MATERIALIZED (
        FROM (SELECT id, d, COLUMNS(* EXCLUDE (id, d))::DOUBLE FROM ({source_sql}))
        UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id, d))))),
    nodes AS (
        SELECT store_id, tree_no, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true)
        FROM store_models),
    walk AS (
        SELECT id, d, store_id, tree_no, 0 AS node
        FROM (SELECT DISTINCT id, d FROM inputs) JOIN unit_sales USING (id) JOIN store_models USING (store_id)
        UNION ALL
        SELECT id, d, store_id, tree_no, IF(coalesce(value <= threshold, null_left), left_node, right_node)
        FROM walk JOIN nodes USING (store_id, tree_no, node) LEFT JOIN inputs USING (id, d, feature)
        WHERE feature IS NOT NULL)
    FROM walk JOIN nodes USING (store_id, tree_no, node)"""


def rows_with_role_sql(role: str) -> str:
    return f"SELECT * EXCLUDE (role) FROM ({RECURSIVE_TRAINING_TABLE_SQL}) WHERE role = '{role}'"


VALIDATION_CURVE_SQL = f"""
WITH valid AS MATERIALIZED ({rows_with_role_sql("valid")}),
scored AS (
    SELECT *, exp(sum(leaf_value) OVER (PARTITION BY id, d ORDER BY tree_no)) AS forecast
    FROM ({leaf_values_sql("FROM valid")})),
curve AS (
    SELECT store_id, tree_no AS round_no, count(*) AS n_rows, sqrt(avg((forecast - sales) ^ 2)) AS rmse
    FROM scored JOIN valid USING (id, d) GROUP BY ALL),
tracked AS (
    SELECT *,
        arg_min(round_no, (round(rmse, 12), round_no)) OVER (PARTITION BY store_id ORDER BY round_no)
            AS best
    FROM curve),
kept AS (
    FROM tracked
    QUALIFY round_no <= coalesce(
        min(round_no) FILTER (round_no - best >= 50) OVER (PARTITION BY store_id), round_no))
SELECT store_id, round_no, n_rows, rmse, round_no = max(best) OVER (PARTITION BY store_id) AS is_best
FROM kept
"""

"""Recursive forecasting: one model per store, with each block's forecasts used as inputs to the next."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import DAY_KEY
from shelfcast.learning.blocks import Blocking
from shelfcast.learning.boosting import fit_trees
from shelfcast.learning.scoring import to_store_models, predict
from shelfcast.learning.settings import BoostSettings, ModelSpec
from shelfcast.learning.stopping import best_trees
from shelfcast.operators.forecasts import to_forecast_runs, build_export_table
from shelfcast.operators.grid import input_columns
from shelfcast.operators.panel import apply_updates
from shelfcast.operators.selection import filter_day_range
from shelfcast.operators.training_tables import (
    RECURSIVE_BLOCK_DAYS,
    first_day_for_scoring,
    first_day_for_training,
    recursive_inputs,
    recursive_training_table,
)
from shelfcast.plans.feature_store import FeatureStore
from shelfcast.session import (
    DAYS_PER_SERIES,
    checkpoint,
    configure_for_series_joins,
    repartition_by_keys,
)
from shelfcast.sources.export import Export
from shelfcast.sources.fingerprints import require_same_inputs
from shelfcast.sources.retail import RetailData, read_source
from shelfcast.sources.table import Table, materialize
from shelfcast.timeline import Timeline

PER_STORE = ("store_id",)


def fit_on_table(
    training_df: DataFrame,
    timeline: Timeline,
    settings: BoostSettings,
    by: Sequence[str] = PER_STORE,
) -> DataFrame:
    """Fit one model per segment on all input columns. Scans ``training_df`` twice."""
    spec = ModelSpec(settings, tuple(input_columns(training_df, [*by, "role"])))
    blocking = Blocking.measure(training_df, by, settings.rows_per_block)
    return fit_trees(training_df, blocking, {0: spec}, timeline).drop("variant")


def fit_recursive(
    grid: DataFrame,
    timeline: Timeline,
    settings: BoostSettings,
    by: Sequence[str] = PER_STORE,
) -> DataFrame:
    """Fit one model per segment on the grid's recent history."""
    recent_history = filter_day_range(
        grid, first_day_for_training(timeline), timeline.last_day
    )
    training_df = materialize(
        recursive_training_table(recent_history, timeline, ["id", *by])
    )
    return fit_on_table(training_df, timeline, settings, by)


def forecast_block(
    grid: DataFrame,
    models: DataFrame,
    timeline: Timeline,
    block_no: int,
    by: Sequence[str] = PER_STORE,
) -> DataFrame:
    """Forecast one block of the horizon from the grid's earlier sales, whether observed or forecast."""
    last_day = timeline.last_day + block_no * RECURSIVE_BLOCK_DAYS
    first_day = last_day - RECURSIVE_BLOCK_DAYS + 1
    input_df = filter_day_range(grid, first_day_for_scoring(first_day), last_day)
    scoring_df = filter_day_range(
        recursive_inputs(input_df, timeline, ["id", *by]), first_day
    )
    return predict(scoring_df, models, by, [*DAY_KEY, *by]).select(
        *DAY_KEY,
        *by,
        F.lit(block_no).alias("block_no"),
        F.col("forecast").alias("sales"),
    )


def forecast_recursively(
    grid: DataFrame,
    models: DataFrame,
    timeline: Timeline,
    by: Sequence[str] = PER_STORE,
) -> DataFrame:
    """Forecast the horizon block by block, feeding each block's forecasts back in as sales.

    All series are processed together. History is limited to the feature lookback window and keeps only
    keys and sales. Forecasts are merged in the same task that recomputes the features for their
    series. Sales are null for segments without a model.
    """
    is_forecast = F.col("d") > timeline.last_day
    masked_inputs = {
        name: F.when(is_forecast, F.col(name))
        for name in grid.drop(*DAY_KEY, *by, "sales").columns
    }
    panel = checkpoint(
        filter_day_range(
            grid, first_day_for_scoring(timeline.last_day + 1)
        ).withColumns(masked_inputs)
    )
    configure_for_series_joins(grid.sparkSession)
    n_series = panel.count() // DAYS_PER_SERIES
    panel = repartition_by_keys(panel, "id", n_series=n_series)
    blocks = []
    for block_no, _ in enumerate(timeline.steps(RECURSIVE_BLOCK_DAYS), start=1):
        blocks.append(checkpoint(forecast_block(panel, models, timeline, block_no, by)))
        forecasts = repartition_by_keys(blocks[-1], "id", n_series=n_series).hint(
            "shuffle_hash"
        )
        panel = apply_updates(panel, forecasts, [*DAY_KEY, *by], ["sales"])
    return reduce(DataFrame.unionByName, blocks)


def backtest(
    grid: DataFrame, timeline: Timeline, origins: Sequence[int], settings: BoostSettings
) -> DataFrame:
    """Refit and forecast at earlier origins, and return the forecasts with the ``actual`` sales.

    Each origin gets a copy of the days it needs, with later sales masked and the days shifted to
    align the origin with the last observed day. The origin then acts as an extra segment key, so
    all origins are fitted in the same jobs. The grid is scanned three times, and rows are replicated
    within their existing partitions.
    """
    by = ("origin_d", *PER_STORE)
    day = F.col("d")
    day_offset = timeline.last_day - F.col("origin_d")
    aligned = (
        grid.withColumn("origin_d", F.explode(F.lit(list(origins))))
        .withColumn("d", day + day_offset)
        .filter(day.between(first_day_for_training(timeline), timeline.end_day))
    )
    masked = aligned.withColumn(
        "sales", F.when(day <= timeline.last_day, F.col("sales"))
    )
    models = best_trees(fit_recursive(masked, timeline, settings, by))
    actual = aligned.select("origin_d", *DAY_KEY, F.col("sales").alias("actual"))
    return (
        forecast_recursively(masked, models, timeline, by)
        .join(actual.filter(day > timeline.last_day), ["origin_d", *DAY_KEY])
        .select(
            "origin_d",
            "id",
            (day - day_offset).alias("d"),
            "actual",
            F.col("sales").alias("forecast"),
        )
    )


def save_store_models(
    training_df: DataFrame, timeline: Timeline, settings: BoostSettings, output: str
) -> DataFrame:
    """Fit one model per store, write all boosting rounds to ``<output>/rounds`` and return them.

    ``<output>/store_models`` holds only the trees through each model's best round, which is all scoring needs.
    """
    rounds = Table(training_df.sparkSession, f"{output}/rounds").write(
        fit_on_table(training_df, timeline, settings)
    )
    Table(training_df.sparkSession, f"{output}/store_models").write(
        to_store_models(best_trees(rounds), PER_STORE)
    )
    return rounds


def fit_and_store_recursive_forecast(
    store: FeatureStore, settings: BoostSettings
) -> DataFrame:
    """Fit per-store models and return their long-format forecast, persisting both in the feature store."""
    grid = store.grid_with_labels(list(PER_STORE))
    timeline = store.data.timeline
    models, forecast = (
        store.table(f"recursive/{settings.fingerprint}/{name}")
        for name in ("models", "forecast")
    )
    models.write_if_absent(lambda: fit_recursive(grid, timeline, settings))
    forecast.write_if_absent(
        lambda: forecast_recursively(grid, best_trees(models.read()), timeline)
    )
    return forecast.read()


def run_recursive(
    spark: SparkSession,
    inputs: str,
    output: str,
    settings: BoostSettings,
    file_format: str = "parquet",
) -> Export:
    """Run the recursive pipeline from the source tables in ``inputs`` to a CSV export under ``output``.

    Alongside ``export``, the ``runs`` table stores the forecast in the ``past_forecasts`` schema. Every
    stage is persisted, so a restart skips completed stages.
    """
    store = FeatureStore(RetailData.read(spark, inputs, file_format), output)
    template = read_source(spark, inputs, "forecast_template", file_format)
    require_same_inputs(output, forecast_template=template)

    run_dir = f"{output}/recursive/{settings.fingerprint}"
    origin = store.data.timeline.last_day
    runs = Table(spark, f"{run_dir}/runs")
    export = Export(spark, f"{run_dir}/export")
    runs.write_if_absent(
        lambda: to_forecast_runs(
            {"recursive": fit_and_store_recursive_forecast(store, settings)}, origin
        )
    )
    if not export.exists():
        export.write(build_export_table(runs.read(), template, origin))
    return export

"""Check that daily rows are never broadcast and are not shuffled or materialized unnecessarily."""

import time
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest

from shelfcast.functions.packed import (
    serialize_compressed,
    compress_matrix,
    decompress_matrix,
)
from shelfcast.learning.settings import QUICK_SETTINGS
from shelfcast.operators.encodings import compute_target_encodings
from shelfcast.operators.grid import build_unencoded_grid
from shelfcast.plans import recursive
from shelfcast.queries import feature_steps
from shelfcast.session import SHUFFLE_CLEANUP_CONF, checkpoint
from shelfcast.sources.table import STORE_PARTITIONING, Table
from shelfcast.streaming.sales import forecast_error
from tests.support import create_reports_df


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Capture the physical plan of the latest write to each table, keyed by folder name."""
    plans, original_commit = {}, Table._commit

    def capture_plan_and_commit(table, df, kept):
        capsys.readouterr()
        df.explain()
        plans[table.folder.path.rsplit("/", 1)[1]] = capsys.readouterr().out
        original_commit(table, df, kept)

    monkeypatch.setattr(Table, "_commit", capture_plan_and_commit)
    return plans


def find_joins(plan, operator_name):
    return [line for line in plan.splitlines() if operator_name in line]


def test_read_apart_assigns_one_store_per_task(spark, tmp_path):
    table = Table(spark, str(tmp_path), STORE_PARTITIONING)
    table.write(spark.range(0, 80, 1, 1).selectExpr("id", "int(id % 40) AS store_id"))
    actual = (
        table.read_apart()
        .selectExpr("spark_partition_id() AS task", "store_id")
        .collect()
    )
    assert (
        len(actual) == 80
        and len(set(actual)) == len({row.task for row in actual}) == 40
    )


def assert_only_grid_is_shuffled(joined_df, capsys):
    joined_df.explain()
    (exchange,) = find_joins(capsys.readouterr().out, "Exchange")
    assert "hashpartitioning(id#" in exchange and ", d#" not in exchange


def test_backtest_writes_columnar_training_data_without_shuffle(
    data, written_plans, monkeypatch
):
    monkeypatch.setattr(recursive, "fit_on_table", Mock(side_effect=InterruptedError))
    with pytest.raises(InterruptedError):
        recursive.backtest(
            build_unencoded_grid(data),
            data.timeline,
            [data.timeline.last_day - 28],
            QUICK_SETTINGS,
        )
    (plan,) = written_plans.values()
    plan_after_explode = plan.split("Generate posexplode")[0]
    assert "Window" in plan_after_explode and "Exchange" not in plan_after_explode


def test_concurrent_output_writers_are_enabled_to_avoid_sorting(spark, data):
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 1


def test_streaming_forecast_error_stores_one_forecast_row_per_series_and_week(
    spark, tmp_path
):
    forecasts_df = spark.range(14, 42).selectExpr(
        "int(id) AS d",
        "'a' AS id",
        "'s' AS store_id",
        "'stores' AS forecaster",
        "13 AS origin_d",
        "1.0D AS sales",
    )
    forecast_error(create_reports_df(spark), forecasts_df, str(tmp_path))
    assert Table(spark, f"{tmp_path}/forecasts").read().count() == 4


def test_checkpoint_cleans_up_shuffle_files(spark):
    def list_shuffle_files():
        folders = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
        )
        return {
            path for folder in folders for path in Path(folder).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    shuffled_df = spark.range(1000).repartition(3, "id")
    checkpointed_df = checkpoint(shuffled_df)
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() <= files_before
    assert (
        len(checkpointed_df.collect()) == 1000
        and spark.conf.get(SHUFFLE_CLEANUP_CONF) == "false"
    )


def test_grid_partitioned_by_series_joins_features_without_shuffle(
    spark, chain, capsys
):
    feature_steps.join_features(spark, chain.folder).explain()
    plan = capsys.readouterr().out
    assert len(find_joins(plan, "SortMergeJoin")) == 2 and "Exchange" not in plan


def test_matrix_compression_is_lossless_and_smaller_than_compressed_doubles():
    counts = np.random.default_rng(0).poisson(2, (20, 2000)).astype("f8")
    features = np.concatenate(
        [
            counts / 7,
            counts[:3].cumsum(axis=1) / np.arange(1, 2001),
            np.zeros((1, 2000)),
        ]
    )
    features[[0, 21], 5:11] = np.nan, np.inf, -np.inf, -0.0, 5e-324, -1e308
    for matrix in (
        features,
        features[:20],
        features[20:23],
        features[23:],
        features[:, :1],
        features.T,
    ):
        assert decompress_matrix(compress_matrix(matrix)).tobytes() == matrix.tobytes()
    assert len(compress_matrix(features)) < 0.7 * len(serialize_compressed(features))

"""Tests for the model training queries, run on the small retail chain dataset."""

import shutil
from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pytest

from shelfcast.learning.regression import fit_regression
from shelfcast.learning.scoring import predict
from shelfcast.learning.settings import QUICK_SETTINGS, BoostSettings
from shelfcast.queries import forecast_steps, training
from shelfcast.sources.table import Table
from tests.exhaustive import boost
from tests.small_chain import STORES
from tests.support import rmse, runs


@pytest.fixture(scope="module")
def table(data) -> pd.DataFrame:
    return training.build_recursive_table(data).toPandas()


@pytest.fixture(scope="module")
def train(table):
    return table[table["role"] == "train"].groupby("store_id")


def tweedie_gradient(design_matrix, sales, coefficients):
    scores = design_matrix @ coefficients
    return (
        design_matrix.T @ (np.exp(0.9 * scores) - sales * np.exp(-0.1 * scores))
        + coefficients
    )


@runs(training.feature_bins)
def test_bin_edges_are_observed_values_at_expected_quantiles(result, train):
    edges = result.sort_values("edge_no")
    assert len(edges) == len(STORES) * 47 * 99
    for (store, feature), feature_edges in edges.groupby(["store_id", "feature"]):
        values = np.sort(train.get_group(store)[feature])
        assert set(feature_edges["n_rows"]) == {len(values)}
        assert (
            feature_edges["edge"].is_monotonic_increasing
            and feature_edges["edge"].isin(values).all()
        )
        lower_quantile = np.searchsorted(values, feature_edges["edge"], "left") / len(
            values
        )
        upper_quantile = np.searchsorted(values, feature_edges["edge"], "right") / len(
            values
        )
        assert (
            (feature_edges["edge_no"] / 100)
            .between(lower_quantile - 0.002, upper_quantile + 0.002)
            .all()
        )


@runs(training.fit_tweedie_stumps)
def test_stumps_select_best_split_in_every_round(result, train):
    stumps = result.sort_values("round_no")
    assert set(stumps["store_id"]) == set(STORES)
    for store, store_stumps in stumps.groupby("store_id"):
        rows = train.get_group(store)
        inputs = rows.filter(regex="^(lag|snap|tm)_")
        expected = list(boost(inputs, rows["sales"], training.STUMP_SETTINGS))
        assert inputs.shape[1] == 24
        assert store_stumps[["gain", "train_rmse"]].to_numpy() == pytest.approx(
            np.array(expected)
        )
        assert all(
            split.threshold in set(inputs[split.feature])
            for split in store_stumps.itertuples()
        )


@runs(training.tweedie_regression)
def test_regression_coefficients_minimize_loss(result, table, train):
    def build_design_matrix(rows):
        terms = [
            np.log(0.1 + rows["rm_7"]),
            np.log(0.1 + rows["rm_60"]),
            rows["tm_w_end"],
        ]
        return np.column_stack(
            [
                np.ones(len(rows)),
                *terms,
                np.log(rows["sell_price"] / rows["price_mean"]),
            ]
        )

    scored = result.merge(table)
    assert len(scored) == (table["role"] == "valid").sum()
    for store, valid in scored.groupby("store_id"):
        coefficients = np.linalg.lstsq(
            build_design_matrix(valid), np.log(valid["forecast"])
        )[0]
        rows = train.get_group(store)
        gradient = tweedie_gradient(
            build_design_matrix(rows), rows["sales"].to_numpy(), coefficients
        )
        assert gradient == pytest.approx(np.zeros(5), abs=1e-5)


def test_regression_converges_on_extreme_segments(spark):
    segments = {
        "no sales": [(0.0, 1.0)] * 50,
        "huge": [(2e9, 8.0), (0.0, -8.0)],
        "one row": [(3.0, 0.0)],
    }
    rows = [(name, *row) for name, points in segments.items() for row in points]
    df = spark.createDataFrame(rows, "segment string, sales double, x double")
    for name, coefficients in fit_regression(
        df, ["segment"], {"1": 0.0, "x": 0.0}
    ).collect():
        sales, x = np.transpose(segments[name])
        gradient = tweedie_gradient(
            np.column_stack([np.ones(len(x)), x]), sales, np.array(coefficients)
        )
        assert gradient == pytest.approx(np.zeros(2), abs=1e-8 * max(sales.sum(), 1))


@runs(training.recursive_fit)
def test_saved_models_beat_rolling_mean_on_validation_set(result, table):
    scored = result.merge(table)
    assert len(scored) == (table["role"] == "valid").sum()
    assert (scored.groupby("store_id")["best_round"].nunique() == 1).all()
    assert rmse(scored["forecast"], scored["sales"]) < 0.8 * rmse(
        scored["rm_30"], scored["sales"]
    )


@pytest.mark.parametrize(
    "settings", [BoostSettings(), BoostSettings(min_leaf_rows=100, rate=0.2)]
)
def test_store_models_train_to_completion_and_predict_from_saved_trees(
    spark, chain, table, tmp_path, settings
):
    nodes = training.train_store_models(
        spark, chain.folder, settings, str(tmp_path)
    ).toPandas()
    saved_models = Table(spark, f"{tmp_path}/store_models").read()
    assert saved_models.columns == ["store_id", "tree_no", "nodes"] and set(
        nodes["store_id"]
    ) == set(STORES)
    valid = spark.createDataFrame(table[table["role"] == "valid"])
    scored = (
        predict(valid, saved_models, ["store_id"], ["store_id", "sales"])
        .toPandas()
        .groupby("store_id")
    )
    for store, store_nodes in nodes.groupby("store_id"):
        curve = store_nodes.groupby("tree_no")["valid_rmse"].first()
        rows = scored.get_group(store)
        assert (
            set(store_nodes["best_round"]) == set(rows["n_trees"]) == {curve.idxmin()}
        )
        assert list(curve.index) == list(range(1, min(curve.idxmin() + 50, 1400) + 1))
        assert rmse(rows["forecast"], rows["sales"]) == pytest.approx(curve.min())
        n_train = ((table["store_id"] == store) & (table["role"] == "train")).sum()
        assert set(
            store_nodes[store_nodes["feature"].isna()]
            .groupby("tree_no")["n_rows"]
            .sum()
        ) == {n_train}


@runs(forecast_steps.fit_tweedie_trees)
def test_best_round_has_lowest_validation_error(result):
    assert (
        set(result["store_id"]) == set(STORES)
        and result["n_leaves"].between(1, 4).all()
    )
    for _, curve in result.set_index("tree_no").sort_index().groupby("store_id"):
        assert set(curve["best_round"]) == {curve["valid_rmse"].idxmin()}
        assert curve["train_rmse"].iloc[-1] < curve["train_rmse"].iloc[0]


@runs(training.feature_importance)
def test_feature_importance_detects_synthetic_weekend_and_price_effects(result):
    assert len(result) == len(STORES) * 14 * 67
    assert result.groupby(["store_id", "step"])[
        "gain_share"
    ].sum().to_numpy() == pytest.approx(1)
    assert set(result[result["rank"] == 1]["feature"]) <= {
        "tm_dw",
        "tm_w_end",
        "sell_price",
    }


@runs(
    partial(
        training.tune_learner,
        candidates=[
            replace(QUICK_SETTINGS, rate=1e-6, rounds=2, max_bins=8),
            QUICK_SETTINGS,
        ],
    )
)
def test_tuning_rejects_underfitting_candidate(result, table):
    best = result.set_index("store_id")
    assert sorted(best.index) == sorted(STORES) and set(best["rate"]) == {
        QUICK_SETTINGS.rate
    }
    for store, valid in table[table["role"] == "valid"].groupby("store_id"):
        assert best.loc[store, "n_valid"] == len(valid)
        assert best.loc[store, "valid_rmse"] < rmse(valid["rm_30"], valid["sales"])

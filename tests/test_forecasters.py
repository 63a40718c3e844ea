"""Tests for the direct and recursive strategies, evaluated on the small retail chain's holdout horizon."""

import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from shelfcast.columns import DAY_KEY
from shelfcast.learning.scoring import validation_curve
from shelfcast.learning.settings import QUICK_SETTINGS
from shelfcast.operators.accuracy import forecast_accuracy
from shelfcast.operators.grid import build_unencoded_grid
from shelfcast.plans import recursive
from shelfcast.queries import forecasting
from shelfcast.session import checkpoint
from shelfcast.sources.table import Table
from tests.small_chain import (
    LAST_DAY,
    UNPRICED_SERIES,
    NEW_STORE_SERIES,
    SERIES_NOT_IN_TEMPLATE,
    UNKNOWN_SERIES,
)
from tests.support import assert_same_rows, rmse, runs

DIRECT_QUERIES = (
    forecasting.direct_by_store,
    forecasting.direct_by_store_dept,
    forecasting.direct_by_store_cat,
)


@pytest.fixture(scope="module")
def horizon(chain) -> pd.DataFrame:
    """Return the horizon rows with actual sales and the mean of the last 28 days as a baseline."""
    recent = chain.panel[chain.panel["d"] > LAST_DAY - 28]
    rows = recent.assign(rival=recent.groupby("id")["sales"].transform("mean"))
    return (
        rows[rows["d"] > LAST_DAY].set_index(DAY_KEY)[["truth", "rival"]].sort_index()
    )


def to_long_format(export: pa.Table) -> pd.Series:
    wide = export.to_pandas().set_index("id")
    wide.columns = pd.RangeIndex(LAST_DAY + 1, LAST_DAY + 29, name="d")
    return wide.stack().sort_index()


def assert_beats_recent_mean(forecast: pd.Series, horizon: pd.DataFrame):
    rows = horizon.assign(forecast=forecast).drop(index=NEW_STORE_SERIES).dropna()
    assert len(rows) > 400
    assert rmse(rows["forecast"], rows["truth"]) < 0.85 * rmse(
        rows["rival"], rows["truth"]
    )


@runs(*DIRECT_QUERIES)
def test_direct_forecasts_cover_horizon_and_beat_recent_mean(results, horizon):
    for rows in (result.to_pandas() for result in results):
        forecast = rows.set_index(DAY_KEY)
        assert forecast.sort_index().index.equals(horizon.index)
        assert (rows["step"] == (rows["d"] - LAST_DAY + 1) // 2 * 2).all()
        assert (
            rows["sales"].between(0, np.inf, "neither")
            == (rows["id"] != NEW_STORE_SERIES)
        ).all()
        assert_beats_recent_mean(forecast["sales"], horizon)


@runs(forecasting.direct_end_to_end, *DIRECT_QUERIES)
def test_direct_export_from_csv_equals_ensemble_mean(results):
    export = to_long_format(results[0])
    mean = (
        sum(member.to_pandas().set_index(DAY_KEY)["sales"] for member in results[1:])
        / 3
    )
    assert export.to_numpy() == pytest.approx(
        mean.reindex(export.index).fillna(1).to_numpy()
    )
    assert SERIES_NOT_IN_TEMPLATE not in export.index
    assert (export[[UNKNOWN_SERIES, UNPRICED_SERIES, NEW_STORE_SERIES]] == 1).all()


@runs(forecasting.rolling_backtest)
def test_backtests_beat_recent_mean_without_data_leakage(results, chain, data):
    (backtest,) = results
    rows = backtest.to_pandas()
    assert sorted(set(rows["origin_d"])) == [
        LAST_DAY - 140,
        LAST_DAY - 112,
        LAST_DAY - 84,
    ]
    for origin, run in rows.groupby("origin_d"):
        holdout = chain.panel[chain.panel["d"].between(origin + 1, origin + 28)].merge(
            run, how="outer"
        )
        assert holdout["actual"].equals(holdout["sales"])
        recent_mean = (
            chain.panel[chain.panel["d"].between(origin - 27, origin)]
            .groupby("id")["sales"]
            .mean()
        )
        assert rmse(holdout["forecast"], holdout["truth"]) < rmse(
            holdout["id"].map(recent_mean), holdout["truth"]
        )

    origin = LAST_DAY - 112
    perturbed_df = build_unencoded_grid(data).withColumn(
        "sales", F.expr(f"IF(d > {origin}, 1000, sales)")
    )
    rerun_df = recursive.backtest(perturbed_df, data.timeline, [origin], QUICK_SETTINGS)
    assert_same_rows(
        rerun_df.drop("actual"),
        backtest.filter(pc.field("origin_d") == origin).drop("actual"),
    )

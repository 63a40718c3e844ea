"""Compare the quick models with naive baselines on the test data. Set ``ACCURACY_SCALE`` to use a larger dataset."""

import os

import pandas as pd
import pytest

from shelfcast.queries import training
from tests.support import connect_duckdb, get_data_folder, rmse, runs

VALID_DAYS_SQL = f"SELECT id, d, sales AS actual, rm_30 AS rival FROM ({training.rows_with_role_sql('valid')})"


@pytest.fixture(scope="module")
def folder():
    return get_data_folder(os.environ.get("ACCURACY_SCALE", "sf0.01"))


def assert_competitive_with_baseline(
    forecasts: pd.DataFrame, actuals_sql: str, folder: str
):
    """Assert that RMSE beats the baseline, allowing it to be up to 30% higher below 1,000 series due to noise."""
    with connect_duckdb(folder) as connection:
        rows = (
            connection.sql(actuals_sql).df().merge(forecasts[["id", "d", "forecast"]])
        )
    rmse_ratio = rmse(rows["forecast"], rows["actual"]) / rmse(
        rows["rival"], rows["actual"]
    )
    print(f"{rmse_ratio:.3f} of the rival's RMSE over {rows['id'].nunique()} series")
    assert rows["id"].nunique() >= 100 and rmse_ratio < (
        1 if rows["id"].nunique() >= 1000 else 1.3
    )


@runs(training.recursive_fit)
def test_validation_forecasts_are_competitive_with_rolling_mean(result, folder):
    assert_competitive_with_baseline(result, VALID_DAYS_SQL, folder)

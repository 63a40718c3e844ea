import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from shelfcast.columns import SERIES_COLUMNS
from shelfcast.operators import forecasts
from shelfcast.queries.evaluation import ensemble_weights
from tests.support import collect_sorted_rows

RUNS_SCHEMA = "forecaster string, origin_d int, id string, d int, sales double"


@pytest.fixture
def template(spark):
    return spark.createDataFrame(
        [(name, 0.0, 0.0) for name in "ABC"], "id string, F1 double, F2 double"
    )


def test_missing_forecasts_are_filled_after_ensembling(spark, template):
    values = {"A": (1.0, 2.0, 6.0), "B": (5.0, None, 5.0), "unlisted": (1.0, 1.0, 1.0)}
    rows = [
        (member, 10, series, 12, value)
        for series in values
        for member, value in zip(forecasts.MEMBERS, values[series], strict=True)
    ]
    runs = spark.createDataFrame(
        [*rows, rows[0], ("recursive", 10, "A", 12, 99.0)], RUNS_SCHEMA
    )
    ensemble_df = forecasts.ensemble_mean(runs)
    assert collect_sorted_rows(ensemble_df, "id", "n_members", "sales")[:2] == [
        ("A", 3, 3.0),
        ("B", 2, None),
    ]
    export = forecasts.build_export_table(ensemble_df, template, origin=10)
    assert export.columns == ["id", "F1", "F2"]
    assert collect_sorted_rows(export) == [
        ("A", 1.0, 3.0),
        ("B", 1.0, 1.0),
        ("C", 1.0, 1.0),
    ]


@pytest.mark.parametrize("other", [2.0, None])
def test_export_fails_on_conflicting_forecasts(spark, template, other):
    runs = spark.createDataFrame(
        [("stores", 10, "A", 11, value) for value in (1.0, other)], RUNS_SCHEMA
    )
    exports = (
        forecasts.export_by_forecaster(runs, template, origin=10),
        forecasts.build_export_table(
            forecasts.ensemble_mean(runs), template, origin=10
        ),
    )
    for export in exports:
        with pytest.raises(
            SparkRuntimeException, match="two different forecasts for stores"
        ):
            export.collect()


def test_fitted_ensemble_weights_are_no_worse_than_grid_search(spark, tmp_path):
    rng = np.random.default_rng(5)
    actual = rng.integers(1, 9, 20)
    noisy = actual + rng.normal(0, 1, (3, 20))
    forecasts_by_store = {
        "inside": noisy,
        "on a side": noisy + [[0], [0], [30]],
        "in a corner": actual + np.array([[3.0], [1.0], [2.0]]),
        "all alike": np.tile(noisy[0], (3, 1)),
        "two alike": noisy[[0, 0, 1]],
        "collinear": np.stack([noisy[0], noisy[1], (noisy[0] + noisy[1]) / 2]),
    }
    runs = [
        (member, 0, store, day, float(value))
        for store, values in forecasts_by_store.items()
        for member, row in zip(forecasts.MEMBERS, values, strict=True)
        for day, value in enumerate(row, 1)
    ]
    sales = spark.createDataFrame(
        [
            (*[store] * len(SERIES_COLUMNS), *actual.tolist())
            for store in forecasts_by_store
        ],
        [*SERIES_COLUMNS, *(f"d_{day}" for day in range(1, 21))],
    )
    weight_grid = (
        np.array([(a, b, 200 - a - b) for a in range(201) for b in range(201 - a)])
        / 200
    )

    sales.write.parquet(f"{tmp_path}/unit_sales.parquet")
    runs_df = spark.createDataFrame(
        [*runs, runs[0], ("cats", 0, "unknown", 1, None)], RUNS_SCHEMA
    )
    runs_df.selectExpr("*", "id AS store_id").write.parquet(
        f"{tmp_path}/past_forecasts.parquet"
    )

    fitted = ensemble_weights(spark, str(tmp_path)).collect()
    assert len(fitted) == len(forecasts_by_store)
    for row in fitted:
        weights = np.array(
            [[row.w_stores, row.w_depts, row.w_cats], [1 / 3] * 3, *weight_grid]
        )
        errors = np.sqrt(
            ((weights @ forecasts_by_store[row.store_id] - actual) ** 2).mean(axis=1)
        )
        assert weights[0].min() >= 0 and weights[0].sum() == pytest.approx(1)
        assert (row.fitted_rmse, row.equal_rmse) == pytest.approx(errors[:2])
        assert row.fitted_rmse <= errors.min() + 1e-9

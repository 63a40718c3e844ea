"""Tests for accuracy, coverage, lift, revenue, price changes and lags, using hand-computed synthetic examples."""

import math

import pytest

from shelfcast.columns import PROMOTION_FLAGS
from shelfcast.operators import accuracy, forecasts, insights
from shelfcast.operators.scaled_error import weighted_scaled_error
from shelfcast.operators.training_tables import with_lagged_features
from shelfcast.sources.retail import RetailData
from shelfcast.sources.schemas import PRICES_SCHEMA, SALES_KEY_SCHEMA, as_ddl
from shelfcast.timeline import Timeline
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def tiny(spark) -> RetailData:
    """Return a dataset with two items in one store over five days, each day in a separate week."""
    sales_by_item = {"tea": (0, 2, 4, 3, 5), "jam": (1, 1, 0, 2, None)}
    sales = [
        (item, item, "D", "C", "S", "NR", *daily_sales)
        for item, daily_sales in sales_by_item.items()
    ]
    weeks = [11551, 11552, 11601, 11602, 11603]
    prices_by_item = {
        "tea": (1.0, 1.0, 2.0, 1.0, None),
        "jam": (2.0, 3.0, None, 3.0, 6.0),
    }
    prices = [
        ("S", item, *week_price)
        for item in prices_by_item
        for week_price in zip(weeks, prices_by_item[item])
    ]
    calendar_rows = [
        (day, week, None, "fair" if day == 4 else None)
        for day, week in enumerate(weeks, 1)
    ]
    return RetailData(
        spark.createDataFrame(
            sales, as_ddl(SALES_KEY_SCHEMA | {f"d_{day}": "int" for day in range(1, 6)})
        ),
        spark.createDataFrame(prices + prices[:3], as_ddl(PRICES_SCHEMA)),
        spark.createDataFrame(
            calendar_rows,
            "d int, wm_yr_wk int, event_name_1 string, event_name_2 string",
        ),
        Timeline(last_day=5, horizon=2),
    )


@pytest.fixture(scope="module")
def runs(spark):
    """Return forecasts for days 4 and 5. Forecasters other than ``stores`` cover only tea on day 4."""
    rows = [
        ("stores", "tea", 4, 1.0),
        ("stores", "tea", 5, 5.0),
        ("stores", "jam", 5, 1.0),
        ("stores", "?", 4, 9.0),
    ]
    rows += [
        ("depts", "tea", 4, 4.0),
        ("cats", "tea", 4, 7.0),
        ("recursive", "tea", 4, 3.5),
        rows[0],
    ]
    schema = "origin_d int, forecaster string, id string, d int, sales double"
    return spark.createDataFrame([(3, *row) for row in rows], schema)


def test_accuracy_skips_missing_values_and_scores_ensemble(tiny, runs):
    scores = accuracy.forecast_accuracy(runs, tiny.sales)
    assert collect_sorted_rows(
        scores, "forecaster", "n_pairs", "actual_units", "forecast_units", "rmse"
    ) == [
        ("cats", 1, 3, 7.0, 4.0),
        ("depts", 1, 3, 4.0, 1.0),
        ("ensemble", 1, 3, 4.0, 1.0),
        ("recursive", 1, 3, 3.5, 0.5),
        ("stores", 2, 8, 6.0, math.sqrt((4 + 0) / 2)),
    ]


def test_accuracy_by_step_uses_only_keys_common_to_all_forecasters(tiny, runs):
    errors = {"cats": 4.0, "depts": 1.0, "recursive": 0.5, "stores": 2.0}
    expected = [(name, "C", 2, 1, error, error) for name, error in errors.items()]
    assert collect_sorted_rows(accuracy.accuracy_by_step(runs, tiny.sales)) == expected


def test_scaled_errors_are_weighted_by_recent_revenue(tiny, runs):
    scores = weighted_scaled_error(runs.filter("forecaster = 'stores'"), tiny)
    scores_by_level = dict(collect_sorted_rows(scores, "level_name", "score"))
    tea_rmsse = math.sqrt((4 + 0) / 2 / 4)
    jam_rmsse = math.sqrt((4 + 1) / 2 / 0.5)
    assert scores_by_level["store_item"] == pytest.approx(
        (10 * tea_rmsse + 3 * jam_rmsse) / 13
    )
    assert scores_by_level["total"] == pytest.approx(math.sqrt((16 + 1) / 2 / 2.5))


def test_coverage_counts_missing_forecasts_before_filling(spark, runs):
    template = spark.createDataFrame(
        [(name, 0.0, 0.0) for name in ("tea", "jam", "new")], ["id", "f1", "f2"]
    )
    coverage = forecasts.template_coverage(runs, template).filter(
        "forecaster IN ('cats', 'stores')"
    )
    assert collect_sorted_rows(coverage) == [
        ("cats", 3, 0, 1, 2, 5, 0),
        ("stores", 3, 1, 1, 1, 3, 1),
    ]


def test_unpriced_forecasts_add_units_but_no_revenue(tiny, runs):
    revenue = insights.forecast_revenue(
        runs.filter("forecaster = 'stores'").distinct(), tiny
    )
    assert collect_sorted_rows(revenue) == [
        ("S", "D", 11602, 1, 0, 1.0, 1.0),
        ("S", "D", 11603, 2, 1, 6.0, 6.0),
    ]


def test_promotion_lift_uses_baseline_from_same_series(spark):
    days = [
        ("a", 9.0, True),
        ("a", 2.0, False),
        ("a", 4.0, False),
        ("a", None, True),
        ("b", 1.0, False),
    ]
    days += [("b", 3.0, True), ("b", 3.0, True), ("always flagged", 50.0, True)]
    rows = [
        (series, "S", "D", 1.0, sales, on_promotion, False, False)
        for series, sales, on_promotion in days
    ]
    panel = spark.createDataFrame(
        rows, ["id", "store_id", "dept_id", "sell_price", "sales", *PROMOTION_FLAGS]
    )
    assert collect_sorted_rows(insights.promotion_lift(panel)) == [
        ("on_promotion", "S", "D", 2, 3, 15, 3.0 + 2 * 1.0, 3.0)
    ]


def test_price_changes_span_year_boundary_and_skip_missing_prices(tiny):
    assert collect_sorted_rows(insights.event_price_moves(tiny)) == [
        ("fair", "D", 0, 1, 0, 1, 0.5),
        ("fair", "D", 1, 1, 1, 0, 2.0),
        ("fair", "D", 2, 2, 1, 0, (1 + 1.5) / 2),
    ]


def test_lag_shifts_features_and_preserves_grid(spark):
    grid = spark.createDataFrame(
        [("a", day, 10.0 * day) for day in (1, 2, 3, 4)], ["id", "d", "sell_price"]
    )
    means = spark.createDataFrame(
        [("a", day, day / 2) for day in (2, 3, 4)], ["id", "d", "rm_2"]
    )
    encodings = spark.createDataFrame(
        [("a", day, -day) for day in (1, 2, 3, 4)], ["id", "d", "item_id_enc"]
    )
    assert collect_sorted_rows(with_lagged_features(grid, [means, encodings], 2)) == [
        ("a", 1, 10.0, None, None),
        ("a", 2, 20.0, None, None),
        ("a", 3, 30.0, None, -1),
        ("a", 4, 40.0, 1.0, -2),
    ]

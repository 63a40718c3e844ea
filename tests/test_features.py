import statistics

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast.columns import DAY_KEY
from shelfcast.operators import encodings, history, levels, refresh
from shelfcast.operators.baselines import recursive_mean_forecast
from shelfcast.operators.panel import build_released_panel
from shelfcast.operators.rolling import Rolling, delayed, names, with_rolling
from shelfcast.operators.transform import transform_series
from shelfcast.queries.insights import demand_profile
from shelfcast.session import checkpoint
from shelfcast.timeline import Timeline
from tests.small_chain import LAST_DAY
from tests.support import assert_same_rows, collect_sorted_rows

RNG = np.random.default_rng(3)
EDGE_CASE_SERIES = {
    "sparse": [float(value) for value in RNG.poisson(0.4, 260)],
    "holes": [
        None if day in (0, 9, 10, 230) else float(day % 5 - 1) for day in range(260)
    ],
    "spike": [2_000_000_000.0] + [float(value) for value in RNG.poisson(2, 259)],
    "constant": [999_999_999.0] * 260,
    "young": [0.0, 3.0, None, 0.0, 1.0],
}


def create_panel_df(spark, series):
    """Create a panel DataFrame with one series per list of values, each ending on day 300."""
    rows = [
        (name, day, value)
        for name, values in series.items()
        for day, value in enumerate(values, 301 - len(values))
    ]
    return spark.createDataFrame(rows[::-1], "id string, d int, sales double")


def compute_reference_feature(feature: Rolling, values: list, index: int):
    end = index - feature.shift
    days = range(max(end - feature.days + 1, 0), end + 1)
    observations = [values[day] for day in days if values[day] is not None]
    if feature.statistic == "zeros":
        observations = [values[day] == 0 for day in days]
    if feature.statistic == "diff_mean":
        pairs = [values[day - 1 : day + 1] for day in days if day > 0]
        observations = [
            current - previous
            for previous, current in pairs
            if None not in (previous, current)
        ]
    if len(observations) < (feature.min_days or feature.days):
        return None
    agg_func = {"zeros": sum, "max": max, "std": statistics.stdev}.get(
        feature.statistic
    )
    return (agg_func or statistics.fmean)(observations)


@pytest.mark.parametrize(
    "features",
    [
        history.HISTORY_FEATURES,
        delayed(history.HISTORY_FEATURES, 14),
        delayed(refresh.partial_diff_means() + refresh.partial_zero_counts(), 3),
        history.rolling_features("std", (2, 5, 6, 11))
        + history.rolling_features("max", (1, 9)),
    ],
    ids=["history", "delayed", "partial", "unusual windows"],
)
def test_rolling_features_match_reference_implementation(spark, features):
    for row in with_rolling(
        create_panel_df(spark, EDGE_CASE_SERIES), features
    ).collect():
        values = EDGE_CASE_SERIES[row.id]
        expected = [
            compute_reference_feature(feature, values, row.d - 301 + len(values))
            for feature in features
        ]
        actual = np.array(row[3:], float)
        expected = np.array(expected, float)
        np.testing.assert_allclose(
            actual, expected, rtol=1e-9, err_msg=f"{row.id}, day {row.d}"
        )


@pytest.mark.parametrize(
    "features",
    [
        history.RECURSIVE_FEATURES,
        history.rolling_features("zeros", (30,)) + history.lags((2, 9)),
    ],
    ids=["recursive", "with gaps between"],
)
def test_warm_up_drops_only_incomplete_history_rows(spark, features):
    panel = create_panel_df(spark, EDGE_CASE_SERIES)
    unfiltered_df = with_rolling(panel, features).drop("sales")
    expected = (
        unfiltered_df.filter("d <= 295").dropna().union(unfiltered_df.filter("d > 295"))
    )
    assert_same_rows(history.build_feature_table(panel, 295, features), expected)


def test_item_rolling_means_keep_precision_after_large_outlier(spark):
    series = {"a": [2e9] + [1.0] * 70, "b": [0.0] * 71, "c": [0.0] * 71}
    means = levels.item_rolling_means(
        create_panel_df(spark, series).withColumn("item_id", F.lit("tea"))
    )
    assert means.filter("d = 300").first()[2:] == pytest.approx([1 / 3] * 3, rel=1e-12)


def test_refresh_overwrites_only_target_block(spark):
    panel = create_panel_df(
        spark, {"a": [0.0, 2.0, 0.0, 4.0, 6.0, None, 1.0, 1.0, 1.0]}
    )
    table = panel.select(
        *DAY_KEY, F.lit(-1.0).alias("rm_3"), F.lit("kept").alias("other")
    )
    refreshed = refresh.refresh_block(
        table, panel, history.rolling_features("mean", [3]), end_day=299, shift=2
    )
    assert [row[2:] for row in collect_sorted_rows(refreshed)] == [
        *[(-1.0, "kept")] * 6,
        (pytest.approx(10 / 3), "kept"),
        (None, "kept"),
        (-1.0, "kept"),
    ]


def test_latest_features_use_last_day_with_non_null_sales(spark):
    panel = create_panel_df(
        spark, {"a": [1.0, 2.0, 4.0, None], "b": [5.0], "blank": [None]}
    )
    latest_df = history.get_latest_features(
        panel, history.rolling_features("mean", [2])
    )
    assert collect_sorted_rows(latest_df) == [("a", 299, 3.0), ("b", 300, None)]


@pytest.mark.parametrize(
    "rows_per_tile", [5, 50], ids=["ranges of ids", "runs of days"]
)
def test_tiled_encodings_match_single_window_per_group(data, rows_per_tile):
    panel = checkpoint(
        build_released_panel(data).filter(f"d < 6 OR d > {LAST_DAY - 30}")
    )
    reference_columns = [
        F.avg("sales").over(Window.partitionBy(*keys).orderBy("d", "id")).alias(name)
        for keys, name in zip(encodings.GROUPINGS, encodings.ENCODINGS, strict=True)
    ]
    tiled = encodings.compute_target_encodings(panel, rows_per_tile=rows_per_tile)
    assert_same_rows(tiled, panel.select(*DAY_KEY, *reference_columns))


def test_transform_series_rejects_length_change(spark):
    shortened = transform_series(
        create_panel_df(spark, {"a": [1.0, None]}), lambda s: s.dropna(), "out"
    )
    with pytest.raises(PythonException, match="length of series a from 2 to 1"):
        shortened.collect()


def test_recursive_mean_uses_previous_forecasts_as_inputs(spark):
    horizon = [None] * 3
    panel = create_panel_df(
        spark, {"a": [9.0, 2.0, None, 4.0, *horizon], "late": [None]}
    )
    forecast = recursive_mean_forecast(panel, Timeline(last_day=297, horizon=3), days=3)
    assert collect_sorted_rows(forecast) == [
        ("a", 298, 3.0),
        ("a", 299, 3.5),
        ("a", 300, 3.5),
        ("late", 300, None),
    ]


def test_demand_profile_matches_sales_distribution(spark, chain):
    groups = chain.panel.dropna(subset="sales").groupby(["store_id", "dept_id"])[
        "sales"
    ]
    profile = demand_profile(spark, chain.folder).collect()
    assert len(profile) == len(groups)
    for row in profile:
        sales = groups.get_group((row.store_id, row.dept_id))
        assert row[2:5] == pytest.approx(
            (len(sales), (sales == 0).mean(), sales.mean())
        )
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (
                (sales < value).mean() - 0.001
                <= quantile
                <= (sales <= value).mean() + 0.001
            )


def test_feature_sets_have_documented_sizes():
    assert len(set(names(history.HISTORY_FEATURES))) == 40
    assert len(set(names(history.RECURSIVE_FEATURES))) == 27

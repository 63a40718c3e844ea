"""Tests for physical plan properties that only affect performance at scale."""

import re

import pytest

from shelfcast import session
from shelfcast.operators import history
from shelfcast.operators.accuracy import forecast_accuracy
from shelfcast.operators.encodings import compute_target_encodings
from shelfcast.operators.grid import build_unencoded_grid
from shelfcast.operators.panel import build_released_panel
from shelfcast.operators.scaled_error import weighted_scaled_error
from shelfcast.operators.training_tables import recursive_training_table
from tests.small_chain import LAST_DAY


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_feature_tables_do_not_shuffle_daily_rows(data, plan_of):
    tables = (
        history.build_feature_table(build_released_panel(data), LAST_DAY),
        recursive_training_table(build_unencoded_grid(data), data.timeline),
    )
    for table in tables:
        plan_after_explode = plan_of(table).split("Generate posexplode")[0]
        assert "Window" in plan_after_explode
        assert (
            "Exchange" not in plan_after_explode
            and plan_after_explode.count("Sort [") == 1
        )


def test_partition_count_scales_with_series_count(data, monkeypatch):
    monkeypatch.setattr(session, "SERIES_PER_TASK", 1)
    assert data.n_series > session.shuffle_partitions(data.sales.sparkSession)
    for table in (build_released_panel(data), build_unencoded_grid(data)):
        assert table.rdd.getNumPartitions() == data.n_series


def test_unused_day_columns_are_pruned(data, plan_of):
    plan = plan_of(build_released_panel(data, first_day=LAST_DAY - 2), "formatted")
    assert set(re.findall(r"\bd_(\d+):int", plan)) == {
        str(LAST_DAY - offset) for offset in range(3)
    }


def test_encoding_windows_do_not_span_entire_groups(data, plan_of):
    plan = plan_of(compute_target_encodings(build_released_panel(data)))
    assert set(re.findall(r"windowspecdefinition\((\w+)#", plan)) == {
        "tile",
        "id",
        "opens",
    }


def test_encodings_trigger_no_job_when_series_count_is_given(spark, data):
    panel = build_released_panel(data)
    tracker = spark.sparkContext.statusTracker()
    last_job_id = max(tracker.getJobIdsForGroup())
    compute_target_encodings(panel, n_series=100)
    assert max(tracker.getJobIdsForGroup()) == last_job_id


def test_encodings_do_not_shuffle_or_sort_after_explode(data, plan_of):
    plan_after_explode = plan_of(
        compute_target_encodings(build_released_panel(data))
    ).split("Generate")[0]
    assert "Sort" not in plan_after_explode and "Exchange" not in plan_after_explode


def test_item_level_scaling_does_not_shuffle_after_explode(data, plan_of):
    run = data.series.selectExpr(
        "id", "'stores' AS forecaster", "300 AS origin_d", "301 AS d", "1.0D AS sales"
    )
    item_plan = (
        plan_of(weighted_scaled_error(run, data))
        .split("Window", 1)[1]
        .split("Generate posexplode")[0]
    )
    # The only exchange comes from the subquery that lists the forecast origins.
    assert "HashAggregate" in item_plan and set(
        re.findall(r"Exchange (\w+)", item_plan)
    ) == {"SinglePartition"}


def test_weekly_slicing_does_not_copy_series_per_week(data, plan_of):
    assert "slice(units" not in plan_of(build_unencoded_grid(data))


def test_pre_release_weeks_are_filtered_before_explode(data, plan_of):
    (generate_node,) = [
        line
        for line in plan_of(build_unencoded_grid(data)).splitlines()
        if "Generate inline" in line
    ]
    assert "wm_yr_wk >= release_week" in generate_node


def test_only_shortest_rolling_max_uses_sliding_frame(data, plan_of):
    plan = plan_of(
        history.build_feature_table(
            build_released_panel(data), LAST_DAY, history.rolling_features("max")
        )
    )
    assert set(re.findall(r"RowFrame, -(\d+), currentrow", plan)) == {"6"}

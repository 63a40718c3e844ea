"""Tests for distributed gradient boosting: model export, scoring and settings validation."""

import pickle
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.learning import scoring
from shelfcast.learning.settings import BoostSettings, ModelSpec
from shelfcast.sources.schemas import NODES_TYPE
from shelfcast.timeline import Timeline
from tests.support import collect_sorted_rows

TIMELINE = Timeline(last_day=60, valid_days=10)
FEATURE_COLUMNS = ("weekday", "price", "level")
EXACT_SETTINGS = BoostSettings(
    rounds=3,
    rate=0.4,
    max_leaves=4,
    min_leaf_rows=15,
    max_bins=None,
    row_fraction=1.0,
    input_fraction=1.0,
    rows_per_block=100,
)


@pytest.fixture(scope="module")
def days() -> pd.DataFrame:
    """Generate daily sales for four stores: large, small, zero-sales, and one with too little history to train on."""
    rng = np.random.default_rng(11)
    stores = ["large"] * 9 + ["small", "closed", "young"]
    rows = pd.DataFrame(
        [
            (f"s{i}", store, day)
            for i, store in enumerate(stores)
            for day in range(1, 61)
        ],
        columns=["id", "store", "d"],
    )
    rows = rows.assign(
        weekday=(rows["d"] % 7).astype(float),
        price=rng.uniform(-1, 3, len(rows)),
        level=rng.gamma(2, 2, len(rows)),
    )
    mean = (
        rows["level"]
        * np.where(rows["weekday"] > 4, 2, 1)
        * (rows["store"] != "closed")
    )
    rows["sales"] = rng.poisson(mean).astype(float)
    rows.loc[[5, 70], "sales"], rows.loc[[9, 115], "level"] = np.nan, np.nan
    return rows[(rows["store"] != "young") | (rows["d"] > 52)].drop(index=200)


@pytest.fixture(scope="module")
def rows(spark, days):
    return spark.createDataFrame(days).replace(float("nan"), None).cache()


def test_to_store_models_rejects_models_with_start_inputs(spark):
    schema = (
        f"store string, tree_no int, nodes {NODES_TYPE}, start_inputs array<string>"
    )
    models_df = spark.createDataFrame(
        [("S", 1, [], []), ("T", 1, [], ["rm_30"])], schema
    )
    assert scoring.to_store_models(
        models_df.where("store = 'S'"), ["store"]
    ).columns == ["store", "tree_no", "nodes"]
    with pytest.raises(ValueError, match="start_inputs"):
        scoring.to_store_models(models_df, ["store"])


def test_scoring_routes_ties_left_and_nulls_in_default_direction(spark):
    def make_leaf(value):
        return (None, None, None, None, None, value)

    tree = [
        ("x", 2.0, False, 2, 1, None),
        ("y", 0.0, True, 3, 4, None),
        make_leaf(1.0),
        make_leaf(2.0),
        make_leaf(3.0),
    ]
    models_df = spark.createDataFrame(
        [("S", 2, [make_leaf(0.5)]), ("S", 1, tree), ("unused", 1, tree)],
        f"store string, tree_no int, nodes {NODES_TYPE}",
    )
    inputs = [
        ("a", "S", 2.0, 9),
        ("b", "S", None, None),
        ("c", "S", 2.1, 1),
        ("d", "no model", 0.0, 0),
    ]
    features_df = spark.createDataFrame(
        inputs, "id string, store string, x double, y int"
    )
    scored_df = scoring.predict(
        features_df, models_df, ["store"], ["id"], rows_per_block=1
    )
    assert collect_sorted_rows(
        scored_df.select("id", F.round(F.log("forecast"), 9).alias("score"), "n_trees")
    ) == [
        ("a", 1.5, 2),
        ("b", 2.5, 2),
        ("c", 3.5, 2),
        ("d", None, 0),
    ]


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="power"):
        BoostSettings(power=2.0)
    with pytest.raises(ValueError, match="start_inputs"):
        ModelSpec(
            replace(EXACT_SETTINGS, start_inputs=("level",)),
            ("level",),
            ("price",),
            delay=2,
        )

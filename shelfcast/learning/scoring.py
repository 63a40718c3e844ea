"""Batch scoring with saved tree models.

A model table has one row per segment and ``tree_no``, holding the tree's ``nodes``. A row goes left
if its feature value is at most the threshold, or is null and ``null_left`` is set. Its forecast is
``exp`` of the sum of its leaf values and the initial score from any ``start_inputs``.

Models can be large and numerous, so they are not broadcast. Instead, each block of rows is
cogrouped with a copy of its segment's trees.
"""

from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    NumericType,
    StructField,
    StructType,
)

from shelfcast.functions.metrics import pooled_rmse
from shelfcast.learning.blocks import BLOCK_KEY, Blocking, input_array
from shelfcast.learning.forest import Forest
from shelfcast.session import checkpoint

ROWS_PER_BLOCK = 100_000


def predict(
    df: DataFrame,
    models_df: DataFrame,
    by: Sequence[str],
    keep_cols: Sequence[str],
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return ``keep_cols`` with each row's ``forecast`` and the number of trees used, ``n_trees``.

    The forecast is null if the row's segment has no model.
    """
    feature_cols = numeric_columns(df)

    def score_block(block: pa.Table, trees: pa.Table) -> pa.Table:
        final_scores = deque(_iter_staged_scores(block, feature_cols, trees), maxlen=1)
        forecast = (
            pa.array(np.exp(final_scores[0]))
            if final_scores
            else pa.nulls(len(block), pa.float64())
        )
        n_trees = pa.array(np.full(len(block), len(trees), "i4"))
        return (
            block.select(keep_cols)
            .append_column("forecast", forecast)
            .append_column("n_trees", n_trees)
        )

    schema = StructType(
        [*df.select(*keep_cols).schema, StructField("forecast", DoubleType())]
    )
    _, cogrouped = cogroup_with_trees(df, models_df, by, keep_cols, rows_per_block)
    return cogrouped.applyInArrow(score_block, schema.add("n_trees", "integer"))


def validation_curve(
    df: DataFrame,
    models_df: DataFrame,
    by: Sequence[str],
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Compute each segment's RMSE against ``sales`` after every boosting round (``tree_no``)."""
    feature_cols = numeric_columns(df)

    def evaluate_block(block: pa.Table, trees: pa.Table) -> pa.Table:
        sales = block["sales"].to_numpy()
        forecasts = map(np.exp, _iter_staged_scores(block, feature_cols, trees))
        squared_errors = [np.square(forecast - sales).sum() for forecast in forecasts]
        return (
            trees.select(["segment_no", "tree_no"])
            .sort_by("tree_no")
            .append_column("n_rows", pa.array(np.full(len(trees), len(block))))
            .append_column("squares", pa.array(squared_errors, pa.float64()))
        )

    blocking, cogrouped = cogroup_with_trees(
        df, models_df, by, ["sales"], rows_per_block
    )
    return (
        cogrouped.applyInArrow(
            evaluate_block, "segment_no long, tree_no int, n_rows long, squares double"
        )
        .join(blocking.segments, "segment_no")
        .groupBy(*by, "tree_no")
        .agg(
            F.sum("n_rows").alias("n_valid"),
            pooled_rmse("squares", "n_rows").alias("valid_rmse"),
        )
    )


def compute_feature_importance(
    models_df: DataFrame, by: Sequence[str], feature_cols: Sequence[str]
) -> DataFrame:
    """Rank each model's features by their share of split gain. Ties, such as unused features, share a rank."""
    splits_df = models_df.select(
        *by, F.inline(F.arrays_zip("nodes.feature", "gains")).alias("feature", "gain")
    ).dropna(subset="feature")
    all_features_df = (
        models_df.select(*by)
        .distinct()
        .withColumn("feature", F.explode(F.lit(list(feature_cols))))
    )
    model_window = Window.partitionBy(*by)
    return (
        splits_df.unionByName(all_features_df, allowMissingColumns=True)
        .groupBy(*by, "feature")
        .agg(
            F.count("gain").alias("n_splits"), F.expr("nvl(sum(gain), 0)").alias("gain")
        )
        .withColumns(
            {
                "gain_share": F.coalesce(
                    F.try_divide("gain", F.sum("gain").over(model_window)), F.lit(0.0)
                ),
                "rank": F.rank().over(model_window.orderBy(F.desc("gain"))),
            }
        )
    )


def to_store_models(models_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Project models to the ``store_models`` schema: ``by``, ``tree_no`` and ``nodes``.

    That schema assumes an initial score of 0, so models with ``start_inputs`` would score incorrectly
    and raise a ``ValueError``.
    """
    if (
        "start_inputs" in models_df.columns
        and not models_df.where("size(start_inputs) > 0").isEmpty()
    ):
        raise ValueError(
            "these models need their start_inputs; refit without any to save the trees alone"
        )
    return models_df.select(*by, "tree_no", "nodes")


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric and boolean columns, which trees can split on."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType | BooleanType)
    ]


def cogroup_with_trees(
    df: DataFrame,
    models_df: DataFrame,
    by: Sequence[str],
    keep_cols: Sequence[str],
    rows_per_block: int,
) -> tuple[Blocking, PandasCogroupedOps]:
    """Cogroup each block of rows with its segment's trees, including ``node_rows`` if present."""
    passthrough_cols = dict.fromkeys(["id", *by, *keep_cols])
    df = checkpoint(df.select(*passthrough_cols, input_array(numeric_columns(df))))
    blocking = Blocking.measure(df, by, rows_per_block)
    if "start_inputs" not in models_df.columns:
        models_df = models_df.withColumn(
            "start_inputs", F.array().cast("array<string>")
        )
    tree_cols = [
        name
        for name in ("tree_no", "nodes", "start_inputs", "node_rows")
        if name in models_df.columns
    ]
    trees_df = models_df.select(*by, *tree_cols).join(blocking.segments, list(by))
    # Both sides derive their keys from the same segment table; re-alias to avoid ambiguous references.
    replicated_df = blocking.replicate(trees_df).toDF(*trees_df.columns, "block")
    blocks_df = blocking.partition(blocking.assign(df))
    return blocking, blocks_df.groupBy(*BLOCK_KEY).cogroup(
        replicated_df.groupBy(*BLOCK_KEY)
    )


def _iter_staged_scores(
    block: pa.Table, feature_cols: list[str], trees: pa.Table
) -> Iterator[np.ndarray]:
    """Yield the rows' cumulative scores after each tree."""
    if len(trees) == 0:
        return
    forest = Forest(trees, block, feature_cols)
    scores = forest.start
    for root in forest.roots:
        scores = scores + forest.value[forest.leaves(root)]
        yield scores

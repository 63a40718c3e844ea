"""Tests for fits with many boosting rounds: Spark job counts and equivalence of optimized code paths."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from shelfcast.learning.forest import Forest
from shelfcast.learning.settings import BoostSettings
from shelfcast.learning.trees import BlockView

SETTINGS = BoostSettings(rounds=120, patience=120, min_leaf_rows=20, rows_per_block=200)


def test_bitset_node_row_counts_match_tree_traversal():
    def create_split(feature, threshold, null_left, left):
        return dict(
            feature=feature,
            threshold=threshold,
            null_left=null_left,
            left_node=left,
            right_node=left + 1,
        )

    leaf = {"leaf_value": 0.0}
    nodes = [
        [
            create_split("x", 1.0, True, 3),
            leaf,
            leaf,
            create_split("y", 0.0, False, 1),
            leaf,
        ],
        [leaf],
        [
            create_split("x", 1.0, False, 1),
            create_split("x", 5.0, True, 3),
            leaf,
            leaf,
            leaf,
        ],
    ]
    trees = pa.table({"tree_no": [1, 2, 3], "nodes": nodes, "start_inputs": [[]] * 3})
    values = np.random.default_rng(2).choice([0.0, 1.0, 2.0, None], (203, 2))
    forest = Forest(trees, pa.table({"inputs": values.tolist()}), ["x", "y"])
    visited_nodes = [node for root in forest.roots for _, _, node in forest.steps(root)]
    expected = np.bincount(
        np.concatenate([forest.roots.repeat(len(values)), *visited_nodes]), minlength=11
    )
    assert forest.node_rows().tolist() == expected.tolist()

import numpy as np

from shelfcast.learning import trees
from shelfcast.learning.settings import BoostSettings, ModelSpec


def test_column_scan_and_row_traversal_reach_same_leaves(monkeypatch):
    n_slots, all_rows_mask = 500, np.ones(500, bool)
    block = {
        "inputs": {"known": 0, "late": 1},
        "bins": np.random.default_rng(0).integers(10, size=(2, n_slots), dtype="u1"),
        "complete": {("known",): all_rows_mask, ("late",): all_rows_mask},
        "days_before": np.arange(n_slots) % 100,
        "is_train": all_rows_mask,
        "is_valid": ~all_rows_mask,
        **dict.fromkeys(["sales", "row_hash", "start"], np.zeros(n_slots)),
    }
    view = trees.BlockView(
        block, ModelSpec(BoostSettings(), ("known",), ("late",), delay=3)
    )
    tree = trees.create_leaves(first=0, depth=2, values=[0.0] * 5)
    tree["input"][[0, 2]], tree["bin"][[0, 2]], tree["left"][[0, 2]] = (
        [1, 0],
        [4, 6],
        [1, 3],
    )
    expected = np.where(
        block["bins"][1, view.rows - 3] <= 4, 1, 3 + (block["bins"][0, view.rows] > 6)
    )
    for speedup in (0, 10**6):
        monkeypatch.setattr(trees, "SWEEP_SPEEDUP", speedup)
        assert view._walk(tree, view.rows).tolist() == expected.tolist()

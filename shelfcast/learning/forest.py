"""Executor-side traversal of saved trees for a block of rows."""

from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.learning.blocks import input_matrix
from shelfcast.learning.trees import compute_initial_scores

# Maximum number of distinct split results to cache. Each takes one bit per row.
MAX_CACHED_SPLITS = 8192


class Forest:
    """A tree ensemble flattened into globally indexed node arrays, with the block of rows to evaluate.

    ``position`` holds the index of each node's split feature, or -1 for a leaf.
    """

    def __init__(self, trees: pa.Table, block: pa.Table, inputs: list[str]):
        self.trees = trees.sort_by("tree_no")
        nodes = pc.list_flatten(self.trees["nodes"]).combine_chunks()
        if missing := set(
            nodes.field("feature").unique().drop_null().to_pylist()
        ) - set(inputs):
            raise ValueError(f"the rows lack the model's inputs {sorted(missing)}")

        def get_field(name: str, default: float | bool) -> np.ndarray:
            return nodes.field(name).fill_null(default).to_numpy(zero_copy_only=False)

        self.sizes = pc.list_value_length(self.trees["nodes"]).to_numpy()
        self.roots = np.cumsum(self.sizes) - self.sizes
        self.root_of = np.repeat(self.roots, self.sizes)
        self.position = (
            pc.index_in(nodes.field("feature"), pa.array(inputs))
            .fill_null(-1)
            .to_numpy()
        )
        self.left, self.right = (
            self.root_of + get_field(name, 0) for name in ("left_node", "right_node")
        )
        self.value = get_field("leaf_value", 0.0)
        self._threshold = get_field("threshold", 0.0)
        self._null_left = get_field("null_left", False)
        self._matrix = input_matrix(block, len(inputs))
        self.start = compute_initial_scores(
            self._matrix[list(map(inputs.index, trees["start_inputs"][0].as_py()))]
        )

    def steps(self, root: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse a tree level by level, yielding the active rows, their split nodes and the chosen children."""
        rows = np.arange(self._matrix.shape[1])
        node = np.full(len(rows), root)
        while (is_active := self.position[node] >= 0).any():
            rows, split = rows[is_active], node[is_active]
            values = self._matrix[self.position[split], rows]
            goes_left = np.where(
                np.isnan(values),
                self._null_left[split],
                values <= self._threshold[split],
            )
            node = np.where(goes_left, self.left[split], self.right[split])
            yield rows, split, node

    def leaves(self, root: int) -> np.ndarray:
        """Return each row's leaf index in the tree at ``root``."""
        leaves = np.full(self._matrix.shape[1], root)
        for rows, _, node in self.steps(root):
            leaves[rows] = node
        return leaves

    def node_rows(self) -> np.ndarray:
        """Count the rows that reach each node.

        The same few thousand splits recur across trees, so their results are cached. Each node's rows
        are stored as a bitset, so a split is applied to 64 rows at a time.
        """
        get_feature = cache(lambda feature_idx: self._matrix[feature_idx].copy())

        @lru_cache(MAX_CACHED_SPLITS)
        def get_left_mask(
            feature_idx: int, threshold: float, null_left: bool
        ) -> np.ndarray:
            values = get_feature(feature_idx)
            return _pack_bits(
                (values <= threshold) | np.isnan(values)
                if null_left
                else values <= threshold
            )

        counts = np.zeros(len(self.value), "i8")
        full_mask = _pack_bits(np.ones(self._matrix.shape[1], bool))
        stack = [(root, full_mask) for root in self.roots.tolist()]
        while stack:
            node, row_mask = stack.pop()
            counts[node] += np.bitwise_count(row_mask).sum(dtype="u4")
            if (feature_idx := self.position.item(node)) >= 0:
                left_mask = row_mask & get_left_mask(
                    feature_idx, self._threshold.item(node), self._null_left.item(node)
                )
                stack += (self.left.item(node), left_mask), (
                    self.right.item(node),
                    row_mask ^ left_mask,
                )
        return counts


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    words = np.zeros(-(-len(flags) // 64), "u8")
    packed = np.packbits(flags)
    words.view("u1")[: len(packed)] = packed
    return words

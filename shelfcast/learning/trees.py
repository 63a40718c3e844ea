"""Per-block gradient histograms and error sums for distributed tree training."""

import math
from collections.abc import Sequence
from typing import NamedTuple, TypedDict

import numpy as np

from shelfcast.functions.packed import deserialize_compressed
from shelfcast.learning.settings import ModelSpec

# Added to the initial forecast, so that a series without recent sales still has a finite log score.
START_FLOOR = 0.03
# Scanning this many slots for one split costs about as much as looking up one row's next node.
SWEEP_SPEEDUP = 30
# Fixed cost of a scan, in slots.
SWEEP_OVERHEAD = 30_000
HASH_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x27D4EB2F165667C5,
)

# A tree is an array of nodes. Rows with a bin up to ``bin`` go to ``left``, the rest to ``left + 1``.
# Leaves point to themselves, so traversal needs no leaf check.
NODE_DTYPE = np.dtype(
    [
        ("input", "i8"),
        ("bin", "i8"),
        ("left", "i8"),
        ("null_left", "?"),
        ("gain", "f8"),
        ("depth", "i8"),
        ("value", "f8"),
    ],
    align=True,
)
# Indices of the statistics along a histogram's first axis.
GRADIENT, HESSIAN, COUNT = range(3)


class Block(TypedDict):
    """Complete series stored as arrays with one slot per day, sorted by series and day."""

    inputs: dict[str, int]  # each feature's row index in ``bins``
    bins: np.ndarray
    n_bins: int
    edges: list[np.ndarray]  # per feature, the inclusive upper bound of each bin
    complete: dict[
        tuple[str, ...], np.ndarray
    ]  # per feature set, a mask of slots with no nulls
    sales: np.ndarray
    is_train: np.ndarray
    is_valid: np.ndarray
    days_before: np.ndarray  # number of preceding slots in the same series
    row_hash: np.ndarray
    start: np.ndarray  # initial scores, before the first tree


class HistogramRequest(NamedTuple):
    """Request to a model's blocks for histograms of ``leaves`` in the tree being grown after ``n_trees``."""

    n_trees: int
    recent: list[
        np.ndarray
    ]  # the latest completed trees, which stored scores may not include yet
    growing: np.ndarray
    leaves: np.ndarray


class HistogramResult(NamedTuple):
    """Result of a ``HistogramRequest``. Errors are computed only at the start of a new tree."""

    histogram: np.ndarray  # axes: statistic, feature, leaf, bin
    errors: (
        np.ndarray
    )  # row count and sum of squared errors for training, then for validation


class Scores(NamedTuple):
    """A model's raw scores after ``n_trees``, for its training rows followed by its validation rows."""

    n_trees: int
    values: np.ndarray


def deserialize_block(packed: bytes) -> Block:
    """Deserialize a block and recompute its row hashes, which aren't stored because they don't compress."""
    arrays = deserialize_compressed(packed)
    arrays["row_hash"] = hash_rows(arrays.pop("series"), arrays.pop("d"))
    return arrays


def concat_blocks(blocks: Sequence[Block]) -> Block:
    """Concatenate blocks from one segment, which share the same features and bin edges."""
    first = blocks[0]
    array_keys = [
        name for name, value in first.items() if isinstance(value, np.ndarray)
    ]
    arrays = {
        name: np.concatenate([block[name] for block in blocks], axis=-1)
        for name in array_keys
    }
    complete = {
        names: np.concatenate([block["complete"][names] for block in blocks])
        for names in first["complete"]
    }
    return first | arrays | {"complete": complete}


def hash_rows(series_hash: np.ndarray, day: np.ndarray) -> np.ndarray:
    """Compute the XXH64 hash of each day, seeded with its series hash."""
    prime1, prime2, prime3, prime5 = HASH_PRIMES
    acc = (series_hash.view("u8") + (prime5 + 4)) ^ (
        day.astype("u4").astype("u8") * prime1
    )
    acc = (acc << 23 | acc >> 41) * prime2 + prime3
    acc = (acc ^ acc >> 33) * prime2
    acc = (acc ^ acc >> 29) * prime3
    return acc ^ acc >> 32


def create_leaves(first: int, depth: int, values: Sequence[float]) -> np.ndarray:
    leaves = np.zeros(len(values), NODE_DTYPE)
    leaves["bin"] = np.iinfo("i8").max
    leaves["left"] = first + np.arange(len(values))
    leaves["depth"], leaves["value"] = depth, values
    return leaves


def compute_initial_scores(baselines: np.ndarray) -> np.ndarray:
    """Return the log of the mean of each column's non-missing values, or 0 if all are missing."""
    n_finite = np.isfinite(baselines).sum(axis=0)
    mean = np.nansum(baselines, axis=0) / np.maximum(n_finite, 1)
    return np.where(n_finite > 0, np.log(np.maximum(mean, 0) + START_FLOOR), 0.0)


def sample_inputs(spec: ModelSpec, tree_no: int) -> np.ndarray:
    """Sample the indices of the features a tree can split on, deterministically across tasks.

    Consecutive trees take successive slices of one permutation, so even a model with few trees
    considers every feature.
    """
    n_features = len(spec.all_inputs)
    sample_size = math.ceil(n_features * spec.settings.input_fraction)
    permutation_no, slice_no = divmod(tree_no - 1, math.ceil(n_features / sample_size))
    rng = np.random.default_rng([spec.settings.seed, spec.delay, permutation_no])
    return np.sort(
        np.roll(rng.permutation(n_features), -slice_no * sample_size)[:sample_size]
    )


class BlockView:
    """Model-specific view of a block.

    Lagged features are read from the same array ``delay`` slots earlier, so the models for all
    forecast steps share one copy of the data.
    """

    def __init__(self, block: Block, spec: ModelSpec, scores: Scores | None = None):
        self.block, self.spec = block, spec
        feature_indices = np.array([block["inputs"][name] for name in spec.all_inputs])
        lags = np.repeat([0, spec.delay], [len(spec.inputs), len(spec.delayed)])
        self.offsets = feature_indices * len(block["sales"]) - lags
        self.bins = block["bins"].ravel()
        is_usable = (
            block["complete"][spec.inputs]
            & np.roll(block["complete"][spec.delayed], spec.delay)
            & (block["days_before"] >= spec.delay)
        )
        train_rows, valid_rows = (
            np.flatnonzero(is_usable & block[mask_key])
            for mask_key in ("is_train", "is_valid")
        )
        self.rows = np.concatenate([train_rows, valid_rows])
        self.n_train = len(train_rows)
        self.sales = block["sales"][self.rows]
        self.row_hash = block["row_hash"][train_rows]
        self.scores = scores or Scores(0, block["start"][self.rows - spec.delay])
        self._sample_of = None

    def catch_up(self, request: HistogramRequest) -> Scores:
        """Update the scores with any completed trees not yet applied."""
        values = self.scores.values
        for tree in request.recent[
            len(request.recent) - request.n_trees + self.scores.n_trees :
        ]:
            values = values + tree["value"].take(self._walk(tree, self.rows))
        self.scores = Scores(request.n_trees, values)
        return self.scores

    def measure(self, request: HistogramRequest) -> HistogramResult:
        self.catch_up(request)
        errors = np.zeros(4)
        if len(request.growing) == 1:
            train_errors, valid_errors = np.split(
                np.square(np.exp(self.scores.values) - self.sales), [self.n_train]
            )
            errors[:] = (
                len(train_errors),
                train_errors.sum(),
                len(valid_errors),
                valid_errors.sum(),
            )
        return HistogramResult(self._histogram(request), errors)

    def _histogram(self, request: HistogramRequest) -> np.ndarray:
        tree_no = request.n_trees + 1
        n_leaves = len(request.leaves)
        n_bins = self.block["n_bins"]
        offsets = self.offsets[sample_inputs(self.spec, tree_no)]
        sums = np.zeros((len(offsets), n_leaves * n_bins), complex)
        counts = np.zeros(sums.shape)
        if n_leaves:
            rows, grad_hess = self._sample(tree_no)
            leaf_offsets = np.full(len(request.growing), -1)
            leaf_offsets[request.leaves] = np.arange(n_leaves) * n_bins
            leaf_offsets = leaf_offsets.take(self._walk(request.growing, rows))
            selected = np.flatnonzero(leaf_offsets >= 0)
            rows = rows[selected] - self.spec.delay
            grad_hess = grad_hess[selected]
            leaf_offsets = leaf_offsets[selected]
            hist_indices = np.empty_like(leaf_offsets)
            for i, offset in enumerate(offsets + self.spec.delay):
                np.add(leaf_offsets, self.bins[offset:].take(rows), out=hist_indices)
                np.add.at(sums[i], hist_indices, grad_hess)
                counts[i] = np.bincount(hist_indices, minlength=n_leaves * n_bins)
        return np.stack([sums.real, sums.imag, counts]).reshape(
            3, len(offsets), n_leaves, n_bins
        )

    def _sample(self, tree_no: int) -> tuple[np.ndarray, np.ndarray]:
        """Subsample the training rows for a tree by key hash, independently of row order.

        Each row's gradient and hessian are packed into a complex number, to be summed in a single pass.
        """
        if self._sample_of != tree_no:
            settings = self.spec.settings
            odd_multiplier = np.random.default_rng([settings.seed, tree_no]).integers(
                2**64, dtype="u8"
            ) | np.uint64(1)
            sampled = np.flatnonzero(
                self.row_hash * odd_multiplier <= int(settings.row_fraction * 2**64) - 1
            )
            gradient, hessian = _tweedie_derivatives(
                self.sales[sampled], self.scores.values[sampled], settings.power
            )
            self._sample_of, self._sampled = tree_no, (
                self.rows[sampled],
                gradient + 1j * hessian,
            )
        return self._sampled

    def _walk(self, tree: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row."""
        offsets = self.offsets[tree["input"]]
        split_bins = tree["bin"]
        left_children = tree["left"]
        splits = np.flatnonzero(left_children != np.arange(len(tree)))
        if len(splits) * (
            len(self.block["sales"]) + SWEEP_OVERHEAD
        ) < SWEEP_SPEEDUP * tree["depth"][-1] * len(rows):
            return self._sweep(tree, splits).take(rows).astype("i8")
        node = np.zeros(len(rows), "i8")
        for _ in range(tree["depth"][-1]):
            node = left_children.take(node) + (
                self.bins.take(offsets.take(node) + rows) > split_bins.take(node)
            )
        return node

    def _sweep(self, tree: np.ndarray, splits: np.ndarray) -> np.ndarray:
        """Return every slot's leaf index, using one full feature scan per split. Parents must precede children."""
        leaves = np.zeros(len(self.block["sales"]), np.min_scalar_type(len(tree)))
        node = leaves[self.spec.delay :]
        for split, (feature_idx, split_bin, left) in zip(
            splits.tolist(), tree[["input", "bin", "left"]][splits].tolist()
        ):
            delta = (
                self.bins[self.offsets[feature_idx] + self.spec.delay :][: len(node)]
                > split_bin
            ).astype(node.dtype)
            delta += left - split
            delta *= node == split
            node += delta
        return leaves


def _tweedie_derivatives(
    sales: np.ndarray, scores: np.ndarray, power: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and hessian of the Tweedie loss, where forecasts are ``exp(scores)``."""
    observed = sales * np.exp((1 - power) * scores)
    expected = np.exp((2 - power) * scores)
    return expected - observed, (power - 1) * observed + (2 - power) * expected

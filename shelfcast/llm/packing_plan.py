"""Plan which piece sizes to pack into a sequence, and how often, from their histogram alone.

Implements non-negative least-squares histogram packing (Krell et al., 2021). The cost depends on the
sequence capacity, not on the number of pieces.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Refit a plan if its padding fraction exceeds this value.
PADDING_TOLERANCE = 0.002


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences, each with ``sizes[s]`` pieces of size ``s``."""

    sizes: Counter
    repeats: int


def plan_packing(histogram: np.ndarray, max_depth: int = 3) -> list[PackingPattern]:
    """Return patterns that use each piece once. ``histogram[s]`` counts pieces of size ``s``, up to the capacity.

    Repeat counts for the combinations of up to ``max_depth`` sizes that fill a sequence are fitted to the
    histogram and rounded. The remaining pieces are packed greedily, with no depth limit.

    A very frequent size, such as that of a heavily duplicated text, dominates the squared error and exhausts
    the complementary sizes that others need. A plan with too much padding is therefore refitted with such
    peaks left to the greedy step, and the plan with fewer sequences is returned.
    """
    capacity = len(histogram) - 1
    combinations = np.array(
        list(iter_exact_combinations(capacity, max_depth, capacity))
    )
    plan = _round_to_plan(
        combinations, solve_repeats(combinations, histogram), histogram
    )
    if histogram @ np.arange(capacity + 1) >= (
        1 - PADDING_TOLERANCE
    ) * capacity * _count_sequences(plan):
        return plan
    clipped_plan = _round_to_plan(
        combinations, solve_repeats(combinations, _clip_peaks(histogram)), histogram
    )
    return min(plan, clipped_plan, key=_count_sequences)


def _count_sequences(plan: list[PackingPattern]) -> int:
    return sum(pattern.repeats for pattern in plan)


def _clip_peaks(histogram: np.ndarray) -> np.ndarray:
    """Clip each count to twice the rolling median."""
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(histogram, 4, mode="reflect"), 9
    )
    return np.minimum(histogram, 2 * np.median(windows, axis=1))


def _round_to_plan(
    combinations: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> list[PackingPattern]:
    """Round the repeat counts, capped by the available pieces, then pack the remainder greedily."""
    remaining = [int(count) for count in histogram]
    patterns = []
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        sizes = Counter(size for size in combinations[index].tolist() if size)
        max_repeats = min(
            remaining[size] // per_sequence for size, per_sequence in sizes.items()
        )
        if n_repeats := min(round(repeats[index]), max_repeats):
            patterns.append(PackingPattern(sizes, n_repeats))
            for size, per_sequence in sizes.items():
                remaining[size] -= n_repeats * per_sequence
    return patterns + pack_greedily(remaining)


def iter_exact_combinations(
    capacity: int, depth: int, max_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield the non-increasing tuples of ``depth`` sizes between 0 and ``max_size`` that sum to ``capacity``."""
    if depth == 1:
        yield (capacity,)
        return
    for first in range(min(capacity, max_size), -(-capacity // depth) - 1, -1):
        for rest in iter_exact_combinations(capacity - first, depth - 1, first):
            yield (first, *rest)


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit the combinations' repeat counts to the histogram by non-negative least squares.

    Uses the Lawson-Hanson active-set method, incrementally updating the inverse Gram matrix of the selected
    combinations. It selects at most as many combinations as there are sizes, so little is lost to rounding.
    """
    n_sizes = len(histogram)
    depth = combinations.shape[1]

    def count_pieces(indexes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        size_counts = np.bincount(
            combinations[indexes].ravel(), np.repeat(counts, depth), n_sizes
        )
        return np.append(0.0, size_counts[1:])

    selected = np.empty(0, int)
    repeats = np.empty(0)
    gram_inv = np.empty((0, 0))
    sizes_by_slot = np.ascontiguousarray(combinations.T)
    for _ in range(20 * n_sizes):
        neg_gradient = (histogram - count_pieces(selected, repeats))[sizes_by_slot].sum(
            axis=0
        )
        neg_gradient[selected] = 0
        entering = neg_gradient.argmax(keepdims=True)
        column = count_pieces(entering, np.ones(1))
        inner_products = column[combinations[selected]].sum(axis=1)
        projection_coeffs = gram_inv @ inner_products
        schur_complement = column @ column - inner_products @ projection_coeffs
        if (
            neg_gradient.max() <= 1e-3 + 1e-9 * histogram.max()
            or schur_complement < 1e-9
        ):
            break
        direction = np.append(projection_coeffs, -1)
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            direction, direction / schur_complement
        )
        selected = np.append(selected, entering)
        repeats = np.append(repeats, 0)

        while len(selected):
            step = gram_inv @ (histogram - count_pieces(selected, repeats))[
                combinations[selected]
            ].sum(axis=1)
            step_limits = np.divide(
                repeats, -step, out=np.full(len(step), np.inf), where=step < 0
            )
            leaving = step_limits.argmin()
            repeats = np.maximum(repeats + min(step_limits[leaving], 1) * step, 0)
            if step_limits[leaving] > 1:
                break
            gram_inv -= np.outer(
                gram_inv[leaving], gram_inv[leaving] / gram_inv[leaving, leaving]
            )
            gram_inv = np.delete(np.delete(gram_inv, leaving, axis=0), leaving, axis=1)
            selected = np.delete(selected, leaving)
            repeats = np.delete(repeats, leaving)
    return np.bincount(selected, repeats, len(combinations))


def pack_greedily(histogram: list[int]) -> list[PackingPattern]:
    """Pack pieces by best-fit decreasing, processing identical sequences in bulk."""
    capacity = len(histogram) - 1
    by_space: dict[int, list[PackingPattern]] = defaultdict(list)
    for size in range(capacity, 0, -1):
        remaining = histogram[size]
        while remaining:
            space = next(
                (space for space in range(size, capacity) if by_space[space]), capacity
            )
            target = (
                by_space[space].pop()
                if space < capacity
                else PackingPattern(Counter(), remaining)
            )
            per_sequence = min(space // size, remaining)
            n_filled = min(target.repeats, remaining // per_sequence)
            by_space[space - per_sequence * size].append(
                PackingPattern(target.sizes + Counter({size: per_sequence}), n_filled)
            )
            if space < capacity and n_filled < target.repeats:
                by_space[space].append(
                    PackingPattern(target.sizes, target.repeats - n_filled)
                )
            remaining -= n_filled * per_sequence
    return [pattern for space in sorted(by_space) for pattern in by_space[space]]

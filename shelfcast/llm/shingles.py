"""Word shingling, MinHash signatures and pairwise similarity within groups of bounded size."""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from shelfcast.llm.words import (
    WHITESPACE_TRANSLATION,
    find_run_starts,
    split_words,
    iter_text_slices,
)

N_MINHASHES = 128
MAX_MATRIX_CELLS = 1 << 22

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles of ``shingle_size`` words.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_size`` words
    produces one shingle, and a text with no words produces none.
    """
    for row_slice in iter_text_slices(texts):
        words = split_words(texts[row_slice], WHITESPACE_TRANSLATION)
        vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            words.codes
        ]
        for start, end in pairwise(words.offsets.tolist()):
            width = max(min(shingle_size, end - start), 1)
            shingles = hashes[start : end - width + 1]
            for k in range(1, width):
                shingles = (shingles ^ (shingles >> 29)) * _HASH_MULTIPLIER + hashes[
                    start + k : end - width + 1 + k
                ]
            shingles = np.sort(shingles)
            yield shingles[find_run_starts(shingles)]


class MinHasher:
    """Computes MinHash signatures, keeping the low 16 bits of the minimum for each of ``N_MINHASHES`` permutations."""

    def __init__(self, seed: int):
        factors, self._shifts = np.random.default_rng(seed).integers(
            0, 1 << 32, (2, N_MINHASHES), np.uint32
        )
        self._factors = factors | 1

    def signature(self, shingles: np.ndarray) -> bytes:
        hashes = (shingles >> 32).astype(np.uint32)[:, None]
        min_hashes = np.full(N_MINHASHES, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(hashes), 512):
            permuted = hashes[start : start + 512] * self._factors
            permuted += self._shifts
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return min_hashes.astype("<u2").tobytes()


def agreement_distribution(similarity: float) -> np.ndarray:
    """Return the binomial probabilities of 0 to ``N_MINHASHES`` matching MinHashes at this Jaccard similarity."""
    n = N_MINHASHES
    return np.array(
        [
            math.comb(n, k) * similarity**k * (1 - similarity) ** (n - k)
            for k in range(n + 1)
        ]
    )


def find_candidate_pairs(
    signatures: Sequence[bytes], min_matches: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs ``i < j`` whose signatures match in at least ``min_matches`` positions."""
    min_hashes = np.frombuffer(b"".join(signatures), "<u2").reshape(
        len(signatures), N_MINHASHES
    )
    chunk_size = max(MAX_MATRIX_CELLS // min_hashes.size, 1)
    candidate_masks = [
        (min_hashes[start : start + chunk_size, None] == min_hashes).sum(
            axis=2, dtype=np.uint8
        )
        >= min_matches
        for start in range(0, len(min_hashes), chunk_size)
    ]
    left, right = np.nonzero(np.concatenate(candidate_masks))
    return left[left < right], right[left < right]


def find_similar_pairs(
    shingle_sets: Sequence[np.ndarray], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs ``i < j`` with Jaccard similarity >= ``threshold``, using exact integer comparison."""
    n = len(shingle_sets)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, shingle_ids, doc_counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = (doc_counts > 1)[shingle_ids]
    row_indices = np.repeat(np.arange(n), sizes)[is_shared]
    col_indices = (np.cumsum(doc_counts > 1) - 1)[shingle_ids[is_shared]]

    intersection = np.zeros((n, n), np.int64)
    n_columns = int((doc_counts > 1).sum())
    chunk_size = max(MAX_MATRIX_CELLS // n, 1)
    for start in range(0, n_columns, chunk_size):
        in_chunk = (col_indices >= start) & (col_indices < start + chunk_size)
        incidence = np.zeros((n, min(chunk_size, n_columns - start)), np.float32)
        incidence[row_indices[in_chunk], col_indices[in_chunk] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    union = sizes[:, None] + sizes - intersection
    return np.nonzero(
        np.triu(intersection * threshold.denominator >= union * threshold.numerator, 1)
    )

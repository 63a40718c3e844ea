"""Compressed array serialization, used to shuffle whole series and blocks as binary values."""

import pickle
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa

LENGTH_BYTES = 8
# Doubles whose bit patterns differ by less than this are within a few percent of each other.
SMALL_STEP = 1 << 48


def serialize_compressed(value: Any) -> bytes:
    pickled = pickle.dumps(value, pickle.HIGHEST_PROTOCOL)
    return len(pickled).to_bytes(LENGTH_BYTES) + pa.compress(
        pickled, "zstd", asbytes=True
    )


def deserialize_compressed(packed: bytes) -> Any:
    length = int.from_bytes(packed[:LENGTH_BYTES])
    payload = memoryview(packed)[LENGTH_BYTES:]
    return pickle.loads(pa.decompress(payload, length, "zstd"))


def compress_matrix(matrix: np.ndarray) -> bytes:
    """Losslessly compress a matrix of doubles with one row per feature and one column per day.

    Slowly varying rows, such as running means, are delta and zigzag encoded, which zeroes the high bytes.
    The other rows have low cardinality, so they are stored as a change bitmap and dictionary-encoded values.
    """
    bits = np.ascontiguousarray(matrix, "f8").view("i8")
    deltas = np.diff(bits, prepend=0)
    deltas = ((deltas << 1) ^ (deltas >> 63)).view("u8")
    change_mask = deltas != 0
    use_delta = (
        4 * np.count_nonzero(change_mask & (deltas < SMALL_STEP), axis=1)
        > 3 * bits.shape[1]
    )
    change_mask[:, :1] = True
    change_mask[use_delta] = False
    codes, uniques = pd.factorize(bits[change_mask])
    codes = codes.astype(np.min_scalar_type(len(uniques)))
    parts = [
        np.packbits(change_mask),
        codes,
        _shuffle_bytes(uniques),
        *_shuffle_bytes(deltas[use_delta]),
    ]
    return serialize_compressed(
        (bits.shape, use_delta, [serialize_compressed(part) for part in parts])
    )


def decompress_matrix(packed: bytes) -> np.ndarray:
    shape, use_delta, parts = deserialize_compressed(packed)
    change_mask, codes, uniques, *deltas = map(deserialize_compressed, parts)
    change_mask = np.unpackbits(change_mask, count=shape[0] * shape[1]).reshape(shape)[
        ~use_delta
    ]
    deltas = _unshuffle_bytes(np.stack(deltas)).reshape(use_delta.sum(), shape[1])
    bits = np.empty(shape, "u8")
    bits[use_delta] = ((deltas >> 1) ^ -(deltas & 1)).cumsum(axis=1)
    bits[~use_delta] = (
        _unshuffle_bytes(uniques)
        .take(codes)
        .take(change_mask.cumsum(dtype="i8") - 1)
        .reshape(change_mask.shape)
    )
    return bits.view("f8")


def _shuffle_bytes(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values.ravel().view("u1").reshape(-1, 8).T)


def _unshuffle_bytes(byte_planes: np.ndarray) -> np.ndarray:
    return byte_planes.T.ravel().view("u8")

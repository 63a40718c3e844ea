"""Cutting Arrow batches of texts into words, inside tasks and without a Python object per word."""

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
# Tokenising takes larger slices, because it handles each distinct word of a slice only once.
TOKENISED_BYTES = 8 << 20
MAX_CACHE_BYTES = 16 << 20

_UPPER, _LOWER = string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
_NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Byte translations that lower-case A-Z and leave words separated by white space.
WHITESPACE_TRANSLATION = bytes.maketrans(_UPPER, _LOWER)
ALPHANUMERIC_TRANSLATION = bytes.maketrans(
    _UPPER + _NOT_ALPHANUMERIC, _LOWER + b" " * len(_NOT_ALPHANUMERIC)
)


class Words(NamedTuple):
    """The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(
            np.arange(len(self.offsets) - 1, dtype=np.int32), np.diff(self.offsets)
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 1 << 16
) -> Iterator[slice]:
    """Consecutive slices that bound a task's working memory. A longer text is a slice by itself."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        fitting = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        end = min(max(fitting, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def split_words(texts: pa.Array, translation: bytes) -> Words:
    """The words of each text under one of the translations above. A null text has none."""
    raw = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    spaced = pa.array(
        [text.translate(translation).strip() or None for text in raw], pa.string()
    )
    lists = pc.ascii_split_whitespace(spaced)
    words = lists.flatten().dictionary_encode()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return Words(
        words.dictionary, words.indices.to_numpy(), lengths_to_offsets(lengths)
    )


def encode_by_word(
    texts: pa.Array,
    word_starts: Callable[[np.ndarray], np.ndarray],
    encode_words: Callable[[pa.Array], pa.ListArray],
) -> pa.ListArray:
    """The token ids of each text, from those of its distinct words. A null text has none.

    ``word_starts`` maps UTF-8 bytes to positions that no token can straddle.
    """
    texts = texts.fill_null("").cast(pa.large_binary())
    data = b"".join(texts.to_pylist())
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[word_starts(np.frombuffer(data, np.uint8))] = is_cut[text_offsets] = True
    cuts = np.flatnonzero(is_cut).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)
    )
    words = words.dictionary_encode()
    ids = encode_words(words.dictionary).take(words.indices)
    return pa.ListArray.from_arrays(
        ids.offsets.take(np.searchsorted(cuts, text_offsets)), ids.values
    )


def with_word_cache(
    encode_words: Callable[[pa.Array], pa.ListArray],
) -> Callable[[pa.Array], pa.ListArray]:
    """``encode_words`` with a bounded memory of the first words that it meets, which include the common ones."""
    known, known_ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))

    def encode(words: pa.Array) -> pa.ListArray:
        nonlocal known, known_ids
        place = pc.index_in(words, known).fill_null(-1).to_numpy()
        new = words.filter(place < 0)
        ids = pa.concat_arrays([known_ids, encode_words(new)])
        found = ids.take(
            np.where(place < 0, len(known) + np.cumsum(place < 0) - 1, place)
        )
        if known.nbytes + ids.nbytes < MAX_CACHE_BYTES:
            known, known_ids = pa.concat_arrays([known, new]), ids
        return found

    return encode

"""The ids that a ``tokenizers`` file gives to texts, computed inside tasks."""

import json
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from shelfcast.llm.words import encode_by_word

# How byte-level tokenizers split a text before they merge its bytes.
BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Words are cut before a space that follows a visible character, so no word contains this.
WORD_SEPARATOR = "~ "
# Merging by rank takes quadratic time in a word's length, so longer words go to ``tokenizers`` itself.
LONG_WORD_BYTES = 500


class TextEncoder:
    """Gives the ids of ``tokenizers`` without special tokens added, whatever the kind of tokenizer.

    A plain byte-level BPE is several times faster: each distinct word of a batch is encoded once, by
    ``tiktoken`` with the same vocabulary. That is done only if the two provably merge alike.
    """

    def __init__(self, tokenizer_file: str):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._definition = tokenizer.to_str()
        self._ranks = _extract_merge_ranks(tokenizer)
        self._added = {
            token.content: number
            for number, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._separator = max(tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text. A null text has none."""
        if self._ranks is None:
            return self._encode_singly(texts.fill_null(""))
        return encode_by_word(texts, _find_word_starts, self._encode_words)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        special = self._added | {WORD_SEPARATOR: self._separator}
        return tiktoken.Encoding(
            "own",
            pat_str=BYTE_LEVEL_SPLIT,
            mergeable_ranks=self._ranks,
            special_tokens=special,
        )

    def _encode_singly(self, texts: pa.Array) -> pa.ListArray:
        ids = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        return pa.array([np.array(own, np.int32) for own in ids], pa.list_(pa.int32()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_long = pc.binary_length(words).to_numpy() > LONG_WORD_BYTES
        short = pa.concat_arrays([words.filter(~is_long), pa.array([""])])
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(short)], short), WORD_SEPARATOR
        )[0].as_py()
        ids = self._merger.encode_to_numpy(joined, allowed_special="all").astype(
            np.int32
        )
        ends = np.flatnonzero(ids == self._separator)
        offsets = np.append(0, ends - np.arange(len(ends))).astype(np.int32)
        encoded = [
            pa.ListArray.from_arrays(offsets, np.delete(ids, ends)),
            self._encode_singly(words.filter(is_long)),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(is_long, kind="stable"), kind="stable")
        )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Where a space or line feed follows a byte that ends no white space. No byte-level token spans that."""
    may_end_space = np.zeros(256, bool)
    may_end_space[
        [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()]
    ] = True
    breaks = np.flatnonzero((data[1:] == 0x20) | (data[1:] == 0x0A))
    return breaks[~may_end_space[data[breaks]]] + 1


def _extract_merge_ranks(tokenizer: Tokenizer) -> dict[bytes, int] | None:
    """Each token's bytes and id, if merging by lowest id gives just what the tokenizer's merges give.

    It does if the ids follow the order of the merges, and merging any token's bytes yields that token.
    """
    model = json.loads(tokenizer.to_str())["model"]
    splitter = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    if not (
        model["type"] == "BPE"
        and tokenizer.normalizer is None
        and isinstance(splitter, pre_tokenizers.ByteLevel)
        and (splitter.use_regex, splitter.add_prefix_space) == (True, False)
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            t.lstrip or t.rstrip or t.single_word or t.content.split() != [t.content]
            for t in added
        )
    ):
        return None

    # Printable bytes stand for themselves in the vocabulary, and the others for U+0100 and on.
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    hidden = [byte for byte in range(256) if chr(byte) not in alphabet]
    vocabulary = model["vocab"]
    merged = ["".join(pair) for pair in model["merges"]]
    is_alike = (
        vocabulary.keys() >= set(alphabet)
        and (np.diff([vocabulary[token] for token in merged]) > 0).all()
        and all(len(tokenizer.model.tokenize(token)) == 1 for token in merged)
    )
    to_bytes = dict(enumerate(hidden, 0x100))
    return (
        {
            t.translate(to_bytes).encode("latin-1"): vocabulary[t]
            for t in alphabet + merged
        }
        if is_alike
        else None
    )

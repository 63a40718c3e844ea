"""Text encoding and decoding with a SentencePiece model.

Each task pre-tokenizes its texts into words with boundary markers, segments the distinct words with
shared-prefix Viterbi, and reassembles the token ids in text order. There is no shuffle, so a frequent
word costs one lookup per batch. Decoding is a table lookup using built-in Spark functions.
"""

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfcast.llm.viterbi import PrefixViterbi
from shelfcast.llm.words import (
    TOKENISED_BYTES,
    encode_by_word,
    with_word_cache,
    iter_text_slices,
)

WORD_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. The ``sentencepiece`` package is used only to load pieces and normalise text."""

    serialized: bytes

    @classmethod
    def load(cls, model_file: str) -> "PieceModel":
        return cls(Path(model_file).read_bytes())

    def encode(self, text: Column) -> Column:
        """Encode the full text to the same token ids as SentencePiece. Null or empty text gives an empty array."""

        @F.arrow_udf("array<int>")
        def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _Codec(self.serialized)
            encode_words = with_word_cache(codec.encode_words)
            for texts in batches:
                for row_slice in iter_text_slices(texts, TOKENISED_BYTES):
                    yield encode_by_word(
                        codec.mark_words(texts[row_slice]),
                        codec.word_starts,
                        encode_words,
                    )

        return encode_udf(text.cast("string"))

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text. A null or empty array decodes to an empty string.

        Control ids are skipped, null or out-of-vocabulary ids become ``UNKNOWN_TEXT``, and invalid UTF-8 becomes
        the replacement character. As in SentencePiece, a literal word boundary marker (U+2581) decodes to a space.
        """
        codec = _Codec(self.serialized)
        # Concatenate pieces as hex, since one byte of a multi-byte character is not a valid UTF-8 string.
        lookup_table = F.split(
            F.lit(",".join(surface.hex() for surface in codec.surfaces)), ","
        )
        pieces = F.transform(ids, lambda token_id: F.get(lookup_table, token_id))
        text = F.make_valid_utf8(
            F.unhex(F.array_join(pieces, "", UNKNOWN_TEXT.encode().hex())).cast(
                "string"
            )
        )
        return F.coalesce(
            F.regexp_replace(text, "^ ", "") if codec.opens_with_mark else text,
            F.lit(""),
        )


class _Codec:
    """Encoding and decoding lookup tables for a model, built once per task."""

    def __init__(self, serialized: bytes):
        self._model = model = SentencePieceProcessor(model_proto=serialized)
        self._ids, self._byte_ids, surfaces = {}, {}, []
        for token_id in range(model.get_piece_size()):
            piece = model.id_to_piece(token_id)
            if model.is_byte(token_id):
                surfaces.append(bytes([int(piece[1:-1], 16)]))
                self._byte_ids[surfaces[-1][0]] = token_id
            elif model.is_unknown(token_id):
                surfaces.append(UNKNOWN_TEXT.encode())
            elif model.is_control(token_id) or model.is_unused(token_id):
                surfaces.append(b"")
            else:
                surfaces.append(piece.replace(WORD_MARK, " ").encode())
                self._ids[piece] = token_id
        if any(WORD_MARK in piece.lstrip(WORD_MARK) for piece in self._ids):
            raise ValueError("the model has pieces that span words")
        self.surfaces = surfaces
        self.opens_with_mark = model.normalize("a").startswith(WORD_MARK)

        # BPE models store merge ranks as integer scores, while unigram models store log probabilities.
        scores = {
            piece: model.get_score(token_id) for piece, token_id in self._ids.items()
        }
        self._viterbi = PrefixViterbi(
            scores, merges=all(score.is_integer() for score in scores.values())
        )

    def mark_words(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._model.normalize(text) if text else "" for text in texts.to_pylist()]
        )

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return byte offsets that start a run of word markers or that no piece can span, such as at punctuation."""
        first, second, third = WORD_MARK.encode()
        marker_offsets = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        boundaries = np.flatnonzero(self._never_joined[data[:-1], data[1:]]) + 1
        return np.concatenate(
            [marker_offsets[np.diff(marker_offsets, prepend=-4) > 3], boundaries]
        )

    @cached_property
    def _never_joined(self) -> np.ndarray:
        """Mask of adjacent byte pairs that no piece spans and that are therefore safe to split.

        Without byte fallback no pair is safe, since any pair could be part of a single unknown token.
        """
        can_split = np.full((256, 256), bool(self._byte_ids))
        can_split[:, 0x80:0xC0] = False
        for pair in {pair for piece in self._ids for pair in pairwise(piece.encode())}:
            can_split[pair] = False
        return can_split

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        sort_order = pc.sort_indices(words).to_numpy()
        ids, offsets = array("i"), array("i", [0])
        for pieces in self._viterbi.segment(
            words.take(sort_order).to_numpy(zero_copy_only=False)
        ):
            piece_ids = list(map(self._ids.get, pieces))
            ids.fromlist(self._with_unknown(pieces) if None in piece_ids else piece_ids)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids)).take(
            np.argsort(sort_order)
        )

    def _with_unknown(self, pieces: list[str]) -> list[int]:
        """Map pieces to ids. Unknown characters use byte fallback if available, otherwise one unknown id per run."""
        ids = []
        for piece in pieces:
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in piece.encode()]
            elif ids[-1:] != [self._model.unk_id()]:
                ids.append(self._model.unk_id())
        return ids

"""Batch Viterbi segmentation that shares the forward pass across common word prefixes."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import pairwise

UNKNOWN_PENALTY = 10.0
MAX_CACHE_SIZE = 1_000_000


class _LazyTable(dict):
    """A dict that computes and caches each value on first lookup."""

    __slots__ = ("_compute",)

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key: str):
        value = self[key] = self._compute(key)
        return value


class PrefixViterbi:
    """Segments words using a SentencePiece vocabulary. Each unknown character becomes its own piece.

    Iterating over sorted words is a depth-first traversal of their trie, so a stack holds the forward
    states from the root to the current node, and each node is scored once.

    In a unigram model, a path's score is the sum of its piece scores. In a BPE model (``merges=True``),
    the scores rank the merges instead, and a piece may follow another only if applying BPE to their
    concatenation yields the same two pieces. This leaves exactly one valid path, which matches the BPE
    segmentation of the whole word (Berglund and van der Merwe, 2023).
    """

    def __init__(self, scores: Mapping[str, float], merges: bool):
        self._scores, self._merges = scores, merges
        self._beginnings = {
            piece[:end] for piece in scores for end in range(1, len(piece) + 1)
        }
        self._unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.nodes_scored = 0
        self._forget()

    def segment(self, sorted_words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the best segmentation of each word, breaking ties by the longer final piece."""
        if self._n_remembered > MAX_CACHE_SIZE:
            self._forget()
        forward_states = [(0.0, "", self._contexts[""][1])]
        prev_word = ""
        has_unique_path = self._merges
        for word in sorted_words:
            common_prefix_len = 0
            for current_char, prev_char in zip(word, prev_word):
                if current_char != prev_char:
                    break
                common_prefix_len += 1
            del forward_states[common_prefix_len + 1 :]
            transitions = forward_states[-1][2]
            for char in word[common_prefix_len:]:
                suffix_pieces, transitions = transitions[char]
                best_score, best_piece = -math.inf, char
                for piece, transition_scores in suffix_pieces:
                    score, prev_piece, _ = forward_states[-len(piece)]
                    score += transition_scores[prev_piece]
                    if score > best_score:
                        best_score, best_piece = score, piece
                        if has_unique_path:
                            break
                forward_states.append((best_score, best_piece, transitions))
            self.nodes_scored += len(word) - common_prefix_len

            pieces, end, prev_word = [], len(word), word
            while end:
                pieces.append(piece := forward_states[end][1])
                end -= len(piece)
            pieces.reverse()
            yield pieces

    def _forget(self) -> None:
        self._contexts, self._n_remembered = _LazyTable(self._context), 0
        self._scores_after = _LazyTable(
            lambda piece: _LazyTable(partial(self._score_after, piece))
        )

    def _context(self, text: str) -> tuple[list[tuple[str, _LazyTable]], _LazyTable]:
        """Return the pieces that are suffixes of ``text``, and the transitions to the next contexts.

        ``text`` is the longest suffix of the input so far that is also a prefix of some piece.
        """
        suffix_pieces = [
            text[start:]
            for start in range(len(text))
            if text[start:] in self._scores or start == len(text) - 1
        ]
        return [
            (piece, self._scores_after[piece]) for piece in suffix_pieces
        ], _LazyTable(partial(self._extended, text))

    def _extended(self, text: str, char: str) -> tuple:
        text, self._n_remembered = text + char, self._n_remembered + 1
        while len(text) > 1 and text not in self._beginnings:
            text = text[1:]
        return self._contexts[text]

    def _score_after(self, piece: str, prev_piece: str) -> float:
        self._n_remembered += 1
        if self._merges and self._merged(prev_piece + piece) != (
            [prev_piece, piece] if prev_piece else [piece]
        ):
            return -math.inf
        return self._scores.get(piece, self._unknown_score)

    def _merged(self, text: str) -> list[str]:
        symbols = list(text)
        while len(symbols) > 1:
            pair_scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(pair_scores)) == -math.inf:
                break
            index = pair_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols

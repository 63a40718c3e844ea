"""Document-level features that separate prose from low-quality text in any space-delimited language."""

import math
import unicodedata
from collections import Counter
from collections.abc import Iterable
from operator import eq

import numpy as np

CHARACTER_CLASSES = (
    "lower_case",
    "upper_case",
    "digit",
    "space",
    "stop",
    "comma",
    "symbol",
)
FEATURES = (
    *(f"{name}_share" for name in CHARACTER_CLASSES),
    "log_words",
    "mean_word_length",
    "log_longest_word",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "log_words_per_line",
    "repeated_line_share",
    "repeated_line_char_share",
    "finished_line_share",
)

# Common sentence-ending and mid-sentence punctuation. All other punctuation is classified as a symbol.
STOPS, COMMAS = ".。।", ",;:，、"
LINE_ENDINGS = tuple(STOPS + '!?"”')


class TextFeatureExtractor:
    """Extracts text features. Create one per task, since the character class lookup table is costly to build."""

    def __init__(self):
        self._classes = np.full(0x110000, CHARACTER_CLASSES.index("symbol"), np.uint8)
        self._classes[:0x10000] = [
            CHARACTER_CLASSES.index(_classify_character(chr(code)))
            for code in range(0x10000)
        ]

    def measure(self, texts: Iterable[str | None]) -> np.ndarray:
        """Return one row of ``FEATURES`` per text. All features are 0 for a null or blank text."""
        return np.array([self._measure(text or "") for text in texts], float).reshape(
            -1, len(FEATURES)
        )

    def _measure(self, text: str) -> tuple[float, ...]:
        words = text.split()
        if not words:
            return (0.0,) * len(FEATURES)
        char_classes = self._classes.take(
            np.frombuffer(text.encode("utf-32-le"), "<u4")
        )
        word_lengths = np.fromiter(map(len, words), int, len(words))
        word_counts = Counter(words)
        lines = [line for line in map(str.strip, text.split("\n")) if line]
        distinct_lines = set(lines)
        return (
            *np.bincount(char_classes, minlength=len(CHARACTER_CLASSES)) / len(text),
            math.log(len(words)),
            word_lengths.sum() / len(words),
            math.log(word_lengths.max()),
            np.count_nonzero(word_lengths <= 3) / len(words),
            len(word_counts) / len(words),
            max(word_counts.values()) / len(words),
            sum(map(eq, words, words[1:])) / len(words),
            math.log(len(words) / len(lines)),
            1 - len(distinct_lines) / len(lines),
            1 - sum(map(len, distinct_lines)) / sum(map(len, lines)),
            sum(line.endswith(LINE_ENDINGS) for line in lines) / len(lines),
        )


def _classify_character(character: str) -> str:
    if character.isupper():
        return "upper_case"
    if unicodedata.category(character)[0] in "LM":
        return "lower_case"
    if character.isdigit():
        return "digit"
    if character.isspace():
        return "space"
    return (
        "stop" if character in STOPS else "comma" if character in COMMAS else "symbol"
    )

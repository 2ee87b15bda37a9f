"""Document-level statistics that separate prose from low-quality text in any whitespace-delimited language."""

import unicodedata
import zlib
from collections import Counter
from operator import eq

import numpy as np

STATISTICS = (
    "words",
    "word_length",
    "word_length_spread",
    "upper_case",
    "digits",
    "sentence_marks",
    "other_marks",
    "short_words",
    "repeated_words",
    "top_word",
    "stutters",
    "repeated_triples",
    "repeated_lines",
    "compressed",
)

_LETTER, _UPPER, _DIGIT, _SPACE, _SENTENCE_MARK, _OTHER_MARK = range(6)
# Smoothing terms added to ratio denominators, so a single occurrence does not skew a short text.
_PLAIN_WORDS, _PLAIN_CHARS = 30, 100


def build_char_class_table() -> np.ndarray:
    """Return the class of each Basic Multilingual Plane character. Higher code points use the last entry."""
    return np.array(
        [_classify_char(chr(code_point)) for code_point in range(0x10000)], np.uint8
    )


def text_statistics(raw: bytes, char_classes: np.ndarray) -> np.ndarray:
    """Return the `STATISTICS` of UTF-8 text, transformed to be closer to normally distributed.

    Counts and lengths are log-transformed, and ratios use the arcsine square root transform. A text
    without words returns all zeros.
    """
    text = raw.decode(errors="replace")
    words = text.lower().split()
    if not words:
        return np.zeros(len(STATISTICS))
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    char_counts = np.bincount(
        char_classes.take(code_points, mode="clip"), minlength=_OTHER_MARK + 1
    )
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_counts = Counter(words)
    num_trigrams = max(len(words) - 2, 0)
    lines = [line for line in text.splitlines() if line]
    repetition_counts = [
        len(words) - len(word_counts),
        max(word_counts.values()) - 1,
        sum(map(eq, words, words[1:])),
        num_trigrams - len(set(zip(words, words[1:], words[2:]))),
    ]
    ratios = [
        *char_counts[[_UPPER, _DIGIT, _SENTENCE_MARK, _OTHER_MARK]]
        / (len(text) + _PLAIN_CHARS),
        np.count_nonzero(word_lengths <= 3) / len(words),
        *np.array(repetition_counts) / (len(words) + _PLAIN_WORDS),
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / (len(text) + _PLAIN_CHARS),
        min(len(zlib.compress(raw, 1)) / (len(raw) + _PLAIN_CHARS), 1),
    ]
    return np.concatenate(
        [
            np.log1p([len(words), word_lengths.mean(), word_lengths.std()]),
            np.arcsin(np.sqrt(ratios)),
        ]
    )


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return _SPACE
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LETTER
    if category[0] == "N":
        return _DIGIT
    return _SENTENCE_MARK if character in ".,;:?'\"-()" else _OTHER_MARK

"""Words and word shingles of a text, as hashes.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

# The same rule as a Java and Python pattern.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None) -> list[bytes]:
    """UTF-8 words of ``text``; ``bytes.split`` breaks at exactly the six
    white-space characters of the rule."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A well-mixed hash of every window of ``width`` consecutive words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, width):
        out ^= out >> np.uint64(29)
        out *= _FACTOR
        out += hashes[k : k + n]
    return mix(out)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that their order is random."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct ``width``-word shingles of ``text``, with
    A-Z lower-cased. A text with fewer words is one shingle; a text without
    words has none."""
    words = split_words(text)
    if not words:
        return np.empty(0, np.uint64)
    hashes = hash_words([w.lower() for w in words])
    return np.unique(window_hashes(hashes, min(width, len(words))))

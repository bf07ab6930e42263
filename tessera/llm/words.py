"""Words of texts as arrays of 64-bit hashes, and hashes of word shingles."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_MULTIPLIER = 0x9E3779B97F4A7C15


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each run of bytes without blank, tab, line feed, vertical tab, form feed or carriage return."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, in order; fewer words form one run, no words none."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = runs * np.uint64(_MULTIPLIER) + words[i : len(words) - size + 1 + i]
    return mix(runs)

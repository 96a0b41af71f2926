"""Words and word windows of UTF-8 text, for use inside Python tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return, which is what `bytes.split` without an argument separates at.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each window of `size` consecutive words; a shorter text is one window.

    No words give no windows.
    """
    size = min(size, len(hashes))
    if not size:
        return hashes
    out = np.full(len(hashes) - size + 1, size, np.uint64)
    for start in range(size):
        out = out * MULTIPLIER + hashes[start : start + len(out)]
        out ^= out >> np.uint64(29)
    return out


def text_bytes(column) -> list[bytes]:
    """The values of an Arrow binary column, with NULL as empty text."""
    return [value or b"" for value in column.to_pylist()]

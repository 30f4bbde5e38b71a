"""Hashes of many substrings at once, over the bytes of an Arrow column of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps)
    return _POWERS[0], _POWERS[1]


def slices(texts: pa.Array, size: int = 2_000_000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts in parts of about `size` bytes: first row, bytes, and each text's offsets in them.

    A text is never divided; null is empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
        yield at, data[ends[at]:ends[to]], ends[at:to + 1] - ends[at]
        at = to


class Substrings:
    """Hashes any spans of one byte string in constant time each."""

    def __init__(self, data: np.ndarray):
        up, self.down = _powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * up[:len(data)], out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])


def words(data: np.ndarray, ends: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word; `in_word` tells which of the 256 bytes words hold."""
    inside = in_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[ends] = True
    start = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
    end = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    return Substrings(data).hashes(start, end), np.searchsorted(ends, start, "right") - 1


def shingles(word: np.ndarray, text: np.ndarray, size: int, texts: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of `size` words in a row.

    A text with fewer words has one: its whole sequence.
    """
    count = np.bincount(text, minlength=texts)
    first = np.cumsum(count) - count
    left = (first + count)[text] - np.arange(len(word))  # words from here to the text's end
    total = np.zeros(len(word), np.uint64)
    for i in range(size):
        total[:len(word) - i] += np.where(left[:len(word) - i] > i, mixed(word[i:] + np.uint64(i)), np.uint64(0))
    keep = (left >= size) | ((np.arange(len(word)) == first[text]) & (count[text] < size))
    found = mixed(total[keep]).view(np.int64)
    return [np.unique(x) for x in np.split(found, np.cumsum(np.bincount(text[keep], minlength=texts))[:-1])]

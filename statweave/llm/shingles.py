"""Hashes of words and word shingles, computed for a whole Arrow batch of texts at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. A text's shingles are its distinct
sequences of ``width`` words; a shorter text has one shingle, its whole
sequence of words, and a text without words (or null) has none. Shingles are
compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

WIDTH = 5
#: Texts are hashed in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 2_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_RANDOM = np.random.default_rng(20240501)
_BYTE_CODE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@cache
def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, dtype=np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


def _power_table(base: int, n: int) -> np.ndarray:
    return _powers(base, 1 << max(n, 2).bit_length())


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts ``data[offsets[i]:offsets[i + 1]]``, and where each text's words begin."""
    inside = ~_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[heads] = inside[heads]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[heads[1:] - 1] = inside[heads[1:] - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODE[_LOWER[data]] * _power_table(_BASE, len(data))[: len(data)], out=sums[1:])
    hashes = mix((sums[last] - sums[first]) * _power_table(_INVERSE, len(data))[first])
    return hashes, np.searchsorted(first, offsets)


def text_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of consecutive texts, about ``size`` at a time, and the offsets at which texts begin and end.

    A null text counts as empty; a longer text than that is a slice of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1)
        yield data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the hashes of its words in order."""
    for data, offsets in text_bytes(texts):
        if len(data):
            hashes, bounds = hash_words(data, offsets)
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                yield hashes[a:b]
        else:
            yield from (np.zeros(0, dtype=np.uint64) for _ in offsets[1:])


def shingle_sequence(words: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """Hashes of a text's shingles in order of appearance, repeats included."""
    n = min(width, len(words))
    if n == 0:
        return words
    total = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for k in range(n):
        total += words[k : len(words) - n + 1 + k] * _PLACE[k]
    return mix(total)


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> Iterator[np.ndarray]:
    """For each text, its distinct shingles as a sorted array of hashes."""
    for words in word_hashes(texts):
        yield np.unique(shingle_sequence(words, width))

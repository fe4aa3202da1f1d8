"""Vectorised hashing of the words of Arrow text columns.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Words are hashed to 64 bits from prefix
sums of a polynomial over their bytes, so that a whole batch needs a few NumPy
passes. Equal words have equal hashes in every process.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time, and the length from which a word is hashed on its own.
SLICE, LONG = 1 << 16, 1 << 12
BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _bytes(fold: bool) -> np.ndarray:
    b = np.arange(256, dtype=np.uint64)
    if fold:
        b[65:91] += np.uint64(32)
    return mix(b + np.uint64(BASE))


#: A 64-bit value for each byte, as it is and with A-Z lower-cased.
EXACT, FOLDED = _bytes(False), _bytes(True)
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    n = SLICE + LONG + 1
    grow = lambda b: np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, b, np.uint64)]))
    return grow(BASE), grow(pow(BASE, -1, 1 << 64))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text begins; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, ends, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def texts(column: pa.Array, most: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``most`` bytes each, at least one row."""
    _, ends = utf8(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + most)) - 1)
        yield at, min(to, len(column))
        at = to


def word_hashes(data: np.ndarray, ends: np.ndarray, fold: bool = True, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and the number of words before each text (and in all).

    ``between`` marks the bytes that part words; white space unless others are given.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    inside = ~between[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    cuts = ends[(ends > 0) & (ends < len(data))]
    begins[cuts] = inside[cuts]
    stops[cuts - 1] = inside[cuts - 1]
    begins, stops = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    size = stops - begins
    hashes = np.empty(len(begins), np.uint64)
    table, (up, down) = FOLDED if fold else EXACT, _powers()
    long = [*np.flatnonzero(size >= LONG), len(begins)]
    at = 0
    for stop in long:
        while at < stop:
            to = min(stop, max(at + 1, int(np.searchsorted(begins, begins[at] + SLICE))))
            first = begins[at]
            part = table[data[first : stops[to - 1]]]
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part * up[: len(part)], out=total[1:])
            a, b = begins[at:to] - first, stops[at:to] - first
            hashes[at:to] = mix((total[b] - total[a]) * down[a] + size[at:to].astype(np.uint64))
            at = to
        if at < len(begins):
            word = data[begins[at] : stops[at]].tobytes()
            hashes[at] = int.from_bytes(hashlib.blake2b(word.lower() if fold else word, digest_size=8).digest(), "little")
            at += 1
    return hashes, np.searchsorted(begins, ends)

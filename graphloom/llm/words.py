"""Words of whole texts as 64-bit hashes, worked out for many texts at once.

A word is a run of bytes other than ASCII white space, so words of UTF-8 texts
can be found without decoding them.  Texts arrive as Arrow columns and are
taken in chunks of about a megabyte (a longer text is one chunk), which bounds
the memory of a task whatever the batch holds.  A NULL text has no words.

The hash of bytes ``b[s:e]`` is the sum of ``T[b[i]] * M**(i - s)`` modulo 2**64,
mixed at the end.  Prefix sums give it for every word or line at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_U64 = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (the splitmix64 finaliser)."""
    x = x ^ (x >> _U64(30))
    x = x * _U64(0xBF58476D1CE4E5B9)
    x ^= x >> _U64(27)
    x *= _U64(0x94D049BB133111EB)
    x ^= x >> _U64(31)
    return x


_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n - 1)`` modulo 2**64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, CHUNK_BYTES + 2), base, _U64)
        have[0] = 1
        np.cumprod(have, out=have)
        _powers[base] = have
    return have[:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair; equal ranges have equal hashes."""
    n = len(values)
    sums = np.zeros(n + 1, _U64)
    np.cumsum(values * _powers_of(_BASE, n), out=sums[1:])
    inverse = _powers_of(pow(_BASE, -1, 1 << 64), n + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts])


@cache
def byte_values(fold_case: bool = False) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=_U64))
    if fold_case:
        values[65:91] = values[97:123]
    return values


@cache
def _is_space() -> np.ndarray:
    table = np.zeros(256, bool)
    table[[0x20, *range(0x09, 0x0E)]] = True
    return table


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first, last, bytes, offsets)`` for runs of whole texts of about ``limit`` bytes."""
    if len(texts) == 0:
        return
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + limit, "right")) - 1)
        yield i, j, data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i]
        i = j


@dataclass
class Words:
    """The words of some texts: text ``t`` has words ``offsets[t]`` to ``offsets[t + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray  # byte positions
    ends: np.ndarray

    def texts(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words inside one text, and the word each starts at."""
        first = np.arange(max(0, len(self.hashes) - size + 1))
        last = np.repeat(self.offsets[1:], np.diff(self.offsets))[: len(first)]
        first = first[first + size <= last]
        return range_hashes(self.hashes, first, first + size), first


def split_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """Find and hash all words; ``fold_case`` reads A-Z as a-z."""
    starts, ends = runs(~_is_space()[data], offsets)
    hashes = range_hashes(byte_values(fold_case)[data], starts, ends)
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends)


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of True that don't cross the texts' bounds."""
    if len(inside) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    full = np.flatnonzero(np.diff(offsets))
    heads, tails = offsets[full], offsets[full + 1] - 1
    start[heads] = inside[heads]
    end[tails] = inside[tails]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def repeats(hashes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items have an equal one in the same text, and all but one item of each set of equals."""
    keys = mix(hashes + texts.astype(_U64) * _U64(_BASE))
    order = np.argsort(keys)
    same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    extra = np.zeros(len(keys), bool)
    extra[order[same + 1]] = True
    shared = extra.copy()
    shared[order[same]] = True
    return shared, extra

"""Hashed features of whole texts, computed for a column at a time with NumPy.

Texts are taken as UTF-8 bytes straight from Arrow.  Work arrays cover a bounded stretch of bytes, so a very
long text costs time, not memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes whose temporary arrays exist at once.
BLOCK_BYTES = 1 << 20
BLANKS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: ASCII characters other than letters and digits.
MARKS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_CODES = np.random.default_rng(17).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_GRAM_CODES = (_CODES >> np.uint64(20)).astype(np.uint32)
_GRAM_FACTORS = np.random.default_rng(19).integers(1, 1 << 31, 8, np.uint32) * np.uint32(2) + np.uint32(1)


@dataclass(frozen=True)
class Texts:
    """The bytes of a column of texts and where each text starts and ends."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Nulls count as empty texts."""
        column = pc.fill_null(column.cast(pa.large_string()), "")
        bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        if not len(column) or column.buffers()[2] is None:
            return cls(np.empty(0, np.uint8), np.zeros(len(column), np.int64), np.zeros(len(column), np.int64))
        data = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
        return cls(data, bounds[:-1] - bounds[0], bounds[1:] - bounds[0])

    def __len__(self) -> int:
        return len(self.starts)


def word_hashes(texts: Texts, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word, and for each text the position of its first word (one more at the end).

    ``between`` marks the bytes that separate words."""
    data = texts.data
    begins = np.zeros(len(data) + 1, bool)
    begins[texts.starts] = begins[texts.ends] = True
    hashes, places = [], []
    start = 0
    while start < len(data):
        end = min(start + BLOCK_BYTES, len(data))
        while end < len(data) and not (begins[end] or between[data[end]]):  # a word is never cut
            step = data[end : end + BLOCK_BYTES]
            stop = np.flatnonzero(between[step] | begins[end : end + len(step)])
            end += int(stop[0]) if len(stop) else len(step)
        part = data[start:end]
        inside = ~between[part]
        new = begins[start : end + 1]
        first = inside.copy()
        first[1:] &= ~inside[:-1] | new[1:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | new[1:-1]
        first, last = np.flatnonzero(first), np.flatnonzero(last) + 1
        powers = np.full(len(part), _BASE)
        powers = np.multiply.accumulate(powers)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_CODES[part] * powers, dtype=np.uint64)))
        inverse = np.multiply.accumulate(np.full(len(part), _INVERSE))
        found = (sums[last] - sums[first]) * inverse[first]
        hashes.append(found ^ (found >> np.uint64(29)))
        places.append(first + start)
        start = end
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), np.append(texts.starts, len(data)))


def buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The bucket of each 64-bit hash, out of ``2 ** bits``."""
    return (hashes * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - bits)).astype(np.int64)


def character_grams(texts: Texts, n: int, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of all runs of ``n`` bytes, block by block: ``buckets, texts, starts``.

    ``texts`` are the numbers of the texts in the block and ``starts`` where their buckets begin.  A run that
    would leave its text has the bucket ``2 ** bits``."""
    filled = np.flatnonzero(texts.ends > texts.starts)
    starts, ends = texts.starts[filled], texts.ends[filled]
    total = len(texts.data)
    for begin in range(0, total, BLOCK_BYTES):
        size = min(BLOCK_BYTES, total - begin)
        codes = _GRAM_CODES[texts.data[begin : begin + size + n - 1]]
        mixed = np.zeros(size, np.uint32)
        for i in range(n):
            part = codes[i : i + size]
            mixed[: len(part)] += part * _GRAM_FACTORS[i]
        mixed ^= mixed >> np.uint32(15)
        found = (mixed * np.uint32(0x2C1B3C6D) >> np.uint32(32 - bits)).astype(np.int64)
        low, high = np.searchsorted(ends, begin, "right"), np.searchsorted(starts, begin + size)
        near = ends[low : np.searchsorted(ends, begin + size + n - 1, "right")]
        for i in range(1, n):
            cut = near - i - begin
            found[cut[(cut >= 0) & (cut < size)]] = 1 << bits
        yield found, filled[low:high], np.maximum(starts[low:high] - begin, 0)


def gram_sums(texts: Texts, n: int, bits: int, table: np.ndarray) -> np.ndarray:
    """For each text the sum of the ``table`` rows of its character runs (the last row must be zero)."""
    sums = np.zeros((len(texts), table.shape[1]))
    for found, owners, starts in character_grams(texts, n, bits):
        sums[owners] += np.add.reduceat(table.take(found, axis=0), starts, axis=0, dtype=np.float64)
    return sums


def word_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text the sum of its words' ``values``."""
    sums = np.zeros(len(first) - 1)
    filled = np.flatnonzero(first[1:] > first[:-1])
    if len(filled):
        sums[filled] = np.add.reduceat(values, first[filled], dtype=np.float64)
    return sums


def counted(found: list[np.ndarray], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets below ``2 ** bits`` and how often each occurs."""
    number, count = np.unique(np.concatenate(found) if found else np.empty(0, np.int64), return_counts=True)
    real = number < 1 << bits
    return number[real], count[real]

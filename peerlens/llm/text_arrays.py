"""Words and word shingles of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a maximal run of bytes other than space and the control characters
0x09-0x0D. Hashes are 64-bit: a polynomial over a word's bytes, read off prefix
sums, then mixed. Nothing here loops over words in Python, and every array is
built for a slice of about a megabyte of text (or one longer text), so memory
does not follow the size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SHINGLE_SALTS = np.random.default_rng(11).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_BYTE = np.arange(256)
_IS_SPACE = (_BYTE == 0x20) | ((_BYTE >= 0x09) & (_BYTE <= 0x0D))
_VALUE = (_BYTE + 1).astype(np.uint64)
_LOWER_VALUE = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 33, _BYTE + 1).astype(np.uint64)

_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, at least ``n`` of each."""
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = 1 << max(20, (n - 1).bit_length())
        factors = np.full(size, _BASE, np.uint64)
        factors[0] = 1
        _powers = np.multiply.accumulate(factors)
        factors[1:] = _INVERSE
        _inverse_powers = np.multiply.accumulate(factors)
    return _powers, _inverse_powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass(frozen=True)
class Texts:
    """A run of consecutive texts: rows ``first`` up to ``end`` of the column they come from."""

    first: int
    end: int
    data: np.ndarray  # their bytes, one text after the other
    offsets: np.ndarray  # where each text begins in data, and the end of the last


@dataclass(frozen=True)
class Words:
    """The words of a run of texts, in order."""

    starts: np.ndarray  # byte positions in Texts.data
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray  # index of each text's first word, and the number of words


def slices(column: pa.Array, slice_bytes: int = 1 << 20) -> Iterator[Texts]:
    """Cut a column of strings into runs of about ``slice_bytes`` bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer and data_buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1
        end = min(max(end, first + 1), len(column))
        yield Texts(first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first])
        first = end


def words(texts: Texts, lower: bool = False) -> Words:
    """The words of the texts and their hashes; ``lower`` folds A-Z first."""
    data, offsets = texts.data, texts.offsets
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64))
    space = _IS_SPACE[data]
    after_space = np.empty(n, bool)
    after_space[1:] = space[:-1]
    after_space[offsets[:-1][offsets[:-1] < n]] = True
    before_space = np.empty(n, bool)
    before_space[:-1] = space[1:]
    before_space[offsets[1:][offsets[1:] > 0] - 1] = True
    starts = np.flatnonzero(~space & after_space)
    ends = np.flatnonzero(~space & before_space) + 1
    return Words(starts, ends, run_hashes(data, starts, ends, lower), np.searchsorted(starts, offsets))


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hashes of the byte runs from ``starts`` to ``ends``; equal runs have equal hashes."""
    n = len(data)
    powers, inverse_powers = _power_tables(n + 1)
    sums = np.empty(n + 1, np.uint64)
    sums[0] = 0
    np.cumsum((_LOWER_VALUE if lower else _VALUE)[data] * powers[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse_powers[starts])


def combine(parts: list[np.ndarray]) -> np.ndarray:
    """One hash of several aligned hash arrays, order respected."""
    total = parts[0] * _SHINGLE_SALTS[0]
    for k, part in enumerate(parts[1:], 1):
        total += part * _SHINGLE_SALTS[k]
    return mix(total)


def shingle_sets(found: Words, size: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``size``-word shingles.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    n = len(found.hashes)
    windows = combine([found.hashes[k : n - size + 1 + k] for k in range(size)]) if n >= size else None
    sets = []
    for a, b in zip(found.offsets[:-1].tolist(), found.offsets[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(windows[a : b - size + 1]))
        elif b > a:
            sets.append(combine([found.hashes[i : i + 1] for i in range(a, b)]) ^ np.uint64(b - a))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets

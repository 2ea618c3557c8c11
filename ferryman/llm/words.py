"""Words of whole Arrow text columns as arrays, without a Python object per word.

Words are cut from the column's UTF-8 bytes and identified by 64-bit hashes, which makes
counting, comparing and looking up words a matter of sorting integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_WHITE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_LETTER = (LOWER >= 97) & (LOWER <= 122)
_MARK = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~((_BYTES >= 48) & (_BYTES <= 57)) & (_BYTES != 39)
_VALUES = np.random.default_rng(20).integers(0, 2 ** 64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64.

    Every process computes its own: code that travels to the executors takes none along.
    """

    def __init__(self):
        self.known = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def __reduce__(self):
        return _Powers, ()

    def up_to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known[0]) >= n:
            return self.known
        size = max(n, SLICE_BYTES + 1)
        made = []
        for base in (_BASE, pow(_BASE, -1, 2 ** 64)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            made.append(np.multiply.accumulate(factors))
        if n <= SLICE_BYTES + 1:
            self.known = made[0], made[1]
        return made[0], made[1]


_powers = _Powers()


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All integers of the ranges that begin at ``start``, in a row."""
    ends = np.cumsum(length)
    return np.repeat(start - (ends - length), length) + np.arange(int(ends[-1]) if len(ends) else 0)


@dataclass
class Words:
    """The words of some rows: row ``r`` has the words ``first[r]`` up to ``first[r + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def hashes(self) -> np.ndarray:
        power, inverse = _powers.up_to(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_VALUES[self.data] * power[:len(self.data)], out=sums[1:])
        return mixed((sums[self.end] - sums[self.start]) * inverse[self.start])

    def text(self, i: int) -> bytes:
        return self.data[self.start[i]:self.end[i]].tobytes()


def row_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """(begin, end) of runs of rows with at most ``limit`` bytes of text, or of one longer row."""
    offsets = _offsets(column)[1]
    begin = 0
    while begin < len(column):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + limit, "right")) - 1)
        yield begin, min(end, len(column))
        begin = end


def _offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows in them."""
    large = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    width = np.int64 if large else np.int32
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    rows = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), rows


def words_of(column: pa.Array, *, split_marks: bool = False) -> Words:
    """The words of a string column, with A-Z in lower case; null rows have none.

    With ``split_marks``, words also end between an ASCII letter and an ASCII punctuation mark
    other than the apostrophe.
    """
    data, offsets = _offsets(column)
    data = LOWER[data[offsets[0]:offsets[-1]]]
    offsets = offsets - offsets[0]
    solid = ~_WHITE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    if split_marks and len(data) > 1:
        letter, mark = _LETTER[data], _MARK[data]
        begins[1:] |= letter[1:] & mark[:-1] | mark[1:] & letter[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] = solid[edges]
    start = np.flatnonzero(begins)
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = solid
    ends[1:-1] &= ~solid[1:] | begins[1:]
    return Words(data, start, np.flatnonzero(ends), np.searchsorted(start, offsets))

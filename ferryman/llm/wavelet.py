"""Token-id files that answer queries in place: one wavelet matrix per shard.

Level by level, from the highest bit of the ids to the lowest, the matrix keeps one bit per
token and moves the tokens with a 0 before those with a 1. With the number of ones up to every
512th bit stored beside the bits, a file of ``width`` bits per token (plus a sixteenth) gives any
token, counts an id in any range and finds its occurrences without being unpacked.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER = "<8sIIQQ"  # mark, bits per id, unused, ids, documents
_MAGIC = b"WAVELET1"
_BLOCK = 512


class WaveletMatrix:
    """Ids of a run of documents, as bit planes with rank directories."""

    def __init__(self, n: int, planes: list[np.ndarray], ranks: list[np.ndarray],
                 doc_ids: np.ndarray, starts: np.ndarray):
        self.n, self.planes, self.ranks, self.doc_ids, self.starts = n, planes, ranks, doc_ids, starts
        self.zeros = [n - int(r[-1]) for r in ranks]

    @classmethod
    def build(cls, ids: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray) -> WaveletMatrix:
        """``starts`` has one more entry than ``doc_ids``: where each document's ids begin and end."""
        planes, ranks = [], []
        width = max(1, int(ids.max(initial=0)).bit_length())
        for bit in reversed(range(width)):
            ones = (ids & ids.dtype.type(1 << bit)) != 0
            packed = np.zeros(-(-len(ids) // _BLOCK) * _BLOCK // 8, np.uint8)
            bits = np.packbits(ones, bitorder="little")
            packed[:len(bits)] = bits
            plane = packed.view(np.uint64)
            counts = np.bitwise_count(plane).reshape(-1, _BLOCK // 64).sum(axis=1, dtype=np.uint64)
            planes.append(plane)
            ranks.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(counts, dtype=np.uint64)]))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(len(ids), planes, ranks, doc_ids.astype(np.int64), starts.astype(np.uint64))

    def to_bytes(self) -> bytes:
        parts = [struct.pack(_HEADER, _MAGIC, len(self.planes), 0, self.n, len(self.doc_ids)),
                 self.doc_ids.tobytes(), self.starts.tobytes()]
        for plane, ranks in zip(self.planes, self.ranks, strict=True):
            parts += [ranks.tobytes(), plane.tobytes()]
        return b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, width, _, n, n_docs = struct.unpack_from(_HEADER, data)
        if magic != _MAGIC:
            raise ValueError("not a wavelet token file")
        at = struct.calcsize(_HEADER)

        def take(kind, count):
            nonlocal at
            found = np.frombuffer(data, kind, count, at)
            at += found.nbytes
            return found

        doc_ids, starts = take(np.int64, n_docs), take(np.uint64, n_docs + 1)
        blocks = -(-n // _BLOCK)
        planes, ranks = [], []
        for _ in range(width):
            ranks.append(take(np.uint64, blocks + 1))
            planes.append(take(np.uint64, blocks * _BLOCK // 64))
        return cls(n, planes, ranks, doc_ids, starts)

    def _ones(self, level: int, i: int) -> int:
        """Ones among the first ``i`` bits of a level."""
        block, word = i // _BLOCK, i // 64
        plane = self.planes[level]
        count = int(self.ranks[level][block]) + int(np.bitwise_count(plane[block * _BLOCK // 64:word]).sum())
        return count + (int(plane[word]) & ((1 << i % 64) - 1)).bit_count() if i % 64 else count

    def _select(self, level: int, bit: int, k: int) -> int:
        """The position of the ``k``-th (from 0) ``bit`` of a level."""
        low, high = 0, self.n
        while low < high:
            middle = (low + high) // 2
            ones = self._ones(level, middle + 1)
            low, high = (low, middle) if (ones if bit else middle + 1 - ones) > k else (middle + 1, high)
        return low

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        token = 0
        for level, plane in enumerate(self.planes):
            bit, ones = int(plane[i // 64]) >> i % 64 & 1, self._ones(level, i)
            token = token << 1 | bit
            i = self.zeros[level] + ones if bit else i - ones
        return token

    def _range(self, token: int, low: int, high: int) -> tuple[int, int]:
        for level in range(len(self.planes)):
            bit = token >> (len(self.planes) - 1 - level) & 1
            a, b = self._ones(level, low), self._ones(level, high)
            low, high = (self.zeros[level] + a, self.zeros[level] + b) if bit else (low - a, high - b)
        return low, high

    def count(self, token: int, low: int = 0, high: int | None = None) -> int:
        """How often ``token`` occurs at positions ``low`` up to ``high``."""
        if token >> len(self.planes):
            return 0
        a, b = self._range(token, low, self.n if high is None else high)
        return b - a

    def find(self, token: int, k: int) -> int:
        """The position of the ``k``-th (from 0) occurrence of ``token``."""
        if not 0 <= k < self.count(token):
            raise IndexError(f"id {token} has no occurrence {k}")
        i = self._range(token, 0, self.n)[0] + k
        for level in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - level) & 1
            i = self._select(level, bit, i - self.zeros[level] if bit else i)
        return i

    def tokens(self) -> np.ndarray:
        """All ids in order, by undoing the moves from the lowest bit upwards."""
        ids = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for bit, level in enumerate(reversed(range(len(self.planes)))):
            ones = np.unpackbits(self.planes[level].view(np.uint8), count=self.n, bitorder="little").view(bool)
            moved, ids = ids, np.empty_like(ids)
            ids[~ones] = moved[:self.zeros[level]]
            ids[ones] = moved[self.zeros[level]:] | ids.dtype.type(1 << bit)
        return ids

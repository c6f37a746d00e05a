"""A wavelet matrix: a sequence of integers as bit planes with rank tables.

Each plane holds one bit of every value, from the highest down; between
planes the values are reordered, zeros first. Counting the set bits before a
place leads from one plane to the next, so single values, counts and the
places of a value can be read without unpacking the sequence.
"""

from __future__ import annotations

import struct

import numpy as np

_BLOCK = 512
_HEAD = struct.Struct("<4sIQ")
_MAGIC = b"WVM1"


class WaveletMatrix:
    """length: how many values; zeros: clear bits per plane; planes: packed
    bits, padded to whole blocks; ranks: set bits before each block."""

    def __init__(self, length: int, zeros: list[int], planes: list[np.ndarray], ranks: list[np.ndarray]) -> None:
        self.length, self.zeros, self.planes, self.ranks = length, zeros, planes, ranks

    @classmethod
    def build(cls, values: np.ndarray, levels: int) -> WaveletMatrix:
        """From unsigned values below ``2 ** levels``."""
        zeros, planes, ranks = [], [], []
        padding = -len(values) % _BLOCK
        for level in reversed(range(levels)):
            bits = (values >> level) & 1 == 1
            plane = np.packbits(np.append(bits, np.zeros(padding, bool)), bitorder="little")
            counts = np.bitwise_count(plane.view(np.uint64)).reshape(-1, _BLOCK // 64).sum(axis=1, dtype=np.uint64)
            planes.append(plane)
            ranks.append(np.concatenate([[0], np.cumsum(counts)]).astype(np.uint32))
            values = np.concatenate([values[~bits], values[bits]])
            zeros.append(len(bits) - int(bits.sum()))
        return cls(len(values), zeros, planes, ranks)

    def to_bytes(self) -> bytes:
        return b"".join([_HEAD.pack(_MAGIC, len(self.planes), self.length), np.array(self.zeros, "<u8").tobytes(),
                         *(x.tobytes() for x in self.planes), *(x.astype("<u4").tobytes() for x in self.ranks)])

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, levels, length = _HEAD.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a wavelet matrix")
        at, blocks = _HEAD.size, -(-length // _BLOCK)
        zeros = np.frombuffer(data, "<u8", levels, at).tolist()
        at += 8 * levels
        planes = np.frombuffer(data, np.uint8, levels * blocks * _BLOCK // 8, at).reshape(levels, -1)
        ranks = np.frombuffer(data, "<u4", levels * (blocks + 1), at + planes.size).reshape(levels, -1)
        return cls(length, zeros, list(planes), list(ranks))

    def _ones(self, level: int, place: int) -> int:
        """Set bits before a place of a plane."""
        block = place // _BLOCK
        rest = self.planes[level][block * _BLOCK // 8:(place + 7) // 8]
        inside = np.unpackbits(rest, bitorder="little")[:place - block * _BLOCK]
        return int(self.ranks[level][block]) + int(inside.sum())

    def __getitem__(self, place: int) -> int:
        """The value at a place."""
        value = 0
        for level in range(len(self.planes)):
            ones = self._ones(level, place)
            bit = self.planes[level][place // 8] >> (place % 8) & 1
            place = self.zeros[level] + ones if bit else place - ones
            value = value * 2 + int(bit)
        return value

    def _range(self, value: int, low: int, high: int) -> tuple[int, int]:
        for level in range(len(self.planes)):
            ones = self._ones(level, low), self._ones(level, high)
            if value >> (len(self.planes) - 1 - level) & 1:
                low, high = self.zeros[level] + ones[0], self.zeros[level] + ones[1]
            else:
                low, high = low - ones[0], high - ones[1]
        return low, high

    def count(self, value: int, low: int = 0, high: int | None = None) -> int:
        """How often a value occurs between two places."""
        start, end = self._range(value, low, self.length if high is None else high)
        return end - start

    def find(self, value: int, nth: int) -> int:
        """The place of the nth occurrence of a value, counted from 0."""
        start, end = self._range(value, 0, self.length)
        if not 0 <= nth < end - start:
            raise IndexError(f"value {value} has no occurrence {nth}")
        place = start + nth
        for level in reversed(range(len(self.planes))):
            bit = value >> (len(self.planes) - 1 - level) & 1
            place = self._select(level, bit, place - self.zeros[level] if bit else place)
        return place

    def _select(self, level: int, bit: int, nth: int) -> int:
        """The place of the nth set or clear bit of a plane."""
        ranks = self.ranks[level].astype(np.int64)
        before = ranks if bit else np.arange(len(ranks)) * _BLOCK - ranks
        block = int(np.searchsorted(before, nth, side="right")) - 1
        bits = np.unpackbits(self.planes[level][block * _BLOCK // 8:(block + 1) * _BLOCK // 8], bitorder="little")
        return block * _BLOCK + int(np.flatnonzero(bits == bit)[nth - before[block]])

    def values(self) -> np.ndarray:
        """The whole sequence."""
        out = np.zeros(self.length, dtype=np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            bits = np.unpackbits(self.planes[level], count=self.length, bitorder="little").view(bool)
            ordered = np.empty_like(out)
            ordered[~bits] = out[:self.zeros[level]]
            ordered[bits] = out[self.zeros[level]:] | out.dtype.type(1 << (len(self.planes) - 1 - level))
            out = ordered
        return out

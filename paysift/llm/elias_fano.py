"""Elias-Fano code of a non-decreasing sequence of integers.

Of each value's offset from the first, the low bits are stored as they are. The
high bits go to a bit array in unary: value i sets bit (high part + i). The
whole takes about 2 + log2(range / count) bits a value, and value i is found by
selecting the i-th set bit, for which every 512th position is kept.
"""

from __future__ import annotations

import struct

import numpy as np

EVERY = 512
_HEAD = struct.Struct("<QqBQ")


def encode(values: np.ndarray) -> bytes:
    """The code of ``values``, signed 64-bit integers in non-decreasing order."""
    n = len(values)
    if not n:
        return _HEAD.pack(0, 0, 0, 0)
    offsets = values.astype(np.int64).view(np.uint64) - np.int64(values[0]).view(np.uint64)
    low_bits = max(0, (int(offsets[-1]) // n).bit_length() - 1)
    ones = (offsets >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(ones[-1]) // 8 + 1, np.uint8)
    np.bitwise_or.at(high, ones >> 3, (1 << (ones & 7)).astype(np.uint8))
    bits = offsets[:, None] >> np.arange(low_bits, dtype=np.uint64) & np.uint64(1)
    low = np.packbits(bits.astype(np.uint8).ravel(), bitorder="little")
    return (_HEAD.pack(n, int(values[0]), low_bits, len(high)) + ones[::EVERY].astype("<u8").tobytes()
            + high.tobytes() + low.tobytes())


class EliasFano:
    """Reads a code in place; ``size`` is its length in bytes."""

    def __init__(self, data: bytes | memoryview):
        self.n, self.first, self.low_bits, n_high = _HEAD.unpack_from(data)
        marks, at = -(-self.n // EVERY), _HEAD.size
        self.marks = np.frombuffer(data, "<u8", marks, at)
        self.high = np.frombuffer(data, np.uint8, n_high, at + 8 * marks)
        at += 8 * marks + n_high
        self.low = np.frombuffer(data, np.uint8, -(-self.n * self.low_bits // 8), at)
        self.size = at + len(self.low)

    def __len__(self) -> int:
        return self.n

    def _value(self, ones: np.ndarray, start: int) -> np.ndarray:
        """Values from ``start`` on, given the positions of their set bits."""
        index = np.arange(start, start + len(ones))
        at = index[:, None] * self.low_bits + np.arange(self.low_bits)
        bits = (self.low[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(np.uint64)
        low = (bits << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        offsets = (ones - index).astype(np.uint64) << np.uint64(self.low_bits) | low
        return (offsets + np.int64(self.first).view(np.uint64)).view(np.int64)

    def __getitem__(self, i: int) -> int:
        """Value ``i``, from the few bytes that hold it."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        start = int(self.marks[i // EVERY])
        end = int(self.marks[i // EVERY + 1]) if i // EVERY + 1 < len(self.marks) else 8 * len(self.high)
        bits = np.unpackbits(self.high[start >> 3:(end >> 3) + 1], bitorder="little")
        bits[:start & 7] = 0
        ones = np.flatnonzero(bits)[i % EVERY] + (start >> 3 << 3)
        return int(self._value(np.array([ones]), i)[0])

    def all(self) -> np.ndarray:
        """Every value, in order."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        out = [self._value(ones[at:at + 65536], at) for at in range(0, self.n, 65536)]
        return np.concatenate(out) if out else np.zeros(0, np.int64)

"""Elias-Fano coding of a non-decreasing sequence, with select.

``n`` values up to ``u`` take about ``2 + log2(u / n)`` bits each.  The low
bits of every value are stored as they are; the high bits become a bit vector
in which the ``i``-th set bit stands at ``high(i) + i``.  The position of
every 256th set bit is kept, so one value is read by scanning a few bytes.
"""

from __future__ import annotations

import struct

import numpy as np

HEADER = struct.Struct("<QQB")
STEP = 256
ONES = np.array([bin(b).count("1") for b in range(256)], dtype=np.int64)


def encode(values: np.ndarray) -> bytes:
    """Code a non-decreasing array of non-negative integers."""
    values = np.asarray(values, dtype=np.uint64)
    n = len(values)
    top = int(values[-1]) if n else 0
    width = max(0, (top // n).bit_length() - 1) if n else 0
    low = ((values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
    places = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
    high = np.zeros((places[-1] + 1) if n else 0, dtype=np.uint8)
    high[places] = 1
    return b"".join((
        HEADER.pack(n, len(high), width),
        places[::STEP].astype("<u4" if len(high) < 2**32 else "<u8").tobytes(),
        np.packbits(low.ravel(), bitorder="little").tobytes(),
        np.packbits(high, bitorder="little").tobytes(),
    ))


class EliasFano:
    """Reads a coded sequence in place from ``data`` at ``start``; ``end`` is where it ends."""

    def __init__(self, data: bytes | memoryview, start: int = 0):
        self.n, bits, self.width = HEADER.unpack_from(data, start)
        at = start + HEADER.size
        kind = np.dtype("<u4" if bits < 2**32 else "<u8")
        count = -(-self.n // STEP)
        self._samples = np.frombuffer(data, kind, count, at)
        at += count * kind.itemsize
        size = -(-self.n * self.width // 8)
        self._low = np.frombuffer(data, np.uint8, size, at)
        at += size
        self._high = np.frombuffer(data, np.uint8, -(-bits // 8), at)
        self.end = at + len(self._high)

    def __len__(self) -> int:
        return self.n

    def _low_bits(self, i: int) -> int:
        first, last = i * self.width, (i + 1) * self.width
        part = int.from_bytes(self._low[first // 8 : -(-last // 8)].tobytes(), "little")
        return (part >> first % 8) & ((1 << self.width) - 1)

    def select(self, i: int) -> int:
        """The ``i``-th value."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        place = int(self._samples[i // STEP])
        left = i % STEP  # set bits still to pass after the sampled one
        byte = place // 8
        left += int(ONES[self._high[byte] & ((1 << place % 8) - 1)])
        while left >= (ones := int(ONES[self._high[byte]])):
            left -= ones
            byte += 1
        bits = int(self._high[byte])
        for _ in range(left):
            bits &= bits - 1
        place = byte * 8 + (bits & -bits).bit_length() - 1
        return ((place - i) << self.width) | self._low_bits(i)

    def values(self) -> np.ndarray:
        """All values, as unsigned 64-bit integers."""
        places = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))[: self.n]
        out = (places - np.arange(self.n)).astype(np.uint64) << np.uint64(self.width)
        if self.width:
            low = np.unpackbits(self._low, count=self.n * self.width, bitorder="little").reshape(self.n, self.width)
            for k in range(self.width):
                out |= low[:, k].astype(np.uint64) << np.uint64(k)
        return out

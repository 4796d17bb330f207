"""Elias-Fano coding of an ascending list of offsets: about 2 + log2(range / count) bits each."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MARK_EVERY = 256


@dataclass(frozen=True)
class Offsets:
    """An ascending list, stored as packed low bits, unary high parts, and the place of every 256th one bit."""

    count: int
    width: int
    low: bytes
    high: bytes
    marks: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> Offsets:
        values = np.asarray(values, np.uint64)
        n = len(values)
        width = max(0, int(int(values[-1]) // n).bit_length() - 1) if n else 0
        bits = (values[:, None] >> np.arange(width, dtype=np.uint64)).astype(np.uint8) & 1
        ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        unary = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        unary[ones] = 1
        return cls(
            n,
            width,
            np.packbits(bits.ravel(), bitorder="little").tobytes(),
            np.packbits(unary, bitorder="little").tobytes(),
            ones[::MARK_EVERY].astype("<u4").tobytes(),
        )

    def _low(self, first: int, count: int) -> np.ndarray:
        a, b = first * self.width, (first + count) * self.width
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8)[a // 8 : (b + 7) // 8], bitorder="little")[a % 8 : a % 8 + b - a]
        return bits.reshape(count, self.width).astype(np.int64) @ (1 << np.arange(self.width))

    def select(self, i: int) -> int:
        """The ``i``-th value."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        return int(self.select_range(i, 1)[0])

    def select_range(self, first: int, count: int) -> np.ndarray:
        """Up to ``count`` values from the ``first``-th on, reading only the bits between the marks around them."""
        last = min(first + count, self.count)
        if first >= last:
            return np.empty(0, np.int64)
        marks = np.frombuffer(self.marks, "<u4")
        begin = int(marks[first // MARK_EVERY])
        end = int(marks[-(-last // MARK_EVERY)]) if -(-last // MARK_EVERY) < len(marks) else len(self.high) * 8
        bits = np.unpackbits(np.frombuffer(self.high, np.uint8)[begin // 8 : end // 8 + 1], bitorder="little")[begin % 8 :]
        ones = begin + np.flatnonzero(bits)[first % MARK_EVERY :][: last - first]
        return (ones - np.arange(first, last) << self.width) + self._low(first, last - first)

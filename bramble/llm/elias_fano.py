"""Elias-Fano coding of ascending numbers: about two bits a number more than its share of low bits.

Each number's low bits are packed side by side. Its high part is a one in a bit vector, as
many zeros in as the high part's value. A sample of every 64th one's place lets ``select``
look at a few bytes only.
"""

from __future__ import annotations

import struct

import numpy as np

EVERY = 64
HEADER = struct.Struct("<QQB")


def encode(values: np.ndarray) -> bytes:
    """Ascending numbers from 0 on, repeats allowed, as bytes."""
    values = np.asarray(values, np.uint64)
    n, top = len(values), int(values[-1]) if len(values) else 0
    low_bits = max(0, (top // n).bit_length() - 1) if n else 0
    low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
    ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    high = np.zeros(n + (top >> low_bits) + 1, np.uint8)
    high[ones] = 1
    return b"".join([HEADER.pack(n, len(high), low_bits), ones[::EVERY].astype("<u8").tobytes(),
                     np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
                     np.packbits(high, bitorder="little").tobytes()])


class EliasFano:
    """Random and full access to encoded numbers."""

    def __init__(self, data: bytes):
        self.n, self.high_len, self.low_bits = HEADER.unpack_from(data)
        samples, low = -(-self.n // EVERY), -(-self.n * self.low_bits // 8)
        view = np.frombuffer(data, np.uint8, offset=HEADER.size)
        self.samples = view[:8 * samples].view("<u8")
        self.low = view[8 * samples:8 * samples + low]
        self.high = view[8 * samples + low:]

    def __len__(self) -> int:
        return self.n

    def _low(self, begin: int, end: int) -> np.ndarray:
        """Low parts of the numbers from begin to end."""
        first = begin * self.low_bits
        bits = np.unpackbits(self.low[first // 8:-(-end * self.low_bits // 8)], bitorder="little")
        bits = bits[first % 8:first % 8 + (end - begin) * self.low_bits].reshape(end - begin, self.low_bits)
        return bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, i: int) -> int:
        """The i-th number."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        begin = int(self.samples[i // EVERY])
        end = int(self.samples[i // EVERY + 1]) if i // EVERY + 1 < len(self.samples) else self.high_len
        bits = np.unpackbits(self.high[begin // 8:-(-end // 8)], bitorder="little")[begin % 8:]
        place = begin + int(np.flatnonzero(bits)[i % EVERY])
        return (place - i << self.low_bits) + int(self._low(i, i + 1)[0])

    def values(self) -> np.ndarray:
        """All numbers."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        return (ones - np.arange(self.n) << self.low_bits) + self._low(0, self.n)

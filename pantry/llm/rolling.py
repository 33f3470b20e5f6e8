"""Fingerprints of any stretch of a byte string in constant time, for whole arrays of stretches."""

from __future__ import annotations

from functools import cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


@cache
def _letters() -> np.ndarray:
    """A random 64-bit number for each byte value."""
    return np.random.default_rng(400).integers(1, 1 << 63, 256, dtype=np.uint64)


@cache
def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit value over all others."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class RollingHash:
    """64-bit fingerprints of stretches ``data[start:start + length]``; equal stretches
    have equal fingerprints wherever they lie."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(10, len(data).bit_length())
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_letters()[data] * _powers(BASE, size)[: len(data)], out=self.sums[1:])
        self.back = _powers(INVERSE, size)

    def of(self, starts: np.ndarray, lengths) -> np.ndarray:
        return mixed((self.sums[starts + lengths] - self.sums[starts]) * self.back[starts])

    def of_all(self, length: int) -> np.ndarray:
        """Fingerprints of the stretches of one length, for every start there is."""
        starts = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:starts]) * self.back[:starts])

"""Vectorised hashes of byte ranges and integers."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# An odd base, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(size - 1, base, np.uint64)))


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit integers evenly (the finaliser of splitmix64)."""
    x = values + np.uint64((seed * BASE + 1) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RangeHasher:
    """64-bit hashes of any ranges of one byte string; equal bytes have equal hashes wherever they are."""

    def __init__(self, data: bytes):
        size = 1 << max(12, len(data).bit_length())
        # Bytes are spread first, so that short ranges do not collide.
        values = mix(np.arange(256, dtype=np.uint64))[np.frombuffer(data, np.uint8)]
        self.sums = np.append(np.uint64(0), np.cumsum(values * _powers(BASE, size)[:len(data)]))
        self.shift = _powers(INVERSE, size)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.shift[starts], 1)

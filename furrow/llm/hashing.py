"""Constant-time hashing of arbitrary substrings."""

from __future__ import annotations

import numpy as np

# The 64-bit golden ratio constant. It is odd, so it is invertible modulo 2 ** 64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values so that their sort order is pseudorandom."""
    return (values ^ (values >> np.uint64(32))) * np.uint64(_BASE)


class SubstringHashes:
    """Position-independent polynomial hashes of substrings, computed from prefix sums."""

    def __init__(self, characters: np.ndarray):
        size = len(characters) + 1
        terms = np.full(size, _BASE, np.uint64).cumprod()
        terms[1:] *= characters + np.uint32(1)
        self._sums = terms.cumsum(out=terms)
        self._shifts = np.full(size, _INVERSE, np.uint64).cumprod()

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hashes of the substrings from ``starts`` to ``ends`` (exclusive)."""
        return mix_bits((self._sums[ends] - self._sums[starts]) * self._shifts[starts])

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of each sliding window of ``width`` characters, from left to right."""
        return self.between(slice(None, -width), slice(width, None))

"""64-bit identifiers of substrings, computed for all positions of a text at once with numpy."""

from __future__ import annotations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One identifier for each ordered pair of identifiers."""
    x = (left * _ODD + right) * _MIX
    return x ^ (x >> np.uint64(31))


#: An identifier for each byte value.
BYTE_IDS = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


def double(ids: np.ndarray, length: int) -> np.ndarray:
    """Identifiers of all substrings of 2 * length, from those of all substrings of length."""
    return pair(ids[: ids.size - length], ids[length:])


class SpanHasher:
    """Identifies any byte ranges of a text in constant time each, from one running sum.

    A range's sum of byte identifiers times powers of an odd base is divided by the power at its
    start, so equal strings get equal identifiers wherever they stand.
    """

    _base, _inverse = 0x5851F42D4C957F2D, pow(0x5851F42D4C957F2D, -1, 1 << 64)

    def __init__(self) -> None:
        self._grow(1 << 16)

    def _grow(self, size: int) -> None:
        def powers(base: int) -> np.ndarray:
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            return np.cumprod(steps, dtype=np.uint64)

        self.up, self.down = powers(self._base), powers(self._inverse)

    def __call__(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(data) >= self.up.size:
            self._grow(2 * len(data))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_IDS[np.frombuffer(data, dtype=np.uint8)] * self.up[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.down[starts])


def word_spans(words: list) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word in the words joined by single spaces."""
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(sizes + 1) - 1
    return ends - sizes, ends

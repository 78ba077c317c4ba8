"""Elias-Fano coding of rising integer sequences, read in place by whole arrays of requests.

A value's low bits are packed side by side.  Its high bits are a bucket number,
written in unary: one 1 for each value of a bucket, then a 0.  The number of 1s
before every 64-bit word of them leads to the word with the wanted 1 or 0.
"""

from __future__ import annotations

import numpy as np

#: Bits of the words before which the 1s are counted.
WORD = 64


def _words(data: np.ndarray) -> np.ndarray:
    """A view of bytes as the 64-bit word that starts at each of them."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def _pack(bits: np.ndarray) -> np.ndarray:
    return np.r_[np.packbits(bits, bitorder="little"), np.zeros(16, np.uint8)]


class EliasFano:
    """``count`` values with ``low`` low bits each, in arrays that may be memory-mapped."""

    def __init__(self, count: int, low: int, lows: np.ndarray, highs: np.ndarray, ranks: np.ndarray):
        self.count, self.low, self.lows, self.highs, self.ranks = count, low, lows, highs, ranks
        self._before = (np.arange(len(ranks)) * WORD - ranks, np.asarray(ranks))

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        top = int(values[-1]) + 1 if len(values) else 1
        low = max(0, (top // max(1, len(values))).bit_length() - 1)
        parts = [((values[k: k + 100_000, None] >> np.arange(low, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8).ravel()
                 for k in range(0, len(values), 8 * 12_500)]
        lows = np.concatenate([np.packbits(p, bitorder="little") for p in parts] + [np.zeros(16, np.uint8)])
        buckets = (values >> np.uint64(low)).astype(np.int64)
        bits = np.zeros(-(-(len(values) + (top >> low) + 2) // WORD) * WORD, np.uint8)
        bits[buckets + np.arange(len(values))] = 1
        ranks = np.r_[0, np.cumsum(bits.reshape(-1, WORD).sum(axis=1, dtype=np.int64))]
        return cls(len(values), low, lows, _pack(bits), ranks)

    def _select(self, k: np.ndarray, kind: int) -> np.ndarray:
        """Bit positions of the k-th (from 0) ones or zeros of the high part."""
        at = np.searchsorted(self._before[kind], k, "right") - 1
        word, rest = self.highs.view("<u8")[at], k - self._before[kind][at]
        word, at = word if kind else ~word, at * WORD
        for width in (32, 16, 8, 4, 2, 1):
            part = np.bitwise_count(word & np.uint64((1 << width) - 1))
            up = rest >= part
            rest -= part * up
            word >>= (up * width).astype(np.uint64)
            at += up * width
        return at

    def _low(self, i: np.ndarray) -> np.ndarray:
        at = i * self.low
        return (_words(self.lows)[at >> 3] >> (at & 7).astype(np.uint64)) & np.uint64((1 << self.low) - 1)

    def get(self, i: np.ndarray) -> np.ndarray:
        """The values at positions ``i``."""
        return ((self._select(i, 1) - i) << self.low) | self._low(i).astype(np.int64)

    def successor(self, x: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Position of the first value of at least ``x`` in [start, stop), or ``stop``, for values that rise strictly."""
        return self._search(x, start, stop)[0]

    def find(self, x: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Position of the value ``x`` in [start, stop), or -1, for values that rise strictly."""
        place, end = self._search(x, start, stop)
        near = np.flatnonzero(place < end)
        near = near[self._low(place[near]) == (x[near] & ((1 << self.low) - 1)).astype(np.uint64)]
        found = np.full(len(x), -1)
        found[near] = place[near]
        return found

    def _search(self, x: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The successors' positions, and where the values with the same high bits end."""
        # Behind the last value's bucket there is always an empty one.
        bucket = np.minimum(x >> self.low, self._before[0][-1] - 1)
        before = np.maximum(bucket - 1, 0)
        lo = np.where(bucket > 0, self._select(before, 0) - before, 0)
        hi = np.minimum(self._select(bucket, 0) - bucket, stop)
        lo = np.minimum(np.maximum(lo, start), hi)
        want, end = (x & ((1 << self.low) - 1)).astype(np.uint64), hi.copy()
        todo = np.flatnonzero(lo < hi)
        while len(todo):
            mid = (lo[todo] + hi[todo]) >> 1
            less = self._low(mid) < want[todo]
            lo[todo], hi[todo] = np.where(less, mid + 1, lo[todo]), np.where(less, hi[todo], mid)
            todo = todo[lo[todo] < hi[todo]]
        return lo, end

"""A cuckoo filter over 128-bit keys that works on whole arrays at a time.

It answers "is this key stored?" with no false negatives and about one false
positive in 8,000, in about 20 bits a key, and can forget keys again.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4


class CuckooFilter:
    def __init__(self, table: np.ndarray):
        #: One row of SLOTS 16-bit marks per bucket, the row count a power of two; 0 is an empty slot.
        self.table = table

    @classmethod
    def for_size(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(0, int(np.ceil(np.log2(max(1, keys) / SLOTS / 0.8))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    def _places(self, hi: np.ndarray, lo: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mark = (hi.view(np.uint64) % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        first = (lo.view(np.uint64) & np.uint64(len(self.table) - 1)).astype(np.int64)
        return mark, first, self._other(mark, first)

    def _other(self, mark: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ (mark.astype(np.int64) * 0x5BD1E995 & (len(self.table) - 1))

    def contains(self, hi: np.ndarray, lo: np.ndarray) -> np.ndarray:
        mark, first, second = self._places(hi, lo)
        return ((self.table[first] == mark[:, None]) | (self.table[second] == mark[:, None])).any(axis=1)

    def _fill(self, mark: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        """Put marks into free slots of their buckets; True for those that found one."""
        order = np.argsort(bucket, kind="stable")
        at = bucket[order]
        rank = np.arange(len(at)) - np.searchsorted(at, at)
        free = (self.table[at] == 0).cumsum(axis=1)
        fits = rank < free[:, -1]
        self.table[at[fits], np.argmax(free > rank[:, None], axis=1)[fits]] = mark[order[fits]]
        placed = np.zeros(len(at), bool)
        placed[order[fits]] = True
        return placed

    def insert(self, hi: np.ndarray, lo: np.ndarray) -> bool:
        """Store new keys; False if they don't fit, after which the filter must be built anew."""
        mark, bucket, other = self._places(hi, lo)
        for turn in range(500):
            for _ in range(2):
                left = ~self._fill(mark, bucket)
                mark, bucket, other = mark[left], other[left], bucket[left]
                if not len(mark):
                    return True
            one = np.unique(bucket, return_index=True)[1]
            slot = (turn + np.arange(len(one))) % SLOTS
            moved = self.table[bucket[one], slot].copy()
            self.table[bucket[one], slot] = mark[one]
            mark[one], other[one] = moved, bucket[one]
            bucket[one] = self._other(moved, bucket[one])
        return False

    def delete(self, hi: np.ndarray, lo: np.ndarray) -> None:
        """Forget keys that were stored, once for each time they are given."""
        mark, first, second = self._places(hi, lo)
        while len(mark):
            _, now = np.unique(np.minimum(first, second) * 65536 + mark, return_index=True)
            here = self.table[first[now]] == mark[now, None]
            place = np.where(here.any(axis=1), first[now], second[now])
            self.table[place, np.argmax(self.table[place] == mark[now, None], axis=1)] = 0
            mark, first, second = (np.delete(x, now) for x in (mark, first, second))

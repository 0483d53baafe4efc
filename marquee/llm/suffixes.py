"""Sorting suffixes by comparing hashes: polynomial prefix hashes, binary search and mergesort.

The hash of any stretch of a buffer follows from two prefix hashes, so a binary search over
lengths finds how far two suffixes agree. That makes a comparison logarithmic in the length,
and a mergesort with it puts equal beginnings side by side. All comparisons of one step run
as one array operation.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPREAD = np.uint64(0xFF51AFD7ED558CCD)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def spread(hashes: np.ndarray) -> np.ndarray:
    """Mix the bits of polynomial hashes, whose low bits depend on few bytes."""
    hashes = (hashes ^ (hashes >> np.uint64(33))) * _SPREAD
    return hashes ^ (hashes >> np.uint64(33))


class HashedBytes:
    """A buffer whose stretches can be hashed and compared in constant time."""

    def __init__(self, data: bytes):
        self.bytes = np.frombuffer(data, dtype=np.uint8)
        n = len(self.bytes)
        terms = (self.bytes.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n)
        self.prefix = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(terms, out=self.prefix[1:])
        self.inverse = _powers(_INVERSE, n + 1)

    def hash(self, begin: np.ndarray, length) -> np.ndarray:
        """Hashes of the stretches that begin at ``begin``; equal stretches have equal hashes."""
        return (self.prefix[begin + length] - self.prefix[begin]) * self.inverse[begin]

    def agreement(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """How many bytes the suffixes at ``a`` and ``b`` have in common, up to ``most``."""
        common, step = np.zeros(len(a), dtype=np.int64), 1 << (most.bit_length() - 1)
        while step:
            longer = common + step
            at = np.flatnonzero(longer <= most)
            same = self.hash(a[at] + common[at], step) == self.hash(b[at] + common[at], step)
            common[at[same]] += step
            step //= 2
        return common

    def follows(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """-1, 0 or 1 as the first ``most`` bytes at ``a`` sort before, with or after those at ``b``."""
        common = self.agreement(a, b, most)
        at = np.flatnonzero(common < most)
        result = np.zeros(len(a), dtype=np.int8)
        result[at] = np.where(self.bytes[a[at] + common[at]] < self.bytes[b[at] + common[at]], -1, 1)
        return result

    def same(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """Whether stretches of equal hash are equal byte by byte."""
        equal = np.ones(len(a), dtype=bool)
        for k in range(length):
            equal &= self.bytes[a + k] == self.bytes[b + k]
        return equal


def sort_suffixes(text: HashedBytes, starts: np.ndarray, group: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` in the order of their group, then of their first ``most`` bytes; and the groups."""
    order = np.argsort(group, kind="stable")
    starts, group = starts[order], group[order]
    changes = np.flatnonzero(np.diff(group, prepend=group[:1] - 1))
    sizes = np.diff(np.append(changes, len(group)))
    first, size = np.repeat(changes, sizes), np.repeat(sizes, sizes)
    place, width = np.arange(len(starts)), 1
    while len(sizes) and width < sizes.max():
        run = (place - first) // width
        begin = first + (run ^ 1) * width
        low, high = begin.copy(), np.minimum(begin + width, first + size)
        # how many of the run beside it sort before each suffix; equal ones keep their order
        while len(at := np.flatnonzero(low < high)):
            middle = (low[at] + high[at]) // 2
            sign = text.follows(starts[middle], starts[at], most)
            before = (sign < 0) | ((sign == 0) & (run[at] % 2 == 1))
            low[at[before]] = middle[before] + 1
            high[at[~before]] = middle[~before]
        passed = np.where(begin < first + size, low - begin, 0)
        merged = np.empty_like(starts)
        merged[first + run // 2 * 2 * width + (place - first) % width + passed] = starts
        starts, width = merged, 2 * width
    return starts, group


def repeated_starts(text: HashedBytes, starts: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Those of ``starts`` whose next ``length`` bytes also follow another start of the same group."""
    starts, group = sort_suffixes(text, starts, group, length)
    pair = np.flatnonzero(group[1:] == group[:-1])
    pair = pair[text.agreement(starts[pair], starts[pair + 1], length) == length]
    pair = pair[text.same(starts[pair], starts[pair + 1], length)]
    return np.unique(np.concatenate([starts[pair], starts[pair + 1]]))

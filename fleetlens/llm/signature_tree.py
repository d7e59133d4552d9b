"""Signature trees: joining sets by similarity while skipping whole groups that can't match."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

#: Children of a node.
FAN_OUT = 8

#: 64-bit words of bitmaps compared at a time.
COMPARED = 1 << 19


def width(size: int) -> int:
    """Bits of a signature for a set of this size: a power of two, at least two for each element."""
    return max(512, 1 << (2 * size - 1).bit_length())


def signature(elements: np.ndarray, bits: int) -> np.ndarray:
    """A bitmap with the bit of every element set; elements may share one.  ``bits`` is a power of two."""
    found = np.zeros(bits, bool)
    found[(elements & np.uint64(bits - 1)).view(np.int64)] = True
    return np.packbits(found, bitorder="little").view("<u8")


def folded(bitmap: np.ndarray, bits: int) -> np.ndarray:
    """The same signature with fewer bits."""
    return np.bitwise_or.reduce(bitmap.reshape(-1, bits // 64), axis=0)


def alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def may_be_alike(a: np.ndarray, b: np.ndarray, size_a: int, size_b: int, percent: int) -> bool:
    """Whether two sets can be alike by their signatures and sizes."""
    bits = 64 * min(len(a), len(b))
    a, b = folded(a, bits), folded(b, bits)
    hidden = min(size_a - int(np.bitwise_count(a).sum()), size_b - int(np.bitwise_count(b).sum()))
    return 100 * (int(np.bitwise_count(a & b).sum()) + hidden) >= percent * max(size_a, size_b)


class Groups:
    """Disjoint groups that grow together."""

    def __init__(self, n: int):
        self._parent = list(range(n))

    def top(self, i: int) -> int:
        while self._parent[i] != i:
            self._parent[i] = self._parent[self._parent[i]]
            i = self._parent[i]
        return i

    def join(self, i: int, j: int) -> None:
        self._parent[self.top(i)] = self.top(j)


class SignatureTree:
    """A tree over sets.  Each node has a bitmap of all elements below it, and a range of sizes.

    ``hidden`` is how many elements a set below the node has at most beyond its set bits, so
    common bits plus that number bound what two sets share.  ``check`` gets the numbers of two
    sets that may be alike, and decides.
    """

    def __init__(self, bitmaps: np.ndarray, sizes: np.ndarray, check: Callable[[int, int], bool] = lambda i, j: True):
        self._check = check
        self.members = np.lexsort((*bitmaps[:, :2].T, sizes)) if len(sizes) else np.array([], np.int64)
        bits, sizes = bitmaps[self.members], sizes[self.members]
        hidden = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        self.levels = [(bits, sizes, sizes, hidden)]
        while len(self.levels[-1][0]) > 1:
            bits, low, high, hidden = self.levels[-1]
            at = np.arange(0, len(bits), FAN_OUT)
            self.levels.append((np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.maximum.reduceat(hidden, at)))

    def links(self, percent: int, parts: np.ndarray) -> Iterator[tuple[int, int]]:
        """Alike pairs that connect ``parts``: enough of them to join all parts with an alike pair.

        Goes down from the root in pairs of nodes.  A pair is left out if its sizes differ too
        much, if its common bits can't make up enough shared elements, or if both sets are in
        one part already.
        """
        groups, of = Groups(int(parts.max(initial=-1)) + 1), parts[self.members]
        top, joined = of, False
        waiting = [(len(self.levels) - 1, np.array([0]), np.array([0]))] if len(self.members) else []
        while waiting:
            level, a, b = waiting.pop()
            bits, low, high, hidden = self.levels[level]
            most = max(1, COMPARED // bits.shape[1])
            if len(a) > most:
                waiting.append((level, a[most:], b[most:]))
                a, b = a[:most], b[:most]
            if not level:
                if joined:
                    top, joined = np.array([groups.top(i) for i in range(int(parts.max()) + 1)])[of], False
                apart = top[a] != top[b]
                a, b = a[apart], b[apart]
            # the given share of the larger set must be common, and likewise of the union
            close = 100 * np.minimum(high[a], high[b]) >= percent * np.maximum(low[a], low[b])
            a, b = a[close], b[close]
            shared = np.bitwise_count(bits[a] & bits[b]).sum(axis=1, dtype=np.int64) + np.minimum(hidden[a], hidden[b])
            enough = (100 * shared >= percent * np.maximum(low[a], low[b])) & ((100 + percent) * shared >= percent * (low[a] + low[b]))
            a, b = a[enough], b[enough]
            if level:
                child = np.arange(FAN_OUT)
                x, y = np.broadcast_arrays((a[:, None] * FAN_OUT + child)[:, :, None], (b[:, None] * FAN_OUT + child)[:, None, :])
                once = (x <= y) & (y < len(self.levels[level - 1][0]))
                if once.any():
                    waiting.append((level - 1, x[once], y[once]))
                continue
            for x, y in zip(a.tolist(), b.tolist(), strict=True):
                i, j = int(self.members[x]), int(self.members[y])
                if groups.top(of[x]) != groups.top(of[y]) and self._check(i, j):
                    groups.join(of[x], of[y])
                    joined = True
                    yield i, j

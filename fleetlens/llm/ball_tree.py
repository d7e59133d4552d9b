"""A tree of balls over sparse vectors, searched for the largest inner products."""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np

#: Vectors in a leaf, at most.
LEAF = 128

#: More than the relative error of any bound, which is a sum of rounded products.
_ROUNDING = 1e-9


@dataclass
class Best:
    """The best scores so far of one query, with the ids that have them."""
    size: int
    scores: np.ndarray
    ids: np.ndarray

    @classmethod
    def none(cls, size: int) -> Best:
        return cls(size, np.array([], np.int64), np.array([], np.int64))

    @property
    def least(self) -> int:
        """The lowest score that can still be among the best; ties may win by their id."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.size else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
            order = np.lexsort((ids, -scores))[:self.size]
            self.scores, self.ids = scores[order], ids[order]


@dataclass
class _Ball:
    """Vectors ``first`` to before ``end``: their centre, where it isn't zero, and the distance of the furthest."""
    first: int
    end: int
    terms: np.ndarray
    centre: np.ndarray
    radius: float
    parts: tuple[_Ball, _Ball] | None = None


class BallTree:
    """Sparse integer vectors, one after the other in ``terms`` and ``values``, none of them empty.

    ``weights`` are what queries multiply a term's value by.  Distances are measured with values
    times the root of the weight, which makes balls tight where a score can be large.
    """

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray, weights: np.ndarray):
        self._ids, self._sizes, self._terms, self._values = ids, sizes, terms, values
        self._roots = np.sqrt(weights.astype(np.float64))
        self._root = self._ball(0, len(ids), 0, len(terms)) if len(ids) else None
        self._starts = np.cumsum(self._sizes) - self._sizes

    def _ball(self, first: int, end: int, low: int, high: int) -> _Ball:
        """The ball of some vectors, whose entries are ``low`` to before ``high``; sorts them into its parts."""
        sizes, terms = self._sizes[first:end], self._terms[low:high]
        starts = np.cumsum(sizes) - sizes
        values = self._values[low:high] * self._roots[terms]
        norms = np.add.reduceat(values * values, starts)
        towards = lambda direction: np.add.reduceat(values * direction[terms], starts)
        centre = np.bincount(terms, values, len(self._roots)) / len(sizes)
        apart = norms - 2 * towards(centre) + centre @ centre
        # what is lost when nearly equal squares are subtracted
        radius = math.sqrt(max(0.0, apart.max()) + _ROUNDING * (norms.max() + 1))
        used = np.flatnonzero(centre)
        ball = _Ball(first, end, used, centre[used], radius)
        if len(sizes) > LEAF:
            one = self._dense(terms, values, starts, sizes, int(apart.argmax()))
            other = self._dense(terms, values, starts, sizes, int((norms - 2 * towards(one)).argmax()))
            order = np.argsort(towards(one - other), kind="stable")
            entries = np.repeat(starts[order] - (np.cumsum(sizes[order]) - sizes[order]), sizes[order]) + np.arange(high - low)
            self._ids[first:end], self._sizes[first:end] = self._ids[first:end][order], sizes[order]
            self._terms[low:high], self._values[low:high] = terms[entries], self._values[low:high][entries]
            half = len(sizes) // 2
            middle = low + int(self._sizes[first:first + half].sum())
            ball.parts = self._ball(first, first + half, low, middle), self._ball(first + half, end, middle, high)
        return ball

    def _dense(self, terms: np.ndarray, values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, i: int) -> np.ndarray:
        own = slice(starts[i], starts[i] + sizes[i])
        return np.bincount(terms[own], values[own], len(self._roots))

    def search(self, query: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Adds the vectors with the largest scores to ``best``; ``query`` counts each term.

        A score is the sum of count, weight and value over all terms, in whole numbers.  No vector
        of a ball exceeds the score of its centre by more than the query's length times the
        radius.  Balls are opened in the order of that bound, until it is below the best scores.
        """
        if self._root is None:
            return
        exact, rooted = query * weights, query * self._roots
        length = math.sqrt(rooted @ rooted)
        bound = lambda ball: (ball.centre @ rooted[ball.terms] + length * ball.radius) * (1 + _ROUNDING) + 1
        waiting, n = [(-bound(self._root), 0, self._root)], 0
        while waiting and -waiting[0][0] >= best.least:
            ball = heapq.heappop(waiting)[2]
            if ball.parts:
                for part in ball.parts:
                    n += 1
                    heapq.heappush(waiting, (-bound(part), n, part))
                continue
            starts = self._starts[ball.first:ball.end]
            entries = slice(starts[0], starts[-1] + self._sizes[ball.end - 1])
            best.add(np.add.reduceat(self._values[entries] * exact[self._terms[entries]], starts - starts[0]), self._ids[ball.first:ball.end])

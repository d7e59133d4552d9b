"""Sets of five-word shingles, as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

#: Words in a shingle.
WIDTH = 5

#: Bytes hashed at a time; a block ends with a word, so a longer word makes it longer.
BLOCK = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _odd(kind: bytes, i: int) -> int:
    return xxhash.xxh64_intdigest(kind + bytes([i])) | 1


#: A number for each byte, the same for A to Z as for a to z, and none for white space.
_BYTE = np.array([0 if _SPACE[i] else _odd(b"byte", i + 32 if 65 <= i <= 90 else i) for i in range(256)], np.uint64)

#: An odd factor for each place in a shingle, so that the order of words matters.
_PLACE = np.array([_odd(b"place", i) for i in range(WIDTH)], np.uint64)

#: The factor from one byte of a text to the next, and its inverse modulo 2**64.
_STEP = _odd(b"step", 0)
_BACK = pow(_STEP, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])]


class Shingler:
    """Turns texts into their sets of shingles."""

    def __init__(self):
        self._steps, self._backs = _powers(_STEP, 1 << 14), _powers(_BACK, 1 << 14)

    def _words(self, data: np.ndarray) -> np.ndarray:
        """The hash of every word: its bytes' numbers, each times a power of the step, from one running sum."""
        n = len(data)
        if n > len(self._steps):
            self._steps, self._backs = _powers(_STEP, 2 * n), _powers(_BACK, 2 * n)
        edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE[data] * self._steps[:n], out=total[1:])
        starts, ends = edges[::2], edges[1::2]
        # going back by the word's start makes equal words equal wherever they stand
        hashes = (total[ends] - total[starts]) * self._backs[starts]
        hashes ^= hashes >> np.uint64(32)
        hashes *= _PLACE[0]
        return hashes ^ (hashes >> np.uint64(29))

    def words(self, text: str | None) -> np.ndarray:
        """The hash of every word, in the order of the text."""
        data = np.frombuffer((text or "").encode(), np.uint8)
        blocks = []
        while len(data) > BLOCK:
            end = BLOCK
            while end < len(data) and not (spaces := _SPACE[data[end:end + BLOCK]]).any():
                end += BLOCK
            end = min(len(data), end + int(spaces.argmax())) if end < len(data) else len(data)
            blocks.append(self._words(data[:end]))
            data = data[end:]
        return np.concatenate([*blocks, self._words(data)]) if blocks else self._words(data)

    def __call__(self, text: str | None) -> np.ndarray:
        """Distinct shingles in order; a shorter text is one shingle, one without words none.

        Words are separated by ASCII white space, and only A to Z are taken as lower case.
        """
        hashes = self.words(text)
        n = len(hashes)
        if n == 0:
            return hashes
        if n < WIDTH:
            return np.array([np.sum(hashes * _PLACE[:n]) ^ np.uint64(n)], np.uint64)
        total = hashes[:n - WIDTH + 1] * _PLACE[0]
        for i in range(1, WIDTH):
            total += hashes[i:n - WIDTH + 1 + i] * _PLACE[i]
        return _distinct(total)

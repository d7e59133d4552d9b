"""Texts as terms: runs of digits, letters and non-ASCII characters, with A to Z in lower case."""

from __future__ import annotations

from collections.abc import Iterator

#: Bytes of a text taken apart at a time.
PIECE = 1 << 20

#: A to Z as lower case and every other ASCII character that is no digit or letter as a blank.
_FOLD = bytes(i if i >= 128 or chr(i).isalnum() else 32 for i in range(256)).lower()


def terms(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, piece by piece; a null text has none."""
    folded = (text or b"").translate(_FOLD)
    start = 0
    while start < len(folded):
        end = folded.find(b" ", start + PIECE)
        end = len(folded) if end < 0 else end
        yield folded[start:end].split()
        start = end

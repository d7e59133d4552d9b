"""Cutting text where every byte-pair tokenizer starts anew, so parts can be encoded alone."""

from __future__ import annotations

import re
from collections.abc import Iterator

#: Unicode white space, as the tokenizers' patterns understand ``\s``.
SPACE = "\t-\r \x85\xa0  -     　"

_SAFE_CUT = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}][^{SPACE}])")


def segments(text: str, limit: int) -> Iterator[str]:
    """``text`` in order, cut at the first safe place after every ``limit`` characters.

    A safe place has a word before it and a single white-space character after it.  A run
    without one stays whole, however long it is.
    """
    start = 0
    while len(text) - start > limit:
        cut = _SAFE_CUT.search(text, start + limit)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def balanced_ranges(sizes: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges whose sizes add up to ``limit`` at most; a larger item stands alone."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)

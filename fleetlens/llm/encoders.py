"""Public tokenizer files as functions from a text to its token ids."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache

#: How byte-level tokenizers of this family split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_path(name: str) -> str:
    """The path of tokenizer file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_symbols() -> dict[str, int]:
    """The byte that each printable symbol of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves and the other bytes, in order, for the
    characters from U+0100 on.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    other = sorted(set(range(256)).difference(own))
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(other)}


def load_library(path: str):
    """The tokenizer as the ``tokenizers`` library reads it, without truncation or padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def vocabulary_size(path: str) -> int:
    """One more than the largest token id of tokenizer file ``path``."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_file=path).vocab_size()
    return max(load_library(path).get_vocab().values()) + 1


def _recent_characters() -> re.Pattern:
    """Characters that Unicode gained after version 3.2: libraries may still class them differently."""
    new = [c for c in range(0x10000) if unicodedata.ucd_3_2_0.category(chr(c)) == "Cn"]
    return re.compile("[" + "".join(re.escape(chr(c)) for c in new) + "\U00010000-\U0010ffff]")


@lru_cache(maxsize=4)
def id_encoder(path: str) -> Callable[[str], list[int]]:
    """The function that gives a text's ids as the library of tokenizer file ``path`` does.

    No begin or end tokens are added; a special string inside a text becomes its special
    token.  For byte-level vocabularies whose token ids follow the order of the merges,
    ``tiktoken`` gives the same ids several times faster.  Texts with characters that the two
    libraries might class differently, or with very long runs of white space, go to the file's own
    library.
    """
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=path)
        return lambda text: pieces.encode(text, num_threads=1)
    tokenizer = load_library(path)
    library = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    split = spec.get("pre_tokenizer") or {}
    model = spec["model"]
    plain = (split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space")
             and not spec.get("normalizer") and model["type"] == "BPE" and not model.get("end_of_word_suffix")
             and not model.get("ignore_merges"))
    vocab = model["vocab"]
    merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if not plain or merged != sorted(set(merged)):
        return library
    import tiktoken

    symbols = byte_symbols()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    fast = tiktoken.Encoding("file", pat_str=SPLIT, special_tokens=special, mergeable_ranks={
        bytes(symbols[c] for c in token): i for token, i in vocab.items() if token not in special})
    unsure = _recent_characters()

    def encode(text: str) -> list[int]:
        if unsure.search(text):
            return library(text)
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:  # its pattern can't split very long runs of white space
            return library(text)

    return encode

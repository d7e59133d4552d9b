"""Byte-pair encoding by backtracking over longest matches, and decoding by an offset table."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlens.llm.encoders import byte_symbols, load_library
from fleetlens.llm.pieces import SPACE, balanced_ranges

#: Characters encoded at a time; words and pairs of tokens remembered by a worker.  A full memory
#: starts again empty, which changes the time taken but no result.
BATCH, KNOWN_WORDS, KNOWN_PAIRS = 1 << 20, 400_000, 400_000

#: Where a part of the tokenizer's split surely ends: plain words, and ASCII symbols without an
#: apostrophe, if no other script follows.  Whatever else stands without white space is left whole.
_LATIN = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
_WORD = re.compile(f"[{_LATIN}]++(?![^\\x00-\\x7f])|[!-&(-/:-@\\[-`{{-~]++(?![^\\x00-&(-\\x7f])|[^{SPACE}]+")
_PLAIN = re.compile(f"[{_LATIN}]+")

#: Moves the last symbol of a part to a range of its own, where it stands for the symbol with the
#: end-of-word suffix.
_END = 0x1000


def _ended(symbols: str) -> str:
    return symbols[:-1] + chr(ord(symbols[-1]) + _END)


class MergeModel:
    """A merge table that encodes one part of a text, as split by the tokenizer, in linear time.

    At each place the longest token is tried first, so most parts need a single pass.  Two neighbours are valid only if merging
    the text of both, lowest rank first, would leave exactly these two tokens; if no token is
    valid, the last one is shortened.  The merged form of every prefix is unique, so a place
    without a valid continuation is never tried twice.
    """

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], suffix: str):
        self._suffix = suffix
        self._never = len(merges)
        self._merge: dict[tuple[int, int], int] = {}
        self._made: dict[int, tuple[int, int, int]] = {}
        self._compatible: dict[tuple[int, int], bool] = {}
        for rank, (left, right) in enumerate(merges):
            pair = vocab[left], vocab[right]
            self._merge[pair] = rank
            self._made[vocab[left + right]] = rank, *pair
        self._tokens = ahocorasick.Automaton()
        for token, i in vocab.items():
            symbols = _ended(token[:-len(suffix)]) if suffix and token.endswith(suffix) else token
            self._tokens.add_word(symbols, (i, len(symbols)))
        self._tokens.make_automaton()

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when the text of both is merged from its bytes.

        Undoes the latest merges on either side of the border, one at a time: a merge across
        the border must not come before those that have been undone.  Of equal merges, the one
        further left comes first.
        """
        merge, made, base = self._merge, self._made, (-1, 0, 0)
        left_until = right_until = self._never
        while True:
            across = merge.get((left, right))
            if across is not None and across < left_until and across <= right_until:
                return False
            a, b = made.get(left, base), made.get(right, base)
            if a is base and b is base:
                return True
            if a[0] > b[0]:
                left_until, left = a[0], a[2]
            else:
                right_until, right = b[0], b[1]

    def encode(self, part: str) -> list[int]:
        """The ids of one part, given in the symbols of the vocabulary."""
        if self._suffix:
            part = _ended(part)
        ids = [found[0] for _, found in self._tokens.iter_long(part)]
        if all(map(self._stay_apart, ids, ids[1:])):
            return ids
        return self._backtrack(part)

    def _stay_apart(self, left: int, right: int) -> bool:
        """:meth:`compatible` from the table of pairs met so far."""
        pair = left, right
        known = self._compatible.get(pair)
        if known is None:
            if len(self._compatible) >= KNOWN_PAIRS:
                self._compatible.clear()
            known = self._compatible[pair] = self.compatible(left, right)
        return known

    def _backtrack(self, part: str) -> list[int]:
        n = len(part)
        tokens: list[list[tuple[int, int]]] = [[] for _ in range(n)]  # by start, shortest first
        for end, found in self._tokens.iter(part):
            tokens[end + 1 - found[1]].append(found)
        ids: list[int] = []
        tried: list[tuple[int, int]] = []  # start and rank in length of each token taken
        dead = bytearray(n + 1)
        at, k = 0, len(tokens[0]) - 1
        while at < n:
            while k >= 0:
                token, length = tokens[at][k]
                if not dead[at + length] and (not ids or self._stay_apart(ids[-1], token)):
                    break
                k -= 1
            if k >= 0:
                ids.append(token)
                tried.append((at, k))
                at += length
                k = len(tokens[at]) - 1 if at < n else 0
            elif ids:
                dead[at] = 1
                ids.pop()
                at, k = tried.pop()
                k -= 1
            else:
                raise ValueError(f"the vocabulary has no tokens for {part[:40]!r}")
        return ids


class OffsetTable:
    """Every token's text in one array of bytes, with the offset where each begins."""

    def __init__(self, texts: dict[int, str], separator: str):
        encoded = [(texts.get(i, "") + separator).encode() if i in texts else b"" for i in range(max(texts) + 1)]
        self._bytes = np.frombuffer(b"".join(encoded), np.uint8)
        self._start = np.concatenate([[0], np.cumsum([len(t) for t in encoded])])
        self._cut = len(separator.encode())

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' texts one after another, in UTF-8."""
        start = self._start[ids]
        length = self._start[ids.astype(np.int64) + 1] - start
        shift = np.repeat(start - np.cumsum(length) + length, length)
        text = self._bytes[shift + np.arange(len(shift))].tobytes()
        return text[:len(text) - self._cut] if text else text


class WordCodec:
    """Encoder and decoder for a tokenizer file that drops white space and marks the ends of words."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix") or spec.get("decoder") or spec.get("post_processor"):
            raise ValueError(f"{path} isn't a byte-pair tokenizer with word ends and a plain decoder")
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self._model = MergeModel(model["vocab"], merges, model["end_of_word_suffix"])
        self._library = load_library(path)
        self._symbols = {b: s for s, b in byte_symbols().items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = {s: np.uint32(i).tobytes() for s, i in special.items()}
        self._find_special = re.compile("|".join(map(re.escape, special))) if special else None
        texts = {i: t for t, i in model["vocab"].items()} | {i: s for s, i in special.items()}
        self._table = OffsetTable(texts, " ")
        self._known: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        """The ids of a stretch without white space, as bytes."""
        if _PLAIN.fullmatch(word):
            parts = [word.lower().encode().decode("latin-1").translate(self._symbols)]
        else:
            text = self._library.normalizer.normalize_str(word)
            parts = [part for part, _ in self._library.pre_tokenizer.pre_tokenize_str(text)]
        return np.array([i for part in parts for i in self._model.encode(part)], np.uint32).tobytes()

    def _plain(self, text: str) -> bytes:
        words = _WORD.findall(text)
        known = self._known
        new = set(words).difference(known)
        if len(known) + len(new) > KNOWN_WORDS:
            known = self._known = {}
            new = set(words)
        found = {w: self._word(w) for w in new}
        known.update((w, ids) for w, ids in found.items() if len(w) <= 64)
        found_long = {w: ids for w, ids in found.items() if len(w) > 64}
        return b"".join([known[w] if w in known else found_long[w] for w in words] if found_long
                        else map(known.__getitem__, words))

    def encode(self, text: str) -> np.ndarray:
        """All ids of ``text``; special strings inside it become their special tokens."""
        parts, at = [], 0
        for special in self._find_special.finditer(text) if self._find_special else ():
            parts += [self._plain(text[at:special.start()]), self._special[special.group()]]
            at = special.end()
        parts.append(self._plain(text[at:]))
        return np.frombuffer(b"".join(parts), np.uint32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The decoded text in UTF-8, special tokens included."""
        return self._table.decode(ids)


@lru_cache(maxsize=2)
def word_codec(path: str) -> WordCodec:
    return WordCodec(path)


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every text.

    Returns one row for each input row, repeated rows included: the id, ``n_tokens``, and
    ``ids`` as little-endian unsigned 32-bit integers.  A null text counts as empty and has no
    ids; a null id stays null.  Other columns are left out, so their names never clash.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = word_codec(tokenizer)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for start, end in balanced_ranges([len(t) for t in texts], BATCH):
                ids = [codec.encode(t) for t in texts[start:end]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:end], pa.array([len(i) for i in ids], pa.int64()),
                     pa.array([i.tobytes() for i in ids], pa.binary())], ["id", "n_tokens", "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
            .mapInArrow(encode, f"id {id_type}, n_tokens bigint, ids binary").withColumnRenamed("id", id_col))


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """What :func:`encode_documents` returned, with the decoded ``text`` as a further column.

    Special tokens are part of the text.  Null ids give a null text.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = word_codec(tokenizer)
        for batch in batches:
            ids = batch.column("ids").to_pylist()
            for start, end in balanced_ranges([len(i or b"") for i in ids], 4 * BATCH):
                texts = [None if i is None else codec.decode(np.frombuffer(i, "<u4")) for i in ids[start:end]]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(start, end - start).columns, pa.array(texts, pa.binary()).cast(pa.string())],
                    [*batch.schema.names, "text"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{types}, text string")

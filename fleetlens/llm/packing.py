"""Packing documents into training sequences with little padding, in their order."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.encoders import id_encoder, load_library
from fleetlens.llm.pieces import segments


@dataclass(frozen=True)
class Packing:
    """How sequences are cut.

    A sequence holds ``length`` tokens at most and is padded to that, unless its own length is
    a power of two.  Costs are in tokens of padding: a cut at the end of a document is free,
    one behind a sentence costs ``sentence_cut``, and any other ``word_cut``.  Such others are
    only offered ``stride`` tokens apart where sentences are longer than that.  ``end_id``
    follows every document.
    """

    length: int = 1024
    sentence_cut: float = 1.0
    word_cut: float = 6.0
    stride: int = 32
    end_id: int = 0


def best_cuts(places: list[int], costs: list[float], length: int) -> list[int]:
    """The places to cut at that cost least, as indexes into ``places``, the first and last included.

    Of all windows that may end at a place, the cheapest begins where the cost so far plus the
    position is lowest.  A queue keeps the candidates for that in rising order, so every place
    enters and leaves it once.  Windows of half and a quarter the length need no padding
    if these are powers of two, and are tried by themselves.
    """
    exact = [n for n in (length // 2, length // 4) if n and n & (n - 1) == 0]
    at = {p: i for i, p in enumerate(places)}
    total, before = [0.0], [0]
    queue, ranks = deque([0]), deque([float(places[0])])
    for j in range(1, len(places)):
        place = places[j]
        while places[queue[0]] < place - length:
            queue.popleft()
            ranks.popleft()
        best, cost = queue[0], ranks[0] + length - place
        for n in exact:
            i = at.get(place - n)
            if i is not None and total[i] < cost:
                best, cost = i, total[i]
        cost += costs[j]
        total.append(cost)
        before.append(best)
        rank = cost + place
        while ranks and ranks[-1] >= rank:
            queue.pop()
            ranks.pop()
        queue.append(j)
        ranks.append(rank)
    cuts = [len(places) - 1]
    while cuts[-1]:
        cuts.append(before[cuts[-1]])
    return cuts[::-1]


class Packer:
    """Packs one stream of documents, a stretch at a time."""

    def __init__(self, tokenizer: str, packing: Packing, stretch: int = 1 << 19):
        self._encode = id_encoder(tokenizer)
        self._packing, self._stretch = packing, stretch
        vocab = load_library(tokenizer).get_vocab(with_added_tokens=True)
        self._ends = np.zeros(max(*vocab.values(), packing.end_id) + 1, bool)
        self._ends[[i for t, i in vocab.items() if t.endswith((".", "!", "?", "Ċ"))]] = True
        self._documents: list[tuple[object, np.ndarray, int]] = []  # key, ids, how many are packed
        self._waiting = 0

    def ids(self, text: str) -> np.ndarray:
        """The ids of ``text``, and the one that ends a document."""
        parts = [np.array(self._encode(part), np.uint32) for part in segments(text, 1 << 20)]
        return np.concatenate([*parts, np.array([self._packing.end_id], np.uint32)])

    def add(self, key: object, text: str) -> Iterator[list[tuple]]:
        """Takes a document, and gives the sequences that are ready."""
        ids = self.ids(text)
        self._documents.append((key, ids, 0))
        self._waiting += len(ids)
        if self._waiting >= self._stretch:
            yield from self.pack(last=False)

    def pack(self, last: bool = True) -> Iterator[list[tuple]]:
        """Sequences of what waits, each a list of (key, ids, start, document's length).

        Unless it is the ``last`` stretch, its last sequence goes on waiting.
        """
        if not self._waiting:
            return
        stream = np.concatenate([ids[done:] for _, ids, done in self._documents])
        document_ends = np.cumsum([len(ids) - done for _, ids, done in self._documents])
        places, costs = self._places(stream, document_ends)
        cuts = [places[i] for i in best_cuts(places, costs, self._packing.length)]
        if not last:
            cuts.pop()
        documents, at = deque(self._documents), 0
        for end in cuts[1:]:
            sequence = []
            while at < end:
                key, ids, done = documents.popleft()
                n = min(end - at, len(ids) - done)
                sequence.append((key, ids[done:done + n], done, len(ids)))
                at += n
                if done + n < len(ids):
                    documents.appendleft((key, ids, done + n))
            yield sequence
        self._documents = list(documents)
        self._waiting -= at

    def _places(self, stream: np.ndarray, document_ends: np.ndarray) -> tuple[list[int], list[float]]:
        """Where the stream may be cut, from 0 to its end, and what each cut costs."""
        cost = np.full(len(stream) + 1, np.inf, np.float32)
        cost[1:][self._ends[stream]] = self._packing.sentence_cut
        cost[document_ends] = 0.0
        cost[0] = 0.0
        known = np.flatnonzero(np.isfinite(cost))
        gaps = np.diff(known)
        for i in np.flatnonzero(gaps > self._packing.stride):
            cost[known[i] + self._packing.stride:known[i + 1]:self._packing.stride] = self._packing.word_cut
        places = np.flatnonzero(np.isfinite(cost))
        return places.tolist(), cost[places].tolist()


def pack_documents(docs: DataFrame, tokenizer: str, packing: Packing = Packing(),
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of all documents, packed into sequences in the order of each input partition.

    Each partition is packed by itself without a shuffle, in stretches of about half a million
    tokens.  Packing again after a failure gives the same sequences if the partition has the
    same rows in the same order, as when it is read from files.

    Returns one row for each piece: the id, ``start`` (how many of its document's tokens come
    before), ``length``, ``ids`` as little-endian unsigned 32-bit integers, ``doc_tokens`` (with
    the end token), ``sequence_id``, and ``offset`` in the sequence.  Each token is in exactly one
    piece.  A null text counts as empty and gives the end token alone; repeated rows are
    separate documents; a null id stays null.  Other columns are left out.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, number, key_type = None, 0, None

        def rows(sequences: Iterator[list[tuple]]) -> Iterator[tuple]:
            nonlocal number
            for sequence in sequences:
                offset = 0
                for key, ids, start, doc_tokens in sequence:
                    yield key, start, len(ids), ids.tobytes(), doc_tokens, number, offset
                    offset += len(ids)
                number += 1

        def table(found: list[tuple]) -> pa.RecordBatch:
            types = [key_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)],
                                              ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            if packer is None and batch.num_rows:
                packer, key_type = Packer(tokenizer, packing), batch.schema.field(0).type
                number = batch.column(2)[0].as_py() << 40
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if found := list(rows(packer.add(key, text or ""))):
                    yield table(found)
        if packer and (found := list(rows(packer.pack()))):
            yield table(found)

    return (docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), F.spark_partition_id().cast("bigint").alias("part"))
            .mapInArrow(pack, f"id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, "
                              "sequence_id bigint, offset bigint")
            .withColumnRenamed("id", id_col))

"""Toxicity by a weighted lexicon that is learned from labelled documents."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters drawn like a Latin letter, and digits and signs written instead of one.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j", "к": "k", "м": "m", "т": "t", "в": "b", "н": "h",
    "α": "a", "ο": "o", "ρ": "p", "ι": "i", "ν": "v", "κ": "k", "τ": "t", "υ": "u",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}


class _Folding(dict):
    """A table for ``str.translate``, filled as characters turn up: letters stay, the rest separates words."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        low = char.lower()
        wide = 0xFF01 <= code <= 0xFF5E
        low = chr(code - 0xFEE0).lower() if wide else low
        self[code] = folded = LOOKALIKES.get(low) or (low if low.isalpha() else "" if char in "​‌‍﻿\xad" else " ")
        return folded


_FOLDING = _Folding()


def fold(text: str) -> str:
    """``text`` in lower case with look-alikes replaced, as words between single blanks."""
    return f" {' '.join(text.translate(_FOLDING).split())} "


@dataclass(frozen=True)
class Training:
    """How a lexicon is learned.

    ``sample`` bounds the documents taken of each label.  An entry is a whole word, or a
    beginning of words with ``stems`` letters; it needs ``support`` toxic documents and odds of
    ``odds`` for toxicity.  A phrase of an entry and a neighbouring word is an exception if it
    has that support among harmless documents and no such odds.  ``entries`` bounds the lexicon.
    """

    sample: int = 10_000
    stems: tuple[int, ...] = (4, 5, 6, 7, 8)
    support: int = 5
    odds: float = 20.0
    entries: int = 20_000


@dataclass(frozen=True)
class Lexicon:
    """Entries and exception phrases with their weights, and the evidence that makes a text toxic.

    An entry begins with a blank; it ends with one if only the whole word counts.
    """

    entries: dict[str, float]
    exceptions: dict[str, float]
    threshold: float = 1.0


class Scorer:
    """Scores texts with a lexicon, in one pass over each text."""

    def __init__(self, lexicon: Lexicon):
        self._half = lexicon.threshold
        self._automaton = ahocorasick.Automaton()
        for phrase, weight in [*lexicon.entries.items(), *lexicon.exceptions.items()]:
            self._automaton.add_word(phrase, weight)
        if len(self._automaton):
            self._automaton.make_automaton()

    def evidence(self, text: str) -> float:
        """The weights found, by the fourth root of the number of words: long texts match more by chance."""
        words = fold(text)
        if not len(self._automaton):
            return 0.0
        total = sum(weight for _, weight in self._automaton.iter(words))
        return max(0.0, total) / max(1, words.count(" ") - 1) ** 0.25

    def score(self, text: str) -> float:
        """From 0 to 1, and 0.5 where the evidence reaches the lexicon's threshold."""
        found = self.evidence(text)
        return found / (found + self._half)


def _entries(words: set[str], stems: tuple[int, ...]) -> set[str]:
    """The entries that a document with these words could give the lexicon."""
    return {f" {w} " for w in words if len(w) > 2} | {f" {w[:n]}" for w in words for n in stems if len(w) >= n}


def _count(texts: DataFrame, features, label_col: str) -> DataFrame:
    """For each feature, how many toxic and harmless documents have it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of = Counter(), Counter()
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
                of[label].update(features(fold(text or "")))
            keys = list(of[0] | of[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), *(pa.array([c[k] for k in keys], pa.int64()) for c in of[::-1])],
                ["feature", "toxic", "harmless"])

    return (texts.select("text", F.col(label_col).cast("int").alias("label"))
            .mapInArrow(count, "feature string, toxic bigint, harmless bigint")
            .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless")))


def learn_lexicon(docs: DataFrame, labels: DataFrame, training: Training = Training(),
                  id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Lexicon:
    """Learns which words mark toxic documents, from a bounded sample of labelled ones.

    The sample takes the documents with the lowest hash of their id.  An entry weighs the
    logarithm of its odds, with shares of documents smoothed by half a document.  Of entries
    that begin alike only the shortest stays.  The threshold is the one that tells most sampled
    documents apart.  Without labels of both kinds the lexicon is empty and every score is 0.
    """
    known = labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    picked = [known.filter(F.col("label") == kind).orderBy(F.xxhash64("id"), "id").limit(training.sample) for kind in (0, 1)]
    sample = F.broadcast(picked[0].unionByName(picked[1]))  # at most twice the bound
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(sample, "id").persist()
    try:
        n = dict(texts.groupBy("label").count().collect())
        if len(n) < 2:
            return Lexicon({}, {})

        def odds(row) -> float:
            return (row.toxic + 0.5) / (n[1] + 1) / ((row.harmless + 0.5) / (n[0] + 1))

        stems = training.stems
        found = (_count(texts, lambda t: _entries(set(t.split()), stems), "label")
                 .filter((F.col("toxic") >= training.support)
                         & ((F.col("toxic") + 0.5) * (n[0] + 1) >= training.odds * (n[1] + 1) * (F.col("harmless") + 0.5)))
                 .orderBy(F.desc("toxic"), "feature").limit(training.entries).collect())
        entries: dict[str, float] = {}
        for row in sorted(found, key=lambda r: (len(r.feature), r.feature)):
            if not any(row.feature[:i] in entries for i in range(2, len(row.feature))):
                entries[row.feature] = math.log(odds(row))
        exceptions = {}
        if entries:
            phrases = _count(texts, lambda t: _phrases(t, entries), "label").filter(F.col("harmless") >= training.support)
            exceptions = {r.feature: -_weight(r.feature, entries)
                          for r in phrases.orderBy(F.desc("harmless"), "feature").limit(training.entries).collect()
                          if odds(r) < 1}
        return Lexicon(entries, exceptions, _threshold(texts, Lexicon(entries, exceptions)))
    finally:
        texts.unpersist()


def _weight(phrase: str, entries: dict[str, float]) -> float:
    """What the entries find in a phrase."""
    return sum(w for e, w in entries.items() if e in phrase)


def _phrases(text: str, entries: dict[str, float]) -> set[str]:
    """Entries with the word before or after them."""
    words = text.split()
    longest = max(map(len, entries))
    hit = lambda w: any(f" {w} "[:i] in entries for i in range(2, min(len(w) + 2, longest) + 1))
    at = [i for i, w in enumerate(words) if hit(w)]
    return {f" {words[i - 1]} {words[i]} " for i in at if i} | {f" {words[i]} {words[i + 1]} " for i in at if i + 1 < len(words)}


def _threshold(texts: DataFrame, lexicon: Lexicon) -> float:
    """The evidence from which on most sampled documents are toxic, halfway to the next lower one."""
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(lexicon)
        for batch in batches:
            found = [scorer.evidence(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64()), batch.column("label")], ["found", "label"])

    rows = sorted(texts.select("text", "label").mapInArrow(measure, "found double, label int").collect(), reverse=True)
    best = right = 0
    threshold = 1.0
    for i, (found, label) in enumerate(rows):
        right += 1 if label else -1
        below = rows[i + 1][0] if i + 1 < len(rows) else 0.0
        if right > best and found > below:
            best, threshold = right, (found + below) / 2
    return threshold


def toxicity(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How toxic every text is by ``lexicon``.

    Returns one row for each input row, repeated rows included: the id, ``score`` from 0 to 1,
    and ``predicted``, which is 1 from a score of 0.5 on.  Null and empty texts score 0; a null
    id stays null.  Other columns are left out, so their names never clash.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(lexicon)
        for batch in batches:
            scores = [scorer.score(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array([int(s >= 0.5) for s in scores], pa.int32())],
                ["id", "score", "predicted"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
            .mapInArrow(score, f"id {id_type}, score double, predicted int").withColumnRenamed("id", id_col))


def keep_harmless(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores 0.5 or more; columns and null texts stay."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(lexicon)
        for batch in batches:
            yield batch.filter(pa.array([scorer.score(t or "") < 0.5 for t in batch.column(text_col).to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)

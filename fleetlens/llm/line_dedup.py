"""Removing passages that an earlier document already has, line by line."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import stored

#: Words that a common block needs to be removed.
LEAST_WORDS = 10


def alignments(places: list[int]) -> list[list[int]]:
    """Indexes of ``places`` dealt into as few rising series as possible, as in a game of patience.

    Each place goes on the series whose last one is the nearest before it.
    """
    ends: list[int] = []
    series: list[list[int]] = []
    for i, place in enumerate(places):
        at = bisect_left(ends, place) - 1
        if at < 0:
            ends.insert(0, place)
            series.insert(0, [i])
        else:
            ends[at] = place
            series[at].append(i)
    return series


def passages(text: str, least_words: int = LEAST_WORDS) -> Iterator[tuple[int, int, int, int]]:
    """The shortest runs of a text's lines that have enough words together.

    Each comes as its hash, its place among the lines that aren't blank, and the numbers of its
    first and last line among all.  From every line on and up to every line there is one run, the
    shortest; together they cover any longer passage, wherever it starts and ends.
    """
    numbers, hashes, words = [], [], []
    first = total = 0
    for number, line in enumerate(text.split("\n")):
        if line := line.strip(" "):
            numbers.append(number)
            hashes.append(xxhash.xxh3_64_digest(line.encode()))
            words.append(line.count(" ") + 1)
            total += words[-1]
            starts = []
            while total >= least_words:
                starts.append(first)
                total -= words[first]
                first += 1
            for start in starts or ([first - 1] if first else []):
                yield xxhash.xxh3_64_intdigest(b"".join(hashes[start:])) - 2**63, start, numbers[start], number


def common_lines(runs: list[tuple[int, int, int, int, int]]) -> list[int]:
    """Which lines of a document it has in common with earlier ones.

    ``runs`` are those that an earlier document has too: place, first and last line, the first
    document that has it, and its place there.  The document is aligned with each of these by the
    runs that stand in the same order in both, and the aligned blocks go.  Passages that stand in
    another order make a further alignment.
    """
    by_document: dict[int, list[tuple[int, int, int]]] = {}
    for _, first, last, document, there in sorted(runs):
        by_document.setdefault(document, []).append((there, first, last))
    removed: set[int] = set()
    for own in by_document.values():
        for aligned in alignments([there for there, *_ in own]):
            for _, first, last in map(own.__getitem__, aligned):
                removed.update(range(first, last + 1))
    return sorted(removed)


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                least_words: int = LEAST_WORDS, drop_emptied: bool = False) -> DataFrame:
    """``docs`` without the passages that a document with a smaller id already has.

    A passage is a run of whole lines with ``least_words`` or more together.  Each one leads to the
    first document that has it, so a passage in a third of all documents adds one row for each of
    them and never a pair of two.  Only hashes and numbers of lines are joined; a document is
    aligned with those that its passages lead to in one task, which needs none of the texts.

    Rows and columns stay as they are, except for the lines removed.  With ``drop_emptied``,
    documents that have no word left are removed too.  Lines are compared without blanks around
    them; blank ones don't count, and go only with the passage around them.  Repeated rows count as one document and are treated
    alike; of different texts with one id, that with the smaller hash is earlier.  Null ids and
    texts stay as they are.
    """
    text = F.col("row")[text_col]
    rows = docs.select(F.struct("*").alias("row")).select("row", F.col("row")[id_col].alias("id"), F.xxhash64(text).alias("version"))
    id_type = docs.schema[id_col].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [list(passages(t, least_words)) for t in part.column("text").to_pylist()]
                at = pa.array([i for i, own in enumerate(found) for _ in own], pa.int32())
                columns = list(zip(*(x for own in found for x in own))) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(at), part.column("version").take(at), pa.array(columns[0], pa.int64()),
                     *(pa.array(c, pa.int32()) for c in columns[1:])], ["id", "version", "hash", "place", "line", "last_line"])

    lines = (rows.filter("id is not null").select("id", "version", text.alias("text")).filter("text is not null")
             .mapInArrow(split, f"id {id_type}, version bigint, hash bigint, place int, line int, last_line int"))
    document = F.struct("id", "version")
    firsts = stored(lines.groupBy("hash").agg(F.min(F.struct("id", "version", "place")).alias("first"), F.max(document).alias("last"))
                    .filter("first.id <> last.id or first.version <> last.version")
                    .select("hash", F.col("first.id").alias("first_id"), F.col("first.version").alias("first_version"),
                            F.col("first.place").alias("there")), "lines")
    found = (lines.join(firsts, "hash").filter("id <> first_id or version <> first_version")
             .groupBy("id", "version")
             .agg(F.collect_list(F.struct("place", "line", "last_line", F.xxhash64("first_id", "first_version").alias("document"), "there")).alias("lines")))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gone = []
            for lines in batch.column("lines").to_pylist():
                removed = set(common_lines([tuple(x.values()) for x in lines]))
                gone.append([i in removed for i in range(max(removed) + 1)] if removed else None)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("version"), pa.array(gone, pa.list_(pa.bool_()))],
                                             ["id", "version", "gone"])

    removed = found.mapInArrow(align, f"id {id_type}, version bigint, gone array<boolean>").filter("gone is not null")
    kept = F.array_join(F.filter(F.split(text, "\n", -1), lambda x, i: ~F.coalesce(F.get("gone", i), F.lit(False))), "\n")
    result = rows.join(removed, ["id", "version"], "left").select("row", "gone", F.when(F.col("gone").isNull(), text).otherwise(kept).alias("kept"))
    if drop_emptied:
        result = result.filter("gone is null or kept rlike '[^ \\n]'")
    return result.select(*(F.col("kept").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))

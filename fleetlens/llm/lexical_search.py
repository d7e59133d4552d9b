"""Exact ranked search by words: the documents that match a text best."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.ball_tree import BallTree, Best
from fleetlens.llm.components import stored
from fleetlens.llm.terms import terms

#: Texts searched for in one pass over the documents: so many, and so many different terms.
QUERIES, QUERY_TERMS = 1024, 1 << 16

#: Documents of one tree, and terms of its documents.
TREE_DOCS, TREE_TERMS = 1 << 14, 1 << 22


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple[object, dict[bytes, int]]]]:
    """The different queries as (id, count of each term), in blocks that fit in every task."""
    block, known = [], set()
    for row in queries.distinct().toLocalIterator():
        counts: dict[bytes, int] = {}
        for piece in terms(row["text"]):
            for term in piece:
                counts[term] = counts.get(term, 0) + 1
        if block and (len(block) == QUERIES or len(known | counts.keys()) > QUERY_TERMS):
            yield block
            block, known = [], set()
        block.append((row["id"], counts))
        known |= counts.keys()
    if block:
        yield block


def _count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Every document's number of terms, with the counts of those that ``numbers`` knows (numbered from 1)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, found = [], [np.array([], np.int64)]
            for i, text in enumerate(batch.column("text").to_pylist()):
                total = 0
                for piece in terms(text):
                    total += len(piece)
                    known = np.fromiter(filter(None, map(numbers.get, piece)), np.int64)
                    found.append(known - 1 + i * len(numbers))
                totals.append(total)
            keys, counts = np.unique(np.concatenate(found), return_counts=True)
            ends = pa.array(np.searchsorted(keys, np.arange(len(totals) + 1) * len(numbers)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(a, pa.int32())) for a in (keys % max(1, len(numbers)), counts)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(totals, pa.int64()), *lists], ["id", "n", "terms", "counts"])

    return docs.mapInArrow(count, "id bigint, n bigint, terms array<int>, counts array<int>")


def _trees(batches: Iterator[pa.RecordBatch], n_docs: int, n_terms: int, weights: np.ndarray) -> Iterator[BallTree]:
    """Trees over the documents of a partition, each over as many as memory easily holds."""
    def tree(rows: list[pa.RecordBatch]) -> BallTree:
        table = pa.Table.from_batches(rows)
        sizes = np.diff(np.concatenate([[0], np.cumsum(table["terms"].combine_chunks().value_lengths())]))
        lengths = [75 + 25 * n * n_docs // n_terms for n in table["n"].to_pylist()]  # beyond 64 bits on the way
        own, counts = (table[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        values = 1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(np.array(lengths, np.int64), sizes))
        return BallTree(table["id"].to_numpy().copy(), sizes.astype(np.int64), own, values, weights)

    rows, n, size = [], 0, 0
    for batch in batches:
        lengths = np.cumsum(batch.column("terms").value_lengths().to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = int(lengths[start - 1]) if start else 0
            end = min(start + TREE_DOCS - n, int(np.searchsorted(lengths, before + TREE_TERMS - size)) + 1, batch.num_rows)
            rows.append(batch.slice(start, end - start))
            n, size, start = n + end - start, size + int(lengths[end - 1]) - before, end
            if n >= TREE_DOCS or size >= TREE_TERMS:
                yield tree(rows)
                rows, n, size = [], 0, 0
    if rows:
        yield tree(rows)


def _search_block(block: list[tuple[object, dict[bytes, int]]], docs: DataFrame, k: int) -> DataFrame | None:
    """The best documents of a block of queries, numbered from 0; None if no document has a term."""
    numbers = {term: i for i, term in enumerate(sorted({t for _, counts in block for t in counts}), 1)}
    counted = stored(_count_terms(docs, numbers), "terms")
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    if not n_docs:
        return None
    weights = np.full(len(numbers), math.floor(1000 * math.log(2 * n_docs + 2)), np.int64)
    for term, with_term in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * with_term + 1)))
    wanted = [(np.array([numbers[t] - 1 for t in counts], np.int64), np.array(list(counts.values()), np.int64)) for _, counts in block]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best.none(k) for _ in wanted]
        for tree in _trees(batches, n_docs, n_terms, weights):
            for (own, counts), found in zip(wanted, best):
                query = np.zeros(len(weights), np.int64)
                query[own] = counts
                tree.search(query, weights, found)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(best)), [len(b.ids) for b in best])),
                                          pa.array(np.concatenate([b.ids for b in best])), pa.array(np.concatenate([b.scores for b in best]))],
                                         ["query", "id", "score"])

    found = (counted.filter(F.col("id").isNotNull() & (F.size("terms") > 0))
             .mapInArrow(search, "query bigint, id bigint, score bigint"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def search(queries: DataFrame, docs: DataFrame, k: int = 20, query_id: str = "item_id", id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """The ``k`` documents that match each query text best, with ranks from 1 and scores.

    A term weighs the more, the fewer documents have it; a document's repeats of it count less and
    less, and the less so the longer the document is.  All sums are in whole numbers, so results are
    exact: they don't depend on how documents are spread.  Each task builds trees over its own
    documents and sends on at most ``k`` of them a query.  Queries are taken in blocks of 1,024,
    with a pass over the documents for each block.

    Only scores above 0 count, and equal ones go by ascending id.  Null or empty texts have no
    terms, so such queries find nothing.  Equal query rows count once, and different texts with one
    id are ranked apart.  Repeated documents each take a rank; those with a null id count for the
    weights but are never found.  If either table is empty, so is the result.  Other columns
    are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].cast("binary").alias("text"))
    asked = queries.select(queries[query_id].alias("id"), queries[text_col].cast("binary").alias("text"))
    kind = asked.schema["id"].dataType.simpleString()
    results = [spark.createDataFrame([], f"{query_id} {kind}, rank int, {id_col} bigint, score bigint")]
    for block in _query_blocks(asked):
        found = _search_block(block, texts, k)
        if found is not None:
            names = spark.createDataFrame([(i, query) for i, (query, _) in enumerate(block)], f"query bigint, own_id {kind}")
            results.append(found.join(names, "query").select(F.col("own_id").alias(query_id), "rank", F.col("id").alias(id_col), "score"))
    return reduce(DataFrame.union, results)

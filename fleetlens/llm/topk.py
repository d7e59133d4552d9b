"""Exact top-k search by inner product over a bit-sliced index."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one index block, and queries that meet a block in one task.
BLOCK_ROWS, QUERY_ROWS = 65_536, 512

#: Scores that are possible stay below this, which leaves room for the sums on the way in 64 bits.
LARGEST = 1 << 60

_INDEX = "block int, ids binary, low binary, bits binary, slices binary"


def quantise(vector: Column, scale: float) -> Column:
    """``floor(scale * x)`` of every component, as integers."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))


def _usable(df: DataFrame, id_col: str, vector_col: str, scale: float) -> DataFrame:
    """Rows with an id and only finite components, as (id, v), with the largest and the summed size of the components."""
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    sizes = F.transform(vector_col, lambda x: F.abs(x.cast("double")) * F.lit(float(scale)) + 1)
    return (df.filter(F.col(id_col).isNotNull() & finite)
            .select(F.col(id_col).cast("bigint").alias("id"), quantise(F.col(vector_col), scale).alias("v"),
                    F.array_max(sizes).alias("largest"), F.aggregate(sizes, F.lit(0.0), lambda a, x: a + x).alias("total")))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order and their vectors; shorter vectors end in zeros, a repeated id keeps its smallest vector."""
    rows = sorted(zip(table["id"].to_pylist(), table["v"].to_pylist(), strict=True))
    rows = [r for i, r in enumerate(rows) if i == 0 or rows[i - 1][0] != r[0]]
    width = max((len(v) for _, v in rows), default=0)
    matrix = np.zeros((len(rows), width), np.int64)
    for line, (_, v) in zip(matrix, rows, strict=True):
        line[:len(v)] = v
    return np.array([i for i, _ in rows], np.int64), matrix


def _packed(bits: np.ndarray) -> np.ndarray:
    """Truth values as a bitmap of 64-bit words, the first value in the lowest bit."""
    whole = np.zeros(-len(bits) % 64 + len(bits), bool)
    whole[:len(bits)] = bits
    return np.packbits(whole, bitorder="little").view("<u8")


def _index_block(key: tuple, table: pa.Table) -> pa.Table:
    """The bit slices of every attribute of a block, each counted from the block's lowest value."""
    ids, matrix = _matrix(table)
    low = matrix.min(axis=0)
    above = matrix - low
    bits = np.array([int(x).bit_length() for x in above.max(axis=0)], np.uint8)
    slices = [_packed((above[:, d] >> b) & 1 == 1) for d, n in enumerate(bits) for b in range(n)]
    return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "ids": [ids.tobytes()], "low": [low.tobytes()],
                     "bits": [bits.tobytes()], "slices": [b"".join(s.tobytes() for s in slices)]})


class SlicedBlock:
    """One block of the index, answering queries with bitmap arithmetic."""

    def __init__(self, ids: bytes, low: bytes, bits: bytes, slices: bytes):
        self.ids = np.frombuffer(ids, np.int64)
        self._low = np.frombuffer(low, np.int64)
        words = -(-len(self.ids) // 64)
        planes = np.frombuffer(slices, "<u8").reshape(-1, words)
        ends = np.cumsum(np.frombuffer(bits, np.uint8), dtype=np.int64)
        self._slices = [planes[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        self._inverse = [~s for s in self._slices]
        self._rows = _packed(np.ones(len(self.ids), bool))

    def _total(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """The slices of every row's score, and what has to be added to them.

        A weight adds each attribute's slices once for every set bit, moved up by that bit; a
        negative weight adds the inverted slices.  Three bitmaps of one rank become a sum and
        a carry until one is left.
        """
        base, ranks = 0, {}
        for q, low, plain, inverse in zip(query.tolist(), self._low.tolist(), self._slices, self._inverse):
            base += q * low - (-q * ((1 << len(plain)) - 1) if q < 0 else 0)
            weight = abs(q)
            for shift in range(weight.bit_length()):
                if weight >> shift & 1:
                    for b, bitmap in enumerate(plain if q > 0 else inverse, shift):
                        ranks.setdefault(b, []).append(bitmap)
        total, rank, zero = [], 0, np.zeros_like(self._rows)
        while ranks:
            same, carries = ranks.pop(rank, []), []
            while len(same) > 2:
                a, b, c = same.pop(), same.pop(), same.pop()
                half = a ^ b
                same.append(half ^ c)
                carries.append((a & b) | (half & c))
            if len(same) == 2:
                a, b = same
                same = [a ^ b]
                carries.append(a & b)
            if carries:
                ranks.setdefault(rank + 1, []).extend(carries)
            total.append(same[0] if same else zero)
            rank += 1
        return total, base

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows without the query's own, ties to smaller ids; in no order."""
        width = len(self._slices)
        query = np.pad(query[:width], (0, max(0, width - len(query))))
        total, base = self._total(query)
        open_rows, chosen, wanted = self._rows.copy(), np.zeros_like(self._rows), k
        own = np.searchsorted(self.ids, query_id)
        if own < len(self.ids) and self.ids[own] == query_id:
            open_rows[own // 64] &= ~np.uint64(1 << int(own % 64))
        for bitmap in reversed(total):
            high = open_rows & bitmap
            n = int(np.bitwise_count(high).sum())
            if n > wanted:
                open_rows = high
            else:
                chosen |= high
                wanted -= n
                open_rows = open_rows & ~bitmap
        at = np.flatnonzero(np.unpackbits(chosen.view(np.uint8), bitorder="little"))
        if wanted:  # rows with the same score, in the order of their ids
            at = np.concatenate([at, np.flatnonzero(np.unpackbits(open_rows.view(np.uint8), bitorder="little"))[:wanted]])
        scores = np.full(len(at), base, np.int64)
        for rank, bitmap in enumerate(total):
            scores += (bitmap[at // 64] >> (at % 64).astype(np.uint64) & np.uint64(1)).astype(np.int64) << rank
        return self.ids[at], scores


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 20, scale: float = 64.0,
          id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` vectors with the highest inner product of quantised components.

    Every vector is in exactly one index block of about 65,536 rows.  The bit slices of its
    attributes are added up as bitmaps, and the best rows are picked from the most significant
    slice downward.  A task compares one block with about 512 queries, so its memory has a
    bound whatever the size of either table, and each block sends on at most ``k`` rows a query.

    Returns ``query_id``, ``rank`` from 1, the vector's id as ``id_col``, and ``score``.  Ties go
    to smaller ids, and a query never finds its own id.  Rows take no part if the id or vector
    is null, or a component is null or not finite.  Components so large that a score could leave 64
    bits are an error.  Of rows that repeat an id, the one with the smallest vector counts.  Shorter vectors end in zeros.  If
    either table is empty, so is the result.  Other columns are ignored.
    """
    rows = _usable(vectors, id_col, vector_col, scale)
    wanted = _usable(queries, id_col, vector_col, scale)
    asked = wanted.groupBy("id").agg(F.min("v").alias("v"))
    n_rows, largest = rows.agg(F.count("*"), F.max("largest")).first()
    total = wanted.agg(F.max("total")).first()[0]
    if largest and total and max(largest, total, largest * total) >= LARGEST:
        raise ValueError(f"scores could leave 64 bits: components reach {largest:g} after scaling, and a query's sum {total:g}")
    rows = rows.select("id", "v")
    n_blocks = max(1, math.ceil(n_rows / BLOCK_ROWS))
    n_groups = max(1, math.ceil(asked.count() / QUERY_ROWS))
    index = (rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int"))
             .groupBy("block").applyInArrow(_index_block, _INDEX))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if block.num_rows and asked.num_rows:
            sliced = SlicedBlock(*(block[c][0].as_py() for c in ("ids", "low", "bits", "slices")))
            found = [(i, *sliced.search(i, np.array(v, np.int64), k))
                     for i, v in zip(asked["id"].to_pylist(), asked["v"].to_pylist(), strict=True)]
        join = lambda parts: np.concatenate([np.array([], np.int64), *parts])
        return pa.table({"query_id": join([np.full(len(ids), i) for i, ids, _ in found]),
                         "id": join([ids for _, ids, _ in found]), "score": join([s for _, _, s in found])})

    found = (index.withColumn("part", every(n_groups)).groupBy("block", "part")
             .cogroup(asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(n_groups)).cast("int"))
                      .withColumn("block", every(n_blocks)).groupBy("block", "part"))
             .applyInArrow(search, "query_id bigint, id bigint, score bigint"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))

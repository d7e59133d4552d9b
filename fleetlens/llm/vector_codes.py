"""Vectors compressed to one byte for each part, by codebooks learned from all of them.

Every part of a vector is replaced by the nearest entry of that part's codebook.  The nearest
entry is found by Orchard's method: each entry has a list of the others, nearest first, and a
search walks the list of its best entry so far until the entries there are too far to win.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors searched at a time, and neighbours that a search looks at in one step.
BLOCK, STEP = 2048, 16


class Codebook:
    """Entries that answer which of them is nearest to a part, exactly."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        gaps = ((entries[:, None] - entries) ** 2).sum(axis=2)
        self._near = np.argsort(gaps, axis=1, kind="stable")
        self._gaps = np.take_along_axis(gaps, self._near, axis=1)
        self._starts = np.arange(0, len(entries), 16)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each part's nearest entry, ties to the lower index, and its squared distance.

        An entry further than twice the current distance from the best entry can't be nearer.
        With squared distances that is four times, and entries just at the limit may tie.
        """
        best, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
        for at in range(0, len(parts), BLOCK):
            best[at:at + BLOCK], distance[at:at + BLOCK] = self._search(parts[at:at + BLOCK])
        return best, distance

    def _search(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = ((parts[:, None] - self.entries[self._starts]) ** 2).sum(axis=2)
        best, distance = self._starts[first.argmin(axis=1)], first.min(axis=1)
        visited = np.zeros((len(parts), len(self.entries)), bool)
        visited[:, self._starts] = True
        place, still = np.zeros(len(parts), np.int64), np.arange(len(parts))
        while len(still):
            columns = place[still, None] + np.arange(STEP)
            inside = columns < len(self.entries)
            columns = np.minimum(columns, len(self.entries) - 1)
            near = self._near[best[still, None], columns]
            inside &= self._gaps[best[still, None], columns] <= 4 * distance[still, None]
            new = inside & ~visited[still[:, None], near]
            visited[still[:, None], near] |= inside
            apart = self.entries[near]
            apart -= parts[still, None]
            found = np.where(new, np.einsum("nsp,nsp->ns", apart, apart), np.iinfo(np.int64).max)
            lowest = found.min(axis=1)
            entry = np.where(found == lowest[:, None], near, len(self.entries)).min(axis=1)
            better = (lowest < distance[still]) | (lowest == distance[still]) & (entry < best[still])
            place[still] += STEP
            jump = still[better]
            best[jump], distance[jump], place[jump] = entry[better], lowest[better], 0
            still = still[better | inside.all(axis=1)]
        return best, distance


def _parts(vectors: pa.Array, scale: float, n_parts: int, width: int) -> np.ndarray:
    """``floor(scale * x)`` of all components as (part, vector, place); shorter vectors end in zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    whole = np.zeros((len(vectors), n_parts * width), np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole[np.arange(n_parts * width) < lengths[:, None]] = np.floor(values * scale)
    return whole.reshape(len(vectors), n_parts, width).swapaxes(0, 1)


def _learn(rows: DataFrame, codebooks: np.ndarray, scale: float) -> np.ndarray:
    """The codebooks with every used entry moved to the mean of the parts it is nearest to, rounded down."""
    n_parts, n_entries, width = codebooks.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(c) for c in codebooks]
        sums = np.zeros((n_parts, n_entries, width + 1), np.int64)  # the last place counts
        for batch in batches:
            for book, parts, own in zip(books, _parts(batch.column("v"), scale, n_parts, width), sums):
                nearest = book.nearest(parts)[0]
                np.add.at(own[:, :width], nearest, parts)
                own[:, width] += np.bincount(nearest, minlength=n_entries)
        flat = sums.ravel()
        used = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[used])], ["place", "total"])

    sums = np.zeros(n_parts * n_entries * (width + 1), np.int64)
    for place, total in rows.select("v").mapInArrow(totals, "place bigint, total bigint").groupBy("place").agg(F.sum("total")).collect():
        sums[place] = total
    sums = sums.reshape(n_parts, n_entries, width + 1)
    counts = sums[:, :, width:]
    return np.where(counts > 0, sums[:, :, :width] // np.maximum(counts, 1), codebooks)


def compress(vectors: DataFrame, n_parts: int = 4, n_entries: int = 256, rounds: int = 4, scale: float = 1024.0,
             id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = ()) -> tuple[DataFrame, np.ndarray]:
    """Each vector's code, one byte a part, with the codebooks (part, entry, place) to read it by.

    Components count as ``floor(scale * x)``.  A codebook starts as the parts of the vectors with
    the smallest ids.  Every round assigns all parts to their nearest entries and moves these to
    the mean of their parts.  Sums are added up in the tasks and then by Spark, so only the
    codebooks ever reach its driver, and all of it is exact in whole numbers.

    Returns the id, the columns named in ``keep``, ``code`` and ``error``, the squared distance from
    the vector to what its code stands for.  Vectors that are null, or hold null or non-finite
    components, are left out.  Repeated rows all stay and all count.  Shorter vectors end in zeros.
    With fewer vectors than entries, the codebooks are smaller.  An empty table gives an empty
    result and empty codebooks.  Components so large that a distance could leave 64 bits are an
    error.  Other columns are ignored.
    """
    if n_entries > 256:
        raise ValueError("a byte tells only 256 entries apart")
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.filter(finite).select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"), F.struct(*keep).alias("kept") if keep else F.lit(0).alias("kept"))
    longest, largest = rows.agg(F.max(F.size("v")), F.max(F.array_max(F.transform("v", lambda x: F.abs(x.cast("double")))))).first()
    width = -(-(longest or 0) // n_parts)
    if largest and 4 * width * (2 * (largest * scale + 1)) ** 2 >= 2**63:
        raise ValueError(f"distances could leave 64 bits: components reach {largest:g}, times {scale:g}")
    first = rows.select("id", "v").orderBy(F.asc_nulls_last("id"), "v").limit(n_entries).collect()
    start = pa.array([list(r["v"]) for r in first], pa.list_(pa.float64()))
    codebooks = _parts(start, scale, n_parts, width)
    for _ in range(rounds if first else 0):
        codebooks = _learn(rows, codebooks, scale)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(c) for c in codebooks]
        for batch in batches:
            found = [book.nearest(parts) for book, parts in zip(books, _parts(batch.column("v"), scale, n_parts, width))]
            codes = np.stack([nearest for nearest, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("kept"), pa.array([c.tobytes() for c in codes], pa.binary()),
                                              pa.array(sum(distance for _, distance in found), pa.int64())], ["id", "kept", "code", "error"])

    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    codes = rows.mapInArrow(encode, f"id {types['id']}, kept {types['kept']}, code binary, error bigint")
    return codes.select(F.col("id").alias(id_col), *(F.col("kept")[c].alias(c) for c in keep), "code", "error"), codebooks


def with_group_total(rows: DataFrame, group: str, value: str, name: str, spread: int = 32) -> DataFrame:
    """``rows`` with the sum of ``value`` over their ``group`` as ``name``; null groups count as one.

    The sums are repeated ``spread`` times, so the rows of a large group meet them in many tasks.
    """
    totals = (rows.groupBy(F.col(group).alias("own_group")).agg(F.sum(value).alias(name))
              .withColumn("own_share", F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))))
    shared = rows.withColumn("share", F.pmod(F.xxhash64(*rows.columns), F.lit(spread)).cast("int"))
    same = shared[group].eqNullSafe(totals["own_group"]) & (shared["share"] == totals["own_share"])
    return shared.join(totals, same).select(*rows.columns, name)

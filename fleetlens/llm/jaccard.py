"""Groups of documents that share most of their five-word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.components import components, stored
from fleetlens.llm.shingles import Shingler
from fleetlens.llm.signature_tree import SignatureTree, alike, folded, may_be_alike, signature, width

#: Cells of the table that tells how common shingles are, and how many are added up at a time: powers of two.
#: The table takes a byte for each cell, 4 MB on every executor.
CELLS, ADDED = 1 << 22, 1 << 16

#: Sets compared in one task, and in one that several small keys share.
TASK_SETS, SHARED_SETS = 4096, 512

#: Bits of the filter that tells which texts are needed, a power of two.  It takes 4 MB on every executor.
FILTER_BITS = 1 << 25

#: Tells the same shingle apart in different size classes.
_CLASS = np.uint64(xxhash.xxh64_intdigest(b"size class") | 1)

#: Shingles counted at a time, and keys passed on at a time.
COUNTED, PASSED = 1 << 21, 1 << 17


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(CELLS - 1)).view(np.int64)


def common_shingles(docs: DataFrame) -> np.ndarray:
    """How common shingles are: a number from 0 to 255 for each cell of a table of fixed size.

    A shingle's last bits are its cell.  The number grows with the logarithm of how often shingles of
    the cell occur in all documents.  A rare shingle may share its cell with a common one.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, times, block, size = Shingler(), np.zeros(CELLS, np.int64), [], 0

        def add() -> None:
            times[:] += np.bincount(_cells(np.concatenate(block)), minlength=CELLS)

        for batch in batches:
            for text in batch.column(0).to_pylist():
                block.append(shingler(text))
                size += len(block[-1])
                if size >= COUNTED:
                    add()
                    block, size = [], 0
        if block:
            add()
        if times.any():
            # most numbers are small, so bytes of the same rank are kept together and compressed
            parts = [pa.compress(part.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True) for part in times.reshape(-1, ADDED)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["part", "times"])

    def total(table: pa.Table) -> pa.Table:
        times = np.zeros(ADDED, np.int64)
        for part in table["times"]:
            ranks = np.frombuffer(pa.decompress(part.as_buffer(), times.nbytes, "zstd"), np.uint8)
            times += ranks.reshape(8, -1).T.copy().view(np.int64)[:, 0]
        common = np.minimum(6 * np.log2(times + 1), 255).astype(np.uint8)
        return pa.table({"part": table["part"][:1], "common": pa.array([common.tobytes()], pa.binary())})

    found = (docs.select("text").mapInArrow(count, "part int, times binary")
             .groupBy("part").applyInArrow(total, "part int, common binary"))
    common = np.zeros((CELLS // ADDED, ADDED), np.uint8)
    for part, numbers in found.toLocalIterator():
        common[part] = np.frombuffer(numbers, np.uint8)
    return common.ravel()


def _node(shingles: np.ndarray) -> int | None:
    """One number for a set, null for the empty one."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63 if len(shingles) else None


def _band(sizes: np.ndarray | int, percent: int) -> np.ndarray:
    """The size class of sets; alike ones are in the same or in neighbouring classes."""
    return np.floor(np.log(np.maximum(sizes, 1)) / np.log(100 / percent)).astype(np.int64)


def _keys(ordered: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set, so that two sets that are alike have one in common: a shingle and a size class.

    Alike sets have one of their first few shingles in common.  The later the first common one
    stands in a set, the fewer others can follow, and the smaller the other set must be.  The two
    meet in the class of the larger one.
    """
    n = len(ordered)
    first = ordered[:n + percent * n // -100 + 1 if n else 0]
    largest = (n - np.arange(len(first))) * (100 + percent) // percent - n
    own = _band(n, percent)
    larger = first[_band(largest, percent) > own]
    return np.concatenate([first + np.uint64(own) * _CLASS, larger + np.uint64(own + 1) * _CLASS])


def _signed(docs: DataFrame) -> DataFrame:
    """Each document's number of shingles, the hash of its set, and its signature."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            sets = [shingler(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(map(len, sets), pa.int64()), pa.array(map(_node, sets), pa.int64()),
                 pa.array([signature(s, width(len(s))).tobytes() if len(s) else b"" for s in sets], pa.binary())],
                ["id", "n_shingles", "node", "bits"])

    return docs.mapInArrow(sign, "id bigint, n_shingles bigint, node bigint, bits binary")


def _keyed(docs: DataFrame, percent: int, common: np.ndarray) -> DataFrame:
    """A row for each key of each document, with the hash of its set.

    The shingles of all documents are taken in one order, the rarest first, so documents seldom
    meet over a passage that they share by chance.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, found, nodes, size = Shingler(), [], [], 0

        def rows() -> pa.RecordBatch:
            of = np.repeat(np.array(nodes, np.int64), [len(k) for k in found])
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(of)], ["key", "node"])

        for batch in batches:
            for text in batch.column("text").to_pylist():
                s = shingler(text)
                if len(s):
                    found.append(_keys(s[np.argsort(common[_cells(s)], kind="stable")], percent))
                    nodes.append(_node(s))
                    size += len(found[-1])
                if size >= PASSED:
                    yield rows()
                    found, nodes, size = [], [], 0
        if found:
            yield rows()

    return docs.select("text").mapInArrow(keys, "key bigint, node bigint")


def _probably_in(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """``rows`` without most of those whose ``column`` isn't in ``wanted``, so that they needn't be shuffled.

    Every wanted value sets one bit of a bitmap of fixed size, kept in parts of 4 KB.  The more there
    are, the more others pass; none that is wanted is left out.
    """
    bit = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    bitmap = (wanted.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bitmap")))
    at = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("bitmap", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("part", F.bitmap_bucket_number(bit)).join(F.broadcast(bitmap), "part")
            .filter(F.getbit(byte, (at % 8).cast("int")) == 1).select(rows.columns))


def _sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The shingles of the documents in ``nodes`` (id, node, family, size), as ``value``; repeated rows may repeat one."""
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            sets = [shingler(t) for t in batch.column("text").to_pylist()]
            # an id may stand for several texts
            own = pa.array([_node(s) == n for n, s in zip(batch.column("node").to_pylist(), sets, strict=True)], pa.bool_())
            found = pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("node", "family", "size")), pa.array(map(len, sets), pa.int64()),
                                                pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "family", "size", "n", "value"])
            yield found.filter(own)

    return (_probably_in(docs, nodes, "id").join(nodes, "id").select("node", "family", "size", "text")
            .mapInArrow(shingle, "node bigint, family bigint, size bigint, n bigint, value binary"))


def _links(table: pa.Table, percent: int, exact: bool) -> pa.Table:
    """Alike pairs of a task's sets, enough to connect its parts; unless ``exact``, pairs that may be alike."""
    table = table.group_by("node").aggregate([("n", "min"), ("part", "min"), ("value", "min")])
    nodes, sizes = table["node"].to_pylist(), table["n_min"].to_numpy()
    parts = np.unique(table["part_min"].to_numpy(), return_inverse=True)[1]
    values = [np.frombuffer(v.as_buffer(), np.uint64) for v in table["value_min"]]
    found: set[tuple[int, int]] = set()
    own = np.array([width(int(n)) for n in sizes])
    least = np.array([width(-(-percent * int(n) // 100)) for n in sizes])
    # a set also meets smaller ones, whose signatures may be half as wide
    for bits in np.unique(own):
        at = np.flatnonzero((own == bits) | (least <= bits) & (own > bits))
        bitmaps = np.stack([signature(values[i], bits) if exact else folded(values[i], bits) for i in at])
        check = (lambda i, j: alike(values[at[i]], values[at[j]], percent)) if exact else (lambda i, j: True)
        found.update((int(at[i]), int(at[j])) for i, j in SignatureTree(bitmaps, sizes[at], check).links(percent, parts[at]))
    return pa.table({"a": pa.array([nodes[i] for i, _ in found], pa.int64()), "b": pa.array([nodes[j] for _, j in found], pa.int64())})


def _compared(tasks: DataFrame, percent: int, exact: bool) -> DataFrame:
    return tasks.groupBy("place", "i", "j").applyInArrow(lambda table: _links(table, percent, exact), "a bigint, b bigint")


def _connected(members: DataFrame, values: DataFrame, percent: int, exact: bool) -> DataFrame:
    """Links that connect all members of a key that are alike, directly or by others.

    ``members`` has the key, its leader and the node, ``values`` the node, its size and its set,
    or its signature unless ``exact``.  First every node is compared with its leaders.  Where a
    key still has several groups, its members are compared in tasks.  Small keys share a task.
    A key with many members is dealt to several tasks, such that every pair meets in one; what
    is in the leader's group is never compared with its like.
    """
    side = lambda x: values.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("value").alias(f"of_{x}"))
    sizes = lambda x: values.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"))
    pairs = (members.select(F.col("leader").alias("a"), F.col("node").alias("b")).filter("a <> b").distinct()
             .join(sizes("a"), "a").join(sizes("b"), "b")
             .filter(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")).select("a", "b"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y, m, n in zip(*(batch.column(c).to_pylist() for c in ("of_a", "of_b", "n_a", "n_b")), strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                kept.append(alike(x, y, percent) if exact else may_be_alike(x, y, m, n, percent))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    links = stored(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(check, "a bigint, b bigint"), "links")
    groups = components(links)
    part = lambda c, name: groups.select(F.col("node").alias(c), F.col("component").alias(name))
    members = (members.join(part("node", "part"), "node", "left").join(part("leader", "first"), "leader", "left")
               .select("key", "node", F.coalesce("part", "node").alias("part"), F.coalesce("first", "leader").alias("first")))
    other = F.col("part") != F.col("first")
    count = lambda c: F.sum(c.cast("bigint"))
    keys = (members.groupBy("key").agg(count(other).alias("others"), count(~other).alias("firsts"),
                                       F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("same"))
            # the leader has been compared with everyone, so two members are done
            .filter("others > 0 and others + firsts > 2")
            # keys with the same members need one comparison
            .groupBy("same", "others", "firsts").agg(F.min("key").alias("key")))
    left = stored(members.join(keys, "key").select("key", "node", "part", "first", "others", "firsts"), "open")
    small = F.col("others") + F.col("firsts") <= TASK_SETS // 2
    n_places = max(1, left.filter(small).count() // SHARED_SETS)
    shared = (left.filter(small).select("node", "part", F.pmod(F.xxhash64("key"), F.lit(n_places)).alias("place"), F.lit(-1).alias("i"), F.lit(-1).alias("j"))
              .distinct())
    blocks = lambda n: F.greatest(F.ceil(F.col(n) / (TASK_SETS // 2)), F.lit(1)).cast("int")
    spot = lambda n: F.pmod(F.xxhash64("node"), blocks(n)).cast("int")
    upto = lambda n: F.sequence(F.lit(0), blocks(n) - 1)
    task = lambda i, j: F.struct(i.alias("i"), j.alias("j"))
    # blocks of the leader's group count downward from -2, all others upward from 0
    tasks = (F.when(~other, F.transform(upto("others"), lambda j: task(-2 - spot("firsts"), j)))
             .otherwise(F.concat(
                 F.transform(upto("firsts"), lambda i: task(-2 - i, spot("others"))),
                 F.transform(upto("others"), lambda j: task(F.least(j, spot("others")), F.greatest(j, spot("others")))))))
    dealt = left.filter(~small).select("node", "part", F.col("key").alias("place"), F.explode(tasks).alias("task")).select("node", "part", "place", "task.*")
    return links.unionByName(_compared(shared.unionByName(dealt).join(values, "node"), percent, exact))


def similar_documents(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which documents are connected by links between those that are alike.

    Two documents are linked if their sets of five-word shingles share at least ``percent`` of
    their union.  Documents with the same set are one node, and nodes meet over keys.  Trees of
    signatures first tell families that may be alike, missing none.  Only their sets are then
    compared, by trees again.  Comparing stops once a group is connected, so a group of copies
    never becomes a list of its pairs.

    Returns one row for each input row, repeated rows included: the id, ``n_shingles``, and
    ``component_id``, the smallest id reachable by links, its own included.  Null, empty and blank
    texts have no shingles and are linked with nothing; a null id stays null, and then its
    ``component_id`` is null unless the text is linked.  Other columns are left out.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    signed = stored(_signed(texts), "signed")
    # dealt by key once, for both the count and the join
    keyed = _keyed(texts, percent, common_shingles(texts)).repartition("key")
    shared = (keyed.groupBy("key").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
              .filter("leader < last").select("key", "leader"))
    # near copies have many keys in common: those with the same members count as one
    by_key = Window.partitionBy("key")
    same = F.xxhash64(F.bit_xor(F.xxhash64("node")).over(by_key), F.count("node").over(by_key))
    members = stored(keyed.join(shared, "key").distinct().withColumn("same", same)
                     .select(F.col("same").alias("key"), "leader", "node").distinct(), "members")
    signatures = stored(_probably_in(signed, members, "node").join(members.select("node").distinct(), "node")
                        .groupBy("node").agg(F.min("n_shingles").alias("n"), F.min("bits").alias("value")), "signatures")

    families = components(_connected(members, signatures, percent, exact=False)).withColumnRenamed("component", "family")
    families = stored(families.join(families.groupBy("family").agg(F.count("*").alias("size")), "family"), "families")
    wanted = signed.select("id", "node").join(families, "node").groupBy("node", "family", "size").agg(F.min("id").alias("id"))
    sets = stored(_sets(texts, wanted), "sets")
    small = F.col("size") <= TASK_SETS
    n_places = max(1, families.filter(small).count() // (TASK_SETS // 4))
    together = sets.filter(small).select("node", F.col("node").alias("part"), F.pmod(F.xxhash64("family"), F.lit(n_places)).alias("place"),
                                         F.lit(-1).alias("i"), F.lit(-1).alias("j"), "n", "value")
    links = _compared(together, percent, exact=True)
    large = families.filter(F.col("size") > TASK_SETS)
    if not large.isEmpty():
        own = members.drop("leader").join(large, "node", "left_semi")
        own = own.join(own.groupBy("key").agg(F.min("node").alias("leader")), "key")
        links = links.unionByName(_connected(own, sets, percent, exact=True))
    groups = components(links)

    labelled = (signed.select("id", "n_shingles", "node").join(groups, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    # stored, so that no aggregate stands in the join and Spark can split the rows of a large component
    smallest = stored(labelled.filter("component is not null").groupBy("component").agg(F.min("id").alias("component_id")), "smallest")
    return (labelled.join(smallest, "component", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))

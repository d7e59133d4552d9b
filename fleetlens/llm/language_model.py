"""A Kneser-Ney model of pairs of tokens, and document quality by its perplexity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import stored
from fleetlens.llm.encoders import id_encoder, tokenizer_path, vocabulary_size
from fleetlens.llm.pieces import segments
from fleetlens.llm.shingles import Shingler

#: Pairs that make up this share of the trusted texts are known to every task; shards add up all others.
#: So there are at most as many of them as the inverse, whatever the size of the corpus.
KNOWN = 2.0 ** -18

#: Characters encoded at a time.
BATCH = 1 << 20

#: Tokens and documents that are dealt out together, and characters of all texts for each shard of the counts.
PART_WORDS, PART_DOCS, SHARD_CHARS = 1 << 21, 1 << 19, 1 << 25

#: Bitmaps of trusted ids, 4 KB each, that every executor may hold.
MOST_BITMAPS = 4096

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers as bytes, compressed; the high bytes, mostly zeros, lie together."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view("<i8")


def discounts(ones: int, twos: int, threes: int, fours: int) -> np.ndarray:
    """What is taken off counts of 0, 1, 2, and 3 or more, by how many counts are 1, 2, 3 and 4.

    Where a small corpus lacks one of these, half the count is taken off.
    """
    if not (ones and twos and threes and fours):
        return np.array([0, 0.5, 1, 1.5])
    share = ones / (ones + 2 * twos)
    found = [1 - 2 * share * twos / ones, 2 - 3 * share * threes / twos, 3 - 4 * share * fours / threes]
    return np.array([0, *np.clip(found, 0.05, [1, 2, 3])])


class Vocabulary:
    """The token ids of a tokenizer file, and one more for the beginning of a text.

    Its tokens spell every text, so no word is unknown however rare it is.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer, self.start = tokenizer, vocabulary_size(tokenizer)
        self.size = self.start + 1

    def tokens(self, text: str | None) -> np.ndarray:
        encode = id_encoder(self.tokenizer)
        return np.concatenate([np.array([], np.int64), *(np.array(encode(part), np.int64) for part in segments(text or "", BATCH))])

    def pairs(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Every token of the texts with the one before it as one number, and the place of its text."""
        lengths = np.array([len(t) for t in texts], np.int64)
        tokens = np.concatenate([np.array([], np.int64), *texts])
        before = np.concatenate([[self.start], tokens])[:-1]
        before[(np.cumsum(lengths) - lengths)[lengths > 0]] = self.start
        return before * self.size + tokens, np.repeat(np.arange(len(texts)), lengths)


class PairModel:
    """Interpolated modified Kneser-Ney, except for the counts of most pairs.

    ``before`` and ``after`` have a row for every token: as the first one of pairs, its occurrences
    and how many different pairs occur once, twice and more often; as the second one, the number of
    different tokens before it, and in ``times`` its occurrences.  ``counts`` says how many pairs occur
    once, twice, three and four times.
    """

    def __init__(self, before: np.ndarray, after: np.ndarray, times: np.ndarray, counts: list[int]):
        self.times = times
        self.off, self.total = discounts(*counts), np.maximum(before[:, 0], 1)
        #: The weight of the second token alone, which is all there is after a token never seen.
        self.rest = np.where(before[:, 0] > 0, before[:, 1:] @ self.off[1:] / self.total, 1)
        off = discounts(*(int((after == i).sum()) for i in range(1, 5)))[np.minimum(after, 3)]
        everything = max(after.sum(), 1)
        left = off.sum() / everything if after.any() else 1
        #: The probability of a token by the number of different ones before it.  None is the beginning of a text.
        self.new = left / (len(after) - 1)
        self.alone = (after - off) / everything + self.new

    def unseen(self, pairs: np.ndarray) -> np.ndarray:
        """The probability of each pair's second token if the pair doesn't occur."""
        return self.rest[pairs // len(self.alone)] * self.alone[pairs % len(self.alone)]

    def own_tokens(self, pairs: np.ndarray, places: np.ndarray, n_texts: int) -> np.ndarray:
        """What to add to the logarithm of each text for tokens that no other text of the model has."""
        tokens = pairs % len(self.alone)
        rare = self.times[tokens] <= np.bincount(places, minlength=n_texts)[places]
        both, own = np.unique(tokens[rare] * PART_DOCS + places[rare], return_counts=True)
        tokens, places = both // PART_DOCS, both % PART_DOCS
        return np.bincount(places, np.where(own == self.times[tokens], own * np.log(self.new / self.alone[tokens]), 0), n_texts)

    def gain(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """By how much the pair's occurrences raise the logarithm of that probability."""
        seen = np.maximum(counts - self.off[np.minimum(counts, 3)], 0) / self.total[pairs // len(self.alone)]
        return np.log1p(seen / self.unseen(pairs))


def _counted(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """How often all texts together have each pair of tokens, as (value, n)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, size = [], 0

        def report() -> pa.RecordBatch:
            values, times = np.unique(vocabulary.pairs(texts)[0], return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(values), pa.array(times.astype(np.int64))], ["value", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                texts.append(vocabulary.tokens(text))
                size += len(texts[-1])
                if size >= PART_WORDS:
                    yield report()
                    texts, size = [], 0
        if texts:
            yield report()

    return docs.select("text").mapInArrow(count, "value bigint, n bigint").groupBy("value").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, vocabulary: Vocabulary) -> tuple[PairModel, np.ndarray, np.ndarray]:
    """The model of the texts, and their frequent pairs with their counts.

    All pairs of tokens are counted.  What comes to the driver is a few numbers for each token of the
    vocabulary, and the pairs that are frequent enough to be known everywhere, so its size has a bound.
    """
    pairs = stored(_counted(docs, vocabulary), "pairs")
    times = lambda i: F.count_if(F.col("n") == i)
    by_token = pairs.select(F.expr(f"value div {vocabulary.size}").alias("first"), F.expr(f"value % {vocabulary.size}").alias("second"), "n")
    sums = (by_token.groupingSets([["first"], ["second"]], "first", "second")
            .agg(F.sum("n").alias("n"), times(1).alias("n1"), times(2).alias("n2"), F.count_if(F.col("n") > 2).alias("more"), times(3).alias("n3"), times(4).alias("n4"))
            .toArrow())
    first = sums.filter(pa.compute.is_valid(sums["first"]))
    second = sums.filter(pa.compute.is_valid(sums["second"]))
    before, after = np.zeros((vocabulary.size, 4), np.int64), np.zeros(vocabulary.size, np.int64)
    before[first["first"].to_numpy()] = np.stack([first[c].to_numpy() for c in ("n", "n1", "n2", "more")], axis=1)
    after[second["second"].to_numpy()] = sum(second[c].to_numpy() for c in ("n1", "n2", "more"))
    occurrences = np.zeros_like(after)
    occurrences[second["second"].to_numpy()] = second["n"].to_numpy()
    model = PairModel(before, after, occurrences, [int(first[c].to_numpy().sum()) for c in ("n1", "n2", "n3", "n4")])
    least = KNOWN * int(before[:, 0].sum())
    frequent = (pairs.filter(F.col("n") >= least) if least > 2 else pairs.limit(0)).toArrow().sort_by("value")
    return model, frequent["value"].to_numpy(), frequent["n"].to_numpy()


def perplexities(docs: DataFrame, keep: tuple[str, ...] = (), tokenizer: str | None = None) -> DataFrame:
    """The perplexity of each ``text`` per token under a model of the ``trusted`` ones, and its distinct word pairs per word.

    Every part of the corpus sends its documents' pairs to shards by the pairs' hashes.  A shard
    adds up how often trusted texts have each pair, and returns by how much that makes each
    document likelier.  Pairs that are frequent in trusted texts are known to every part, so no
    shard gets more than its share.  Of a trusted document, its own pairs are taken off the counts,
    and a token that only it has is as unlikely as a new one.
    """
    vocabulary = Vocabulary(tokenizer or tokenizer_path("byte_bpe_50k.json"))
    model, frequent, often = train(docs.filter("trusted"), vocabulary)
    n_shards = 1 + (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // SHARD_CHARS
    kept = docs.select(*keep, "trusted")

    def variety(words: np.ndarray) -> float | None:
        return (len(np.unique(words[1:] * _ODD ^ words[:-1])) + 1) / len(words) if len(words) else None

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, number = Shingler(), TaskContext.get().partitionId() << 24
        rows, texts, words, size = [], [], [], 0

        def part() -> pa.RecordBatch:
            table = pa.Table.from_batches(rows)
            trusted = table["trusted"].to_numpy().astype(np.int64)
            pairs, places = vocabulary.pairs(texts)
            likely = np.bincount(places, np.log(model.unseen(pairs)), len(texts)) + trusted * model.own_tokens(pairs, places, len(texts))
            both, times = np.unique(pairs * PART_DOCS + places, return_counts=True)
            pairs, places = both // PART_DOCS, both % PART_DOCS
            own = times * trusted[places]
            at = np.searchsorted(frequent, pairs)
            known = np.append(frequent, -1)[at] == pairs
            likely += np.bincount(places[known], times[known] * model.gain(pairs[known], often[at[known]] - own[known]), len(texts))
            pairs, places, times = pairs[~known], places[~known], 2 * times[~known] + trusted[places[~known]]
            shards = ((pairs.astype(np.uint64) * _ODD >> np.uint64(32)) % np.uint64(n_shards)).astype(np.int64)
            order = np.argsort(shards, kind="stable")
            ends = np.searchsorted(shards[order], np.arange(n_shards + 1))
            sent = [(i, _packed(np.diff(pairs[some], prepend=0)), _packed(places[some]), _packed(times[some]), None)
                    for i, some in enumerate(order[a:b] for a, b in zip(ends[:-1], ends[1:])) if len(some)]
            for name, values in (("likely", likely), ("tokens", [len(t) for t in texts]), ("variety", words)):
                table = table.append_column(f"__{name}", pa.array(values, pa.float64()))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema) as writer:
                writer.write_table(table)
            sent.append(((number ^ number >> 24) % n_shards, None, None, None, sink.getvalue().to_pybytes()))
            shard, *data = zip(*sent)
            return pa.RecordBatch.from_arrays([pa.array([number] * len(sent), pa.int64()), pa.array(shard, pa.int32()),
                                               *(pa.array(d, pa.binary()) for d in data)], ["part", "shard", "pairs", "places", "times", "rows"])

        for batch in batches:
            about, start = batch.select([n for n in batch.schema.names if n != "__text"]), 0
            for i, text in enumerate(batch.column("__text").to_pylist(), 1):
                texts.append(vocabulary.tokens(text))
                words.append(variety(shingler.words(text)))
                size += len(texts[-1])
                if size >= PART_WORDS or len(texts) == PART_DOCS:
                    rows.append(about.slice(start, i - start))
                    yield part()
                    rows, texts, words, size, start, number = [], [], [], 0, i, number + 1
            if start < batch.num_rows:
                rows.append(about.slice(start))
        if texts:
            yield part()

    def add_up(table: pa.Table) -> pa.Table:
        asked = table.filter(pa.compute.is_null(table["rows"]))
        sizes, pairs = [], [np.array([], np.int64)]
        for data in asked["pairs"]:
            pairs.append(np.cumsum(_unpacked(data.as_py())))
            sizes.append(len(pairs[-1]))
        join = lambda name: np.concatenate([np.array([], np.int64), *(_unpacked(data.as_py()) for data in asked[name])])
        pairs, times = np.concatenate(pairs), join("times")
        own, times = (times >> 1) * (times & 1), times >> 1
        where = np.unique(pairs, return_inverse=True)[1]
        counts = np.bincount(where, own).astype(np.int64)[where] - own
        gains, ends = times * model.gain(pairs, counts), np.cumsum(sizes)
        # a document's sum in whole millionths
        sums = [_packed(np.rint(1e6 * np.bincount(_unpacked(places.as_py()), gains[end - n:end])))
                for places, end, n in zip(asked["places"], ends, sizes)]
        own_rows = table.filter(pa.compute.is_valid(table["rows"])).select(["part", "rows"])
        return pa.concat_tables([pa.table({"part": asked["part"], "sums": pa.array(sums, pa.binary()), "rows": asked["rows"]}),
                                 pa.table({"part": own_rows["part"], "sums": pa.nulls(len(own_rows), pa.binary()), "rows": own_rows["rows"]})])

    def score(table: pa.Table) -> pa.Table:
        rows = pa.ipc.open_stream(table["rows"].drop_null()[0].as_py()).read_all()
        likely, tokens = (rows[f"__{name}"].to_numpy().copy() for name in ("likely", "tokens"))
        for data in table["sums"].drop_null():
            sums = _unpacked(data.as_py())
            likely[:len(sums)] += sums / 1e6
        # a text without words has neither measure
        empty = rows["__variety"].is_null().to_numpy()
        return (rows.drop_columns(["__likely", "__tokens", "__variety"])
                .append_column("perplexity", pa.array(np.exp(-likely / np.maximum(tokens, 1)), mask=empty))
                .append_column("variety", rows["__variety"]))

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return (docs.select(*keep, "trusted", F.col("text").alias("__text"))
            .mapInArrow(deal, "part bigint, shard int, pairs binary, places binary, times binary, rows binary")
            .groupBy("shard").applyInArrow(add_up, "part bigint, sums binary, rows binary")
            .groupBy("part").applyInArrow(score, f"{types}, perplexity double, variety double"))


def _marked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` with a column ``trusted``: whether ``ids`` has their ``id``.

    The ids go to every executor as bitmaps, so no text is shuffled.  If they lie too far apart
    for that, or are too many, the two tables are joined.
    """
    bitmaps = (ids.groupBy(F.bitmap_bucket_number("id").alias("__bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("__bits")))
    if bitmaps.limit(MOST_BITMAPS + 1).count() > MOST_BITMAPS:
        marks = ids.distinct().select("id", F.lit(True).alias("__there"))
        return docs.join(marks, "id", "left").withColumn("trusted", F.col("__there").isNotNull()).drop("__there")
    at = F.bitmap_bit_position("id")
    byte = F.conv(F.hex(F.substring("__bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (docs.withColumn("__bucket", F.bitmap_bucket_number("id")).join(F.broadcast(bitmaps), "__bucket", "left")
            .withColumn("trusted", F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))).drop("__bucket", "__bits"))


def quality_by_perplexity(docs: DataFrame, trusted: DataFrame, quantile: float = 0.99,
                          id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                          tokenizer: str | None = None) -> DataFrame:
    """Which documents read like trusted ones of their language.

    ``trusted`` has the ids of trusted documents, whole numbers.  The model learns from all of
    them, and judges each without its own pairs of tokens.  A document is kept if its perplexity is at
    most the given quantile of the trusted ones in its language.  Repeated words are easy to
    foresee, so it also needs as many distinct word pairs for its length as that share of them
    has.  In a language without trusted documents, the limits of all trusted ones count.

    ``tokenizer`` is a tokenizer file that every executor can read, by default ``byte_bpe_50k.json``
    in the folder that TOKENIZER_DIR names.  Its tokens spell every text, so rare words count too.

    A trusted text that occurs several times is learned as often, and each occurrence is judged
    with the others in the model.

    Returns one row for each input row, repeated rows included: the id, the language,
    ``perplexity``, ``threshold`` and ``kept``.  A text without words has no perplexity and isn't
    kept; null languages count as one.  Without trusted texts every other text is kept.  Other
    columns are left out.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    marked = _marked(texts, trusted.select(F.col(id_col).cast("bigint").alias("id")).filter("id is not null"))
    scored = stored(perplexities(marked, ("id", "lang"), tokenizer), "perplexities")
    most = F.percentile_approx("perplexity", quantile, 10_000)
    least = F.percentile_approx("variety", 1 - quantile, 10_000)
    known = scored.filter("trusted")
    limits = known.groupBy(F.col("lang").alias("of")).agg(most.alias("most"), least.alias("least"))
    overall = known.agg(most, least).first()
    limit = F.coalesce("most", F.lit(float("inf") if overall[0] is None else overall[0]))
    varied = F.col("variety") >= F.coalesce("least", F.lit(overall[1] or 0.0))
    return (scored.join(limits, scored["lang"].eqNullSafe(limits["of"]), "left")
            .select(F.col("id").alias(id_col), F.col("lang").alias(lang_col), "perplexity", limit.alias("threshold"),
                    F.coalesce((F.col("perplexity") <= limit) & varied, F.lit(False)).alias("kept")))

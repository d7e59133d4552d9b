"""Quality rules that need no model: words, repeats, and how well a text compresses."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log2

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

#: The characters counted as symbols.
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class CompressionBands:
    """Limits of a text's size divided by its zstandard size, by length in bytes.

    Longer texts of the same kind compress better, so the limits lie on lines between the given
    lengths, on a logarithmic scale.  Texts above the last length are compressed in parts of that
    length, each on its own, so the same limits hold however long a text is.  Prose of common European languages lies between them.
    Above are repeated words, tables and filler; below are keys, encoded data and noise.  Texts
    shorter than the first length aren't judged.  A text is also rejected if more than
    ``chunk_share`` of its chunks are outside, so that a good half doesn't hide a bad one.
    """

    lengths: tuple[int, ...] = (256, 512, 1024, 2048, 4096, 8192, 16384, 65536)
    lowest: tuple[float, ...] = (1.02, 1.12, 1.25, 1.38, 1.45, 1.5, 1.5, 1.5)
    highest: tuple[float, ...] = (1.87, 1.95, 2.08, 2.2, 2.32, 2.42, 2.55, 3.0)
    level: int = 3
    chunk_bytes: int = 4096
    chunk_share: float = 0.5
    _logs: tuple[float, ...] = field(init=False, repr=False, default=())

    def __post_init__(self):
        object.__setattr__(self, "_logs", tuple(map(log2, self.lengths)))

    def limits(self, n_bytes: int) -> tuple[float, float] | None:
        """The lowest and highest ratio allowed at this length."""
        if n_bytes < self.lengths[0]:
            return None
        i = bisect_right(self.lengths, n_bytes) - 1
        if i == len(self.lengths) - 1:
            return self.lowest[i], self.highest[i]
        part = (log2(n_bytes) - self._logs[i]) / (self._logs[i + 1] - self._logs[i])
        return tuple(v[i] + part * (v[i + 1] - v[i]) for v in (self.lowest, self.highest))

    def outside(self, data: bytes, compressor: zstandard.ZstdCompressor) -> tuple[bool, float]:
        """Whether the ratio breaks its limits, and the ratio."""
        limits, part = self.limits(len(data)), self.lengths[-1]
        size = sum(len(compressor.compress(data[i:i + part])) for i in range(0, len(data), part))
        ratio = len(data) / size if data else 0.0
        return limits is not None and not limits[0] <= ratio <= limits[1], ratio


def repeated_words(words: list[bytes]) -> int:
    """How many words are in a window of three words that the text has more than once."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = end = 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def judge(text: str, bands: CompressionBands, compressor: zstandard.ZstdCompressor) -> tuple:
    """The measures and verdicts of one text, in the order of :data:`COLUMNS`."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    n_words = len(words)
    n_repeat = repeated_words(words)
    base_failed = n_words < 50 or 100 * n_repeat > 50 * n_words
    outside, ratio = bands.outside(data, compressor)
    chunks = range(0, len(data), bands.chunk_bytes)
    n_outside = 0
    if len(chunks) > 1:
        n_outside = sum(bands.outside(data[i:i + bands.chunk_bytes], compressor)[0] for i in chunks)
    kept = not (base_failed or outside or n_outside > bands.chunk_share * len(chunks))
    return (n_words, len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), n_repeat, base_failed, kept, ratio, n_outside)


COLUMNS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
           "base_failed boolean, kept boolean, compression_ratio double, n_chunks_outside bigint")


def quality_rules(docs: DataFrame, bands: CompressionBands = CompressionBands(),
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which texts are worth keeping, by word count, repeats and compression.

    A text fails the base rules with fewer than 50 words, or if over half of its words are in
    repeated three-word windows.  Otherwise ``bands`` decide, over the whole text and over
    chunks of it.  Words are separated by ASCII white space.

    Returns one row for each input row, repeated rows included: the id, the measures, and the
    two verdicts ``base_failed`` and ``kept``.  A null text counts as empty and fails; a null id
    stays null.  Other columns are left out, so their names never clash.
    """
    types = [pa.bool_() if c.endswith("boolean") else pa.float64() if c.endswith("double") else pa.int64() for c in COLUMNS.split(", ")]
    names = [c.split()[0] for c in COLUMNS.split(", ")]

    def rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=bands.level)
        for batch in batches:
            found = [judge(t or "", bands, compressor) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([f[i] for f in found], t) for i, t in enumerate(types))], ["id", *names])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
            .mapInArrow(rules, f"id {id_type}, {COLUMNS}").withColumnRenamed("id", id_col))

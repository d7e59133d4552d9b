"""Token counts of whole texts, without keeping the tokens."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlens.llm.encoders import id_encoder
from fleetlens.llm.pieces import balanced_ranges, segments

#: Characters encoded at a time.
BATCH = 1 << 20


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    ``tokenizer`` is a tokenizer file that every executor can read.  Rows are counted in
    batches of about equal size in characters, and a long text is cut where no token can
    cross, so a task never holds the tokens of more than one such part.  Only lengths leave
    the Python workers.

    Returns one row for each input row, repeated rows included: the id, ``n_bytes``,
    ``n_tokens`` and ``over_limit``.  A null text counts as empty, with no bytes or tokens; a
    null id stays null.  Other columns are left out, so their names never clash.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = id_encoder(tokenizer)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for start, end in balanced_ranges([len(t) for t in texts], BATCH):
                own = texts[start:end]
                n_tokens = [sum(len(encode(part)) for part in segments(t, BATCH)) for t in own]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:end], pa.array([len(t.encode()) for t in own], pa.int64()),
                     pa.array(n_tokens, pa.int64()), pa.array([n > limit for n in n_tokens], pa.bool_())],
                    ["id", "n_bytes", "n_tokens", "over_limit"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
            .mapInArrow(count, f"id {id_type}, n_bytes bigint, n_tokens bigint, over_limit boolean")
            .withColumnRenamed("id", id_col))

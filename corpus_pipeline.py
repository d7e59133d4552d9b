"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, and its result is written before the
next begins, so a failed run can go on from there.

Null and empty texts pass every stage as they are, and end as the end token alone.  Rows that repeat
a document are treated alike: all of them stay or all go.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import jaccard, line_dedup, packing, pii, toxicity
from fleetlens.llm.components import stored
from fleetlens.llm.encoders import tokenizer_path
from fleetlens.sources.tables import table_path


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought in line with the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the toxic ones, by a lexicon learned from the corpus's labels."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    lexicon = toxicity.learn_lexicon(docs, labels)
    return toxicity.keep_harmless(docs, lexicon)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those left without a word go."""
    return _recounted(line_dedup.dedup_lines(docs, drop_emptied=True))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id."""
    groups = jaccard.similar_documents(docs).filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with labels in place of personal data."""
    return _recounted(pii.mask_personal_data(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of up to 1,024."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``; every result but the last is stored in between."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

"""Ready-made jobs over the tables of a training corpus: ``job(spark, root)``.

``root`` holds ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as Parquet.  Tokenizer files are
looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import (bpe, jaccard, language_model, lexical_search, licenses, line_dedup, packing, pii, quality, token_counts, topk,
                           toxicity, vector_codes)
from fleetlens.llm.components import stored
from fleetlens.llm.encoders import tokenizer_path
from fleetlens.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token count, with digests of its token ids and of the text decoded from them.

    The digests show whether another encoder agrees over the whole corpus.
    """
    path = tokenizer_path("word_bpe_49k.json")
    decoded = bpe.decode_documents(bpe.encode_documents(_table(spark, root, "documents"), path), path)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth one, by inner product of quantised components."""
    vectors = _table(spark, root, "embeddings")
    found = topk.top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20, scale=64)
    return found.select("query_id", "rank", "vec_id", "score")


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that an earlier one already has."""
    return line_dedup.dedup_lines(_table(spark, root, "documents"))


def rule_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document, and whether it passes the base rules and the compression bands."""
    return quality.quality_rules(_table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    return token_counts.token_counts(_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"), limit=1024)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document has personal data, by kind, with counts for the base kinds."""
    found = pii.personal_data(_table(spark, root, "documents"))
    base, added = ([F.col(kind.name) for kind in kinds] for kinds in (pii.BASE, pii.ADDED))
    return found.select("doc_id", *(F.size(kind.name).cast("bigint").alias(f"n_{kind.name}") for kind in pii.BASE),
                        F.sha2(pii.span_list(*base).cast("binary"), 256).alias("base_sha256"), pii.span_list(*base, *added).alias("spans"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that every document belongs to, at a similarity of 0.8."""
    return jaccard.similar_documents(_table(spark, root, "documents"), percent=80)


def model_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's perplexity under a model of the trusted ones, and whether it is low enough."""
    trusted = _table(spark, root, "labels").filter("quality = 1")
    return language_model.quality_by_perplexity(_table(spark, root, "documents"), trusted, tokenizer=tokenizer_path("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of up to 1,024 tokens, piece by piece."""
    packed = packing.pack_documents(_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def held_out(id_col: str = "doc_id"):
    """Whether a document is held out from learning: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, by a lexicon learned from the labels that aren't held out."""
    docs = _table(spark, root, "documents")
    lexicon = toxicity.learn_lexicon(docs, _table(spark, root, "labels").filter(~held_out()))
    return toxicity.toxicity(docs, lexicon).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their words, to find leaked items."""
    return lexical_search.search(_table(spark, root, "benchmark"), _table(spark, root, "documents"), k=20)


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Which licences every document names or has the notice of, and where the common names stand."""
    templates = (*licenses.PHRASES, *licenses.MORE_PHRASES, *licenses.NOTICES)
    label = F.array(*(F.lit(t.label) for t in templates))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: F.get(label, s["template"])))), ",")
    base = F.filter("spans", lambda s: s["template"] < len(licenses.PHRASES))
    first = F.transform("base", lambda s: s["first"])
    return (licenses.scan(_table(spark, root, "documents"), templates).withColumn("base", base)
            .select("doc_id", "n_words", F.size("base").cast("bigint").alias("n_base"), F.array_min(first).alias("first_word"),
                    F.array_max(first).alias("last_word"), labels(F.col("base")).alias("base_labels"), labels(F.col("spans")).alias("labels"),
                    F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score")))


def vector_compression(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's four-byte code and error, with the error of its label and a digest of the codebooks."""
    codes, codebooks = vector_codes.compress(_table(spark, root, "embeddings"), keep=("label",))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    rows = vector_codes.with_group_total(stored(codes, "vector-codes"), "label", "error", "label_error")
    return rows.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

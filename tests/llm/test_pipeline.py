"""The whole pipeline, stage by stage."""

import os

import corpus_pipeline
from fleetlens.llm.components import stored
from conftest import data_dir


def test_every_stage_keeps_the_columns_of_documents(spark):
    for root in (data_dir("sf0.001"), data_dir("odd")):
        docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
        columns, before = docs.columns, docs.count()
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, root).checkpoint()
            assert docs.columns == columns, name
            assert before / 2 < docs.count() <= before
            before = docs.count()
        assert corpus_pipeline.STAGES[-1][1](spark, docs, root).select("doc_id").distinct().count() > 0


def test_stages_keep_empty_texts_and_treat_repeated_rows_alike(spark):
    root, text = data_dir("sf0.001"), "one two three four five six seven eight nine ten eleven"
    rows = [(1, None), (2, ""), (3, text), (3, text), (4, "other words stand here"), (5, text)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars int")
    for kept, left in ((docs, [1, 2, 3, 3, 4]), (docs.limit(0), [])):
        for name, stage in corpus_pipeline.STAGES:
            kept = stored(stage(spark, kept, root), name.replace(" ", "-"))
        assert sorted(r["doc_id"] for r in kept.collect()) == left
        assert {r["doc_id"]: r["doc_tokens"] for r in kept.collect() if r["doc_id"] < 3} == ({1: 1, 2: 1} if left else {})

"""Lexical search, licence scans and vector codes agree with plain comparisons of everything."""

from collections import Counter
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import lexical_search, licenses, queries, vector_codes


def _terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _ranked(texts, query, k):
    """The best texts for a query, each scored on its own."""
    docs = {i: Counter(_terms(t)) for i, t in texts}
    n_docs, n_terms = sum(map(bool, docs.values())), sum(sum(d.values()) for d in docs.values())
    with_term = Counter(t for d in docs.values() for t in d)
    scores = []
    for i, d in docs.items():
        length = 75 + 25 * sum(d.values()) * n_docs // n_terms
        scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * with_term[t] + 1))) * (10**9 * d[t] // (1000 * d[t] + 12 * length))
                            for t in _terms(query) if t in d), i))
    return [(rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]


@pytest.mark.parametrize("leaf", [2, 128])
def test_search_equals_scoring_every_document(spark, monkeypatch, leaf):
    monkeypatch.setattr("fleetlens.llm.ball_tree.LEAF", leaf)
    monkeypatch.setattr(lexical_search, "TREE_DOCS", 37)
    monkeypatch.setattr(lexical_search, "QUERIES", 3)
    pick = random.Random(5)
    words = [f"w{int(pick.expovariate(0.05))}" for _ in range(500)] + ["Ünï", "東京", "K9"]
    text = lambda n: " ".join(pick.choice(words) + pick.choice(["", ",", "\n", "-X"]) for _ in range(n))
    texts = [(i, text(pick.randrange(1, 60))) for i in range(180)]
    texts += [(i, texts[7][1]) for i in range(200, 230)] + [(300, None), (301, ""), (302, " .,\n"), (303, "w1 " * 300_000)]
    items = [(i, text(12)) for i in range(6)] + [(6, texts[7][1]), (7, None), (8, "--"), (9, "nowhere"), (None, "w1 W1 w2")]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts], "doc_id bigint, text string, score int, item_id string").repartition(3)
    asked = spark.createDataFrame([(i, t, 0.5) for i, t in [*items, items[0]]], "item_id int, text string, rank double")
    got = {}
    for r in lexical_search.search(asked, docs, k=5).collect():
        got.setdefault(r["item_id"], []).append((r["rank"], r["doc_id"], r["score"]))
    want = {i: found for i, t in items if (found := _ranked(texts, t, 5))}
    assert {i: sorted(rows) for i, rows in got.items()} == want
    assert lexical_search.search(asked.limit(0), docs).isEmpty() and lexical_search.search(asked, docs.limit(0)).isEmpty()
    assert lexical_search.search(asked, docs.filter("doc_id between 300 and 302")).isEmpty()


def test_search_ranks_repeated_documents_and_skips_those_without_id(spark):
    docs = spark.createDataFrame([(4, "red fox"), (4, "red fox"), (None, "red fox"), (2, "red fox"), (3, "blue")], "doc_id bigint, text string")
    got = lexical_search.search(spark.createDataFrame([(1, "fox")], "item_id int, text string"), docs).collect()
    assert [(r["rank"], r["doc_id"]) for r in sorted(got, key=lambda r: r["rank"])] == [(1, 2), (2, 4), (3, 4)]


def _phrase_places(text):
    words = _terms(text)
    return sorted((i, t.label) for t in licenses.PHRASES for i in range(len(words))
                  if words[i:i + len(t.text.split())] == t.text.split())


def test_phrases_are_found_wherever_their_words_stand(docs):
    pick = random.Random(6)
    words = "gnu general public license License, apache cc by CC-BY mit x Ü".split()
    texts = [None, "", "...", "mit license " * 50_000] + [" ".join(pick.choice(words) for _ in range(pick.randrange(1, 40))) for _ in range(200)]
    rows = {r["doc_id"]: r for r in licenses.scan(docs(texts), licenses.PHRASES).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert rows[i]["n_words"] == len(_terms(text))
        assert sorted((s["first"], licenses.PHRASES[s["template"]].label) for s in rows[i]["spans"]) == _phrase_places(text)
    assert licenses.scan(docs([]), licenses.PHRASES).isEmpty()


def test_notices_may_be_changed_a_little(docs):
    notice = next(t for t in licenses.NOTICES if t.label == "mit")
    words = notice.text.split()
    changed = words[:20] + ["very", "own"] + words[20:40] + words[41:]
    texts = ["intro words " + " ".join(changed) + " end", " ".join(words[:len(words) // 2]), " ".join(reversed(words)),
             notice.text.upper().replace(" ", "\n* "), " ".join(w + " aside" for w in words)]
    spans = {r["doc_id"]: r["spans"] for r in licenses.scan(docs(texts), [notice]).collect()}
    assert [len(spans[i]) for i in range(5)] == [1, 0, 0, 1, 0]
    n = len(_terms(notice.text))
    assert (spans[0][0]["first"], spans[0][0]["last"]) == (2, n + 2) and 0.8 <= spans[0][0]["share"] < 1
    assert (spans[3][0]["first"], spans[3][0]["last"], spans[3][0]["share"]) == (0, n - 1, 1.0)


def test_repeated_rows_have_one_licence_row_and_other_texts_their_own(spark):
    df = spark.createDataFrame([(1, "MIT License"), (1, "MIT License"), (1, "none"), (None, "cc by")], "doc_id bigint, text string")
    assert sorted((str(r["doc_id"]), len(r["spans"])) for r in licenses.scan(df).collect()) == [("1", 0), ("1", 1), ("None", 1)]


@pytest.mark.parametrize("n", [3, 30, 700])
def test_codes_equal_those_of_comparing_every_entry(spark, n):
    pick = random.Random(n)
    rows = [(i, [pick.choice([-0.5, -0.1, 0.0, 0.2, 0.31, pick.random()]) for _ in range(8)], pick.choice([None, 1, 2])) for i in range(n)]
    rows += [(9000, None, 1), (9001, [0.1, None] * 4, 1), (9002, [math.nan] * 8, 1), (9003, [math.inf] * 8, None)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").repartition(3).withColumn("code", F.lit(1))
    whole = np.array([[math.floor(1024 * x) for x in v] for _, v, _ in rows[:n]]).reshape(n, 4, 2)
    books = whole[:20].swapaxes(0, 1).copy()
    nearest = lambda part: ((whole[:, part, None] - books[part]) ** 2).sum(axis=2)
    for _ in range(4):
        for part in range(4):
            own = nearest(part).argmin(axis=1)
            for e in set(own):
                books[part, e] = whole[own == e, part].sum(axis=0) // (own == e).sum()
    codes, got = vector_codes.compress(vectors, n_entries=20, keep=("label",))
    assert (got == books).all()
    want = {i: (label, bytes(int(nearest(p)[i].argmin()) for p in range(4)), int(sum(nearest(p)[i].min() for p in range(4))))
            for i, _, label in rows[:n]}
    assert {r["vec_id"]: (r["label"], bytes(r["code"]), r["error"]) for r in codes.collect()} == want
    totals = Counter()
    for label, _, error in want.values():
        totals[label] += error
    summed = vector_codes.with_group_total(codes, "label", "error", "total").collect()
    assert len(summed) == n and all(r["total"] == totals[r["label"]] for r in summed)


def test_vector_codes_of_odd_tables(spark):
    make = lambda *rows: spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")
    codes, books = vector_codes.compress(make())
    assert codes.isEmpty() and books.size == 0
    codes, _ = vector_codes.compress(make((1, [0.5] * 5), (1, [0.5] * 5), (2, []), (None, [1.0])))
    assert codes.count() == 4 and codes.agg(F.sum("error")).first()[0] == 0
    with pytest.raises(ValueError, match="64 bits"):
        vector_codes.compress(make((1, [1e12])))


def test_scan_queries_on_given_tables(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    for r in queries.license_labels(spark, root).collect():
        places = _phrase_places(docs.pop(r["doc_id"]))
        assert (r["n_base"], r["base_labels"]) == (len(places), ",".join(sorted({label for _, label in places})))
        assert (r["first_word"], r["last_word"]) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1
    assert not docs

"""Encoding, counting and packing agree with the tokenizer libraries."""

import os
import random
from itertools import groupby

import numpy as np
import pytest

from fleetlens.llm import bpe, packing, token_counts
from fleetlens.llm.encoders import id_encoder, load_library

# Made up for the test: odd spaces, scripts, contractions, special strings and long runs.
ODD = [None, "", " ", "a  <|endoftext|> b", "x\x1cy \x1c z", "a \x85b c", "it's they'LL 's lur'mvy", "\n\n foo\n bar \n", "日本語 テキスト",
       "İstanbul ΣΑΣ ẞ é", "a" * 3000, "word " * 3000, "$%&'s ##é 12.5", "same text", "same text"]
LETTERS = "abcdefghijklmnopqrstuvwxyzeeeaattoo'' .\n1é"


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    return ODD + ["".join(pick.choice(LETTERS) for _ in range(pick.randint(1, 90))) for _ in range(400)]


def test_backtracking_encoder_equals_the_library(docs, tokenizers, texts):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    library = load_library(path)
    rows = bpe.decode_documents(bpe.encode_documents(docs(texts), path), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and row["n_tokens"] == len(ids)
        assert row["text"] == library.decode(ids, skip_special_tokens=False)


def test_counts_equal_the_library(docs, tokenizers, texts, monkeypatch):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = load_library(path)
    monkeypatch.setattr(token_counts, "BATCH", 100)
    for row in token_counts.token_counts(docs(texts), path, limit=20).collect():
        n = len(library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids)
        assert (row["n_tokens"], row["over_limit"], row["n_bytes"]) == (n, n > 20, len((texts[row["doc_id"]] or "").encode()))


def test_packing_keeps_every_token_once_and_in_order(docs, tokenizers, texts):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = load_library(path)
    rows = packing.pack_documents(docs(texts).coalesce(1), path, packing.Packing(length=64)).collect()
    for doc, pieces in groupby(sorted(rows, key=lambda r: (r["doc_id"], r["start"])), key=lambda r: r["doc_id"]):
        ids = []
        for p in pieces:
            assert p["start"] == len(ids) and p["length"] == len(p["ids"]) // 4
            ids += np.frombuffer(p["ids"], "<u4").tolist()
        assert ids == [*library.encode(texts[doc] or "", add_special_tokens=False).ids, 0] and p["doc_tokens"] == len(ids)
    for _, pieces in groupby(sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])), key=lambda r: r["sequence_id"]):
        at = 0
        for p in pieces:
            assert p["offset"] == at
            at += p["length"]
        assert at <= 64


def test_cuts_cost_as_little_as_trying_all():
    pick = random.Random(3)
    for _ in range(60):
        places = sorted({0, *(pick.randint(1, 120) for _ in range(25))})
        costs = [0.0] + [pick.choice([0.0, 1.0, 6.0]) for _ in places[1:]]
        if max(b - a for a, b in zip(places, places[1:])) > 32:
            continue
        pad = lambda n: 0 if n in (8, 16, 32) else 32 - n
        best = [0.0]
        for j in range(1, len(places)):
            best.append(min(best[i] + pad(places[j] - places[i]) for i in range(j) if places[j] - places[i] <= 32) + costs[j])
        cuts = packing.best_cuts(places, costs, 32)
        assert sum(pad(places[b] - places[a]) + costs[b] for a, b in zip(cuts, cuts[1:])) == best[-1]


def test_empty_tables(docs, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    assert token_counts.token_counts(docs([]), path).count() == packing.pack_documents(docs([]), path).count() == 0


@pytest.mark.parametrize("run", [" ", "\n", "a"])
def test_very_long_runs_give_the_library_ids(docs, tokenizers, run):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    text = "start" + run * 3_000_000 + "end"
    ids = load_library(path).encode(text, add_special_tokens=False).ids
    assert id_encoder(path)(text) == ids
    pieces = packing.pack_documents(docs([text]), path).orderBy("start").collect()
    assert token_counts.token_counts(docs([text]), path).first()["n_tokens"] == len(ids)
    assert np.frombuffer(b"".join(p["ids"] for p in pieces), "<u4").tolist() == [*ids, 0]

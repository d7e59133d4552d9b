"""Top-k search, near duplicates and line deduplication agree with plain comparisons of everything."""

import math
import random

import numpy as np
import pytest

from fleetlens.llm import jaccard, line_dedup, topk
from fleetlens.llm.components import components
from fleetlens.llm.signature_tree import SignatureTree, signature


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 40)
    monkeypatch.setattr(topk, "QUERY_ROWS", 7)
    pick = random.Random(1)
    rows = [(i, [pick.choice([-0.5, -0.1, 0.0, 0.2, 0.31]) for _ in range(6)]) for i in range(150)]
    rows += [(200, None), (201, [0.1, None, 0.0, 0.0, 0.0, 0.0]), (202, [math.nan] * 6), (203, [math.inf] * 6), (None, [0.1] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = {}
    for r in topk.top_k(vectors.filter("vec_id % 10 = 0"), vectors, k=5).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    usable = {r["vec_id"]: [math.floor(64 * x) for x in r["embedding"]] for r in vectors.filter("vec_id < 200").collect()}
    assert set(got) == {i for i in usable if i % 10 == 0}
    for q, found in got.items():
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)[:5]
        assert sorted(found) == [(n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    assert topk.top_k(vectors.limit(0), vectors).isEmpty() and topk.top_k(vectors, vectors.limit(0)).isEmpty()


def test_top_k_takes_large_components(spark):
    make = lambda *rows: spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")
    vectors = make((1, [2.0**21, 1.0]), (2, [-3.0 * 2**21, 0.5]), (3, [1.0, 1.0]))
    got = [tuple(r)[1:] for r in topk.top_k(vectors.filter("vec_id = 1"), vectors, k=2).orderBy("rank").collect()]
    assert got == [(1, 3, 2**33 + 4096), (2, 2, -3 * 2**54 + 2048)]
    with pytest.raises(ValueError, match="64 bits"):
        topk.top_k(make((1, [1e12])), vectors)


def _similar(texts):
    """Component of each text by comparing all pairs."""
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("task_sets", [4096, 6])
def test_near_duplicates_equal_brute_force(docs, monkeypatch, task_sets):
    monkeypatch.setattr(jaccard, "TASK_SETS", task_sets)
    pick = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    passage = " ".join(pick.choice(words) for _ in range(40))
    texts = [None, "", " \n", "one two", "ONE two", "two one", passage, passage]
    for _ in range(6):
        base = [pick.choice(words) for _ in range(80)]
        for _ in range(7):  # chains of ever more different copies
            base = list(base)
            base[pick.randrange(80)] = pick.choice(words)
            texts.append(" ".join(base))
        texts.append(" ".join(pick.choice(words) for _ in range(60)) + " " + passage)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.similar_documents(docs(texts)).collect()}
    assert got == _similar(texts)


def test_texts_with_a_passage_in_common_do_not_meet(docs, monkeypatch):
    rows, store = {}, jaccard.stored

    def counted(df, label):
        found = store(df, label)
        rows[label] = found.count()
        return found

    monkeypatch.setattr(jaccard, "stored", counted)
    texts = []
    for i in range(20):  # each passage is in two texts only, and a third of both
        passage = " ".join(f"common{i}x{k}" for k in range(40))
        texts += [passage + " " + " ".join(f"own{i}{side}{k}" for k in range(80)) for side in "ab"]
    got = {r["doc_id"]: r["component_id"] for r in jaccard.similar_documents(docs(texts)).collect()}
    assert got == {i: i for i in range(40)}
    assert rows["members"] == rows["signatures"] == 0


def test_near_duplicates_of_nothing(docs):
    assert jaccard.similar_documents(docs([])).isEmpty()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(100, 99), (99, 99)], "a bigint, b bigint")
    assert {r["node"]: r["component"] for r in components(links).collect()} == {**{i: 0 for i in range(21)}, 99: 99, 100: 99}


def test_links_are_found_once(spark):
    found = spark.sparkContext.accumulator(0)

    def links(batches):
        for batch in batches:
            found.add(batch.num_rows)
            yield batch

    pairs = spark.createDataFrame([(i, i + 1) for i in range(0, 20, 2)], "a bigint, b bigint").mapInArrow(links, "a bigint, b bigint")
    assert components(pairs).count() == 20
    assert found.value == 10


def test_sets_that_share_too_little_of_their_union_are_not_compared():
    # any two share 85 of 100 elements, but only 74 % of their union
    sets = [np.array([*range(85), *range(start, start + 15)], np.uint64) for start in range(100, 700, 15)]
    sets.append(sets[-1])
    checked = []
    tree = SignatureTree(np.stack([signature(s, 1024) for s in sets]), np.array([len(s) for s in sets]), lambda i, j: checked.append({i, j}) or True)
    assert len(list(tree.links(80, np.arange(len(sets))))) == 1
    assert checked == [{len(sets) - 2, len(sets) - 1}]


def test_near_duplicates_with_repeated_rows_and_missing_ids(spark):
    text, other = " ".join(f"w{i}" for i in range(50)), "some other text without a copy"
    rows = [(3, text), (3, text), (5, text + " end"), (None, text), (None, other), (None, None), (7, None), (8, other + " at all")]
    got = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    want = [(3, 46, 3), (3, 46, 3), (5, 47, 3), (None, 46, 3), (None, 2, None), (None, 0, None), (7, 0, 7), (8, 4, 8)]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_later_documents_lose_common_passages(docs):
    long = [f"line {i} of a passage that has more than ten words in it" for i in range(4)]
    texts = ["\n".join(["own start", *long, "own end"]), "\n".join(["other start", long[0], "short", long[1], "other end"]), "\n".join(long),
             "own start\nbut nothing else", None, "", "\n".join([long[3], long[0]]), "clean text"]
    got = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(docs(texts)).collect()}
    assert got == {0: texts[0], 1: "other start\nshort\nother end", 2: "", 3: texts[3], 4: None, 5: "", 6: "", 7: "clean text"}
    kept = {r["doc_id"] for r in line_dedup.dedup_lines(docs(texts), drop_emptied=True).collect()}
    assert kept == {0, 1, 3, 4, 5, 7}
    assert line_dedup.dedup_lines(docs([])).isEmpty()


def test_passages_of_short_lines_are_removed(docs):
    verse = ["the first line", "then a second", "and a third one", "last of all"]
    apart = [f"{line}\nonly here {i}" for i, line in enumerate(verse)]
    texts = [*apart, "\n".join(["start", *verse, "end"]), "\n".join(["new", *verse, "close"]), "\n \n".join(["other", *verse, "stop"])]
    got = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(docs(texts)).collect()}
    assert [got[i] for i in range(5)] == texts[:5]
    assert got[5] == "new\nclose" and got[6].split() == ["other", "stop"]


def test_double_spaced_passage_is_removed(docs):
    spaced = "\n\n".join(["one two three", "four five six", "seven eight nine", "ten eleven"])
    got = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(docs([spaced, f"mine\n{spaced}\nmy end"])).collect()}
    assert got[0] == spaced and got[1].split() == ["mine", "my", "end"]


def _without_earlier_passages(texts, least):
    """Each text without the lines of any run that an earlier one has, trying all runs."""
    seen, out = set(), []
    for text in texts:
        lines = [(i, line.strip(" ")) for i, line in enumerate(text.split("\n")) if line.strip(" ")]
        gone, own = set(), set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(line for _, line in lines[a:b])
                if sum(len(line.split(" ")) for line in run) >= least:
                    own.add(run)
                    if run in seen:
                        gone.update(range(lines[a][0], lines[b - 1][0] + 1))
        seen |= own
        out.append("\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone))
    return out


def test_removed_lines_equal_those_of_trying_all_runs(docs):
    four = ["a a a a", "x x x x", "c c c c", "b b b b"]
    scattered = ["\n".join(four[:3]), four[3], "a a a a\nb b b b\nc c c c"]
    pick = random.Random(8)
    lines = [" ".join(pick.choice("pqrst") for _ in range(pick.randint(1, 5))) for _ in range(9)] + [""]
    texts = scattered + ["\n".join(pick.choice(lines) for _ in range(pick.randint(1, 9))) for _ in range(250)]
    got = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(docs(texts)).collect()}
    assert [got[i] for i in range(len(texts))] == _without_earlier_passages(texts, line_dedup.LEAST_WORDS)
    assert got[2] == texts[2]


def test_alignments_rise_and_are_few():
    assert line_dedup.alignments([5, 1, 2, 9, 3]) == [[1, 2, 4], [0, 3]]
    assert line_dedup.alignments([2, 2, 2]) == [[2], [1], [0]] and line_dedup.alignments([]) == []

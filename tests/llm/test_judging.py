"""Quality rules, the language model, toxicity and personal data."""

import math
import os
import random
import re
from collections import Counter

import pytest
import zstandard
from conftest import data_dir
from pyspark.sql import functions as F

from fleetlens.llm import bpe, encoders, language_model, pii, quality, toxicity


def _prose(pick, n):
    syllables = [a + b + c for a in "bdfglmnprst" for b in "aeiou" for c in ("", "n", "r")]
    return " ".join("".join(pick.choice(syllables) for _ in range(pick.randint(1, 4))) for _ in range(n))


def test_rules_and_compression(docs):
    pick = random.Random(1)
    noise = " ".join("".join(chr(pick.randint(33, 126)) for _ in range(8)) for _ in range(200))
    texts = [_prose(pick, 300), "again " * 300, noise, "too short", None, "a b c\nd\na b c\n\n\n"]
    got = {r["doc_id"]: r for r in quality.quality_rules(docs(texts)).collect()}
    assert [got[i]["kept"] for i in range(6)] == [True, False, False, False, False, False]
    assert (got[2]["base_failed"], got[4]["n_words"]) == (False, 0)
    assert tuple(got[5][c] for c in ("n_words", "word_chars", "n_dup_lines", "n_repeat_words")) == (7, 7, 1, 6)


def test_long_clean_texts_are_kept(spark, docs):
    tables = [spark.read.parquet(os.path.join(data_dir("sf0.1"), f"{name}.parquet")) for name in ("documents", "labels")]
    rows = tables[0].join(tables[1].filter("quality = 1"), "doc_id").filter("lang = 'de'").orderBy("doc_id").collect()
    clean = "\n".join({r["text"][100:160]: r["text"] for r in rows}.values())
    table = "\n".join(f"{i * i % 97} | total | amount | {i % 7}" for i in range(40_000))
    got = quality.quality_rules(docs([clean, clean[:300_000], table, clean[:300_000] + table])).orderBy("doc_id").collect()
    assert len(clean) > 1_000_000 and [r["kept"] for r in got] == [True, True, False, False]
    assert quality.CompressionBands().limits(35_000)[1] > 2.79  # legal prose such as long licences


def _plain_rules(text):
    """The measures and the verdict of a text under 64 KB, counted the slow way."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    failed = len(words) < 50 or 2 * len(repeated) > len(words)

    def outside(data):
        limits = quality.CompressionBands().limits(len(data))
        return limits is not None and not limits[0] <= len(data) / len(zstandard.compress(data, 3)) <= limits[1]

    data = text.encode()
    chunks = [data[i:i + 4096] for i in range(0, len(data), 4096)]
    bad = len(chunks) > 1 and 2 * sum(map(outside, chunks)) > len(chunks)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(line in lines[:i] for i, line in enumerate(lines)),
            len(repeated), failed, not (failed or outside(data) or bad))


def test_rules_equal_plain_counts(docs):
    pick = random.Random(9)
    texts = []
    for i in range(60):
        pool = _prose(pick, pick.choice([4, 30, 400])).split() + ["#", "a|b", "\u00a0", "\x1c", "ß", "日本"]
        texts.append("".join(pick.choice(pool) + pick.choice("     \n\n\t\r\v\f") for _ in range(pick.choice([5, 60, 300, 1500]))))
    got = quality.quality_rules(docs(texts)).orderBy("doc_id").collect()
    assert [tuple(r)[1:8] for r in got] == [_plain_rules(t) for t in texts]
    assert {r["kept"] for r in got} == {r["base_failed"] for r in got} == {True, False}


def test_repeated_rows_and_empty_tables(docs, tokenizers):
    pick = random.Random(4)
    frame = docs([_prose(pick, 80) for _ in range(12)] + [None])
    trusted, lexicon = frame.filter("doc_id < 8").select("doc_id"), toxicity.Lexicon({" bad ": 1.0}, {})
    codec = os.path.join(tokenizers, "word_bpe_49k.json")
    for judge in (quality.quality_rules, pii.personal_data, lambda d: toxicity.toxicity(d, lexicon), lambda d: bpe.encode_documents(d, codec)):
        once, twice = judge(frame).collect(), judge(frame.union(frame)).collect()
        assert len(once) == 13 and Counter(map(str, twice)) == Counter(map(str, once + once))
        assert judge(docs([])).isEmpty()
    # the model learns a repeated trusted row twice, so only the others' verdicts must stay
    others = frame.filter("doc_id >= 8")
    once, twice = (language_model.quality_by_perplexity(d, trusted).collect() for d in (frame, frame.union(others)))
    assert len(once) == 13 and Counter(r["doc_id"] for r in twice) == {i: 1 + (i >= 8) for i in range(13)}
    assert {(r["doc_id"], r["kept"]) for r in twice} == {(r["doc_id"], r["kept"]) for r in once}


def _plain_discounts(counts):
    n = Counter(counts)
    if not all(n[i] for i in (1, 2, 3, 4)):
        return lambda c: min(c, 3) / 2
    y = n[1] / (n[1] + 2 * n[2])
    return lambda c: 0 if c == 0 else min(max((i := min(c, 3)) - (i + 1) * y * n[i + 1] / n[i], 0.05), i)


def _plain_model(trusted, tokenizer):
    """Interpolated modified Kneser-Ney over pairs of tokens, from plain counts."""
    vocabulary = range(max(tokenizer.get_vocab().values()) + 1)
    split = lambda text: ["<start>", *tokenizer.encode(text, add_special_tokens=False).ids]
    pairs = Counter(p for t in trusted for p in zip(split(t), split(t)[1:]))
    after, times = Counter(w for _, w in pairs), Counter(w for t in trusted for w in split(t)[1:])
    off, off_after = _plain_discounts(pairs.values()), _plain_discounts(after.values())
    left = sum(map(off_after, after.values())) / len(vocabulary)

    def probability(before, word, own=()):
        others = after[word] if times[word] > sum(w == word for _, w in own) else 0
        alone = (others - off_after(others) + left) / len(pairs)
        followers = [n for (first, _), n in pairs.items() if first == before]
        if not followers:
            return alone
        count = pairs[before, word] - own.count((before, word))
        return (max(count - off(count), 0) + sum(map(off, followers)) * alone) / sum(followers)

    return vocabulary, split, probability


@pytest.mark.parametrize("known_share", [2.0 ** -18, 0.05])
def test_perplexity_equals_plain_counts(docs, monkeypatch, tokenizers, known_share):
    monkeypatch.setattr(language_model, "SHARD_CHARS", 300)
    monkeypatch.setattr(language_model, "PART_WORDS", 100)
    monkeypatch.setattr(language_model, "KNOWN", known_share)
    pick = random.Random(6)
    letters = "aaaaaabbbbcccddefgh"  # some pairs are frequent, some rare
    texts = [" ".join(pick.choice(letters) for _ in range(40)) for _ in range(20)] + ["a b new", None, " \n", "a"]
    texts[0] += " once only"
    frame = docs(texts).withColumn("trusted", F.col("doc_id") < 12)
    got = {r["doc_id"]: r["perplexity"] for r in language_model.perplexities(frame, ("doc_id",)).collect()}
    vocabulary, split, probability = _plain_model(texts[:12], encoders.load_library(os.path.join(tokenizers, "byte_bpe_50k.json")))
    for i, text in enumerate(texts):
        if text and text.split():
            own = list(zip(split(text), split(text)[1:]))
            logs = [math.log(probability(*p, own if i < 12 else ())) for p in own]
            assert got[i] == pytest.approx(math.exp(-sum(logs) / len(logs)), rel=1e-5)
    assert len(got) == 24 and got[21] is None and got[22] is None
    for before in ("<start>", *split("a h once never")[1:]):
        assert sum(probability(before, w) for w in vocabulary) == pytest.approx(1)


def test_rare_words_count_however_large_the_share_of_known_pairs(docs, monkeypatch):
    monkeypatch.setattr(language_model, "KNOWN", 0.05)
    pick = random.Random(7)
    common = lambda: [pick.choice(["river", "stone", "light", "under"]) for _ in range(60)]
    texts = [" ".join([*common(), "quartz lantern"]) for _ in range(6)]
    # the same frequent words, then a rare phrase that trusted texts have, or its words the other way round
    start = " ".join(common())
    texts += [f"{start} quartz lantern", f"{start} lantern quartz"]
    frame = docs(texts).withColumn("trusted", F.col("doc_id") < 6)
    got = {r["doc_id"]: r["perplexity"] for r in language_model.perplexities(frame, ("doc_id",)).collect()}
    assert got[6] < 0.95 * got[7]


def test_model_tells_noise_and_repeats_apart(docs):
    pick = random.Random(2)
    texts = [_prose(pick, 120) for _ in range(40)] + ["### $$$ %%% &&& " * 20, None, ""]
    often = texts[0].split()[0]
    texts += [f"{often} " * 200, " | ".join(texts[1].split()[:3]) + " | " + " | ".join(f"x{i}" for i in range(100))]
    frame = docs(texts)
    trusted = frame.filter("doc_id < 30").select("doc_id")
    got = {r["doc_id"]: r for r in language_model.quality_by_perplexity(frame, trusted).collect()}
    limit = max(got[i]["perplexity"] for i in range(30))
    assert all(r["threshold"] == limit for r in got.values())
    assert [got[i]["kept"] for i in range(45)] == [i < 40 and got[i]["perplexity"] <= limit for i in range(45)]
    assert sum(got[i]["kept"] for i in range(40)) >= 39
    assert language_model.quality_by_perplexity(frame.limit(0), trusted).isEmpty()


def test_toxicity_is_learned_and_sees_through_disguise(spark, docs):
    pick = random.Random(3)
    # Insults and labels are made up for the test.
    texts = [_prose(pick, 60) + (" you zorgle " if i % 4 == 0 else " zorgle juice " if i % 4 == 1 else " ") + _prose(pick, 60) for i in range(160)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)], "doc_id bigint, toxic int")
    lexicon = toxicity.learn_lexicon(docs(texts), labels, toxicity.Training(support=15, odds=2.0))
    texts += ["you Z0RGLE there", "you zоrglе there", None, ""]
    got = {r["doc_id"]: r for r in toxicity.toxicity(docs(texts), lexicon).collect()}
    assert [got[i]["predicted"] for i in range(120, 164)] == [int(i % 4 == 0) for i in range(120, 160)] + [1, 1, 0, 0]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert toxicity.keep_harmless(docs(texts), lexicon).count() == len(texts) - sum(r["predicted"] for r in got.values())
    assert toxicity.learn_lexicon(docs(texts), labels.filter("toxic = 0")).entries == {}


def test_toxicity_equals_a_plain_search(docs):
    pick = random.Random(8)
    # The lexicon is made up for the test.
    lexicon = toxicity.Lexicon({" zorgle ": 2.0, " blib": 1.5, " a ": 0.25}, {" zorgle juice ": -2.0}, 0.7)
    pool = ["zorgle", "Zorgle,", "juice", "blib", "blibber", "ablib", "a", "A", "word", "\n"]
    texts = [" ".join(pick.choice(pool) for _ in range(pick.randint(0, 60))) for _ in range(80)]
    got = toxicity.toxicity(docs(texts), lexicon).orderBy("doc_id").collect()
    for row, text in zip(got, texts, strict=True):
        words = toxicity.fold(text)
        found = sum(weight * sum(words.startswith(phrase, i) for i in range(len(words)))
                    for phrase, weight in [*lexicon.entries.items(), *lexicon.exceptions.items()])
        evidence = max(0.0, found) / max(1, len(words.split())) ** 0.25
        assert row["score"] == pytest.approx(evidence / (evidence + 0.7))


#: The base kinds as plain patterns, to search with Python.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def _valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in match.split(".")),
            "card": 13 <= len(digits) <= 19 and _luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def test_personal_data_equals_a_plain_search(docs):
    pick = random.Random(4)
    # Addresses and numbers are made up for the test.
    texts = ["a@b.com_x@c.de 1.2.3.4.5.6.7.8 007.0.0.255", "é𝒳 4111 1111 1111 1111 x@y.zz", "+1 (988) 555-2485 4524", None, "", "1" * 4000, "b" * 4000]
    texts += ["".join(pick.choice("0123456789 .-+()@ab") for _ in range(60)) for _ in range(400)]
    spans = pii.span_list(*(F.col(k.name) for k in pii.BASE))
    for row in pii.personal_data(docs(texts)).select("doc_id", spans.alias("spans")).collect():
        text = texts[row["doc_id"]] or ""
        assert row["spans"] == ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in PLAIN.items() for m in re.finditer(p, text) if _valid(k, m.group()))


# Numbers and addresses are made up for the test or published as examples.
@pytest.mark.parametrize("text,masked", [
    ("iban GB82 WEST 1234 5698 7654 32.", "iban <iban>."), ("iban GB83 WEST 1234 5698 7654 32.", "iban GB83 WEST 1234 5698 7654 32."),
    ("IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", "IBAN <iban> BIC COBADEFFXXX"),
    ("NO93 8601 1117 947 12 GB82WEST12345698765432 OK", "<iban> 12 <iban> OK"),
    ("SSN 123-45-6789, 234-56-7890", "SSN <ssn>, <ssn>"), ("123-45-6789 (SSN)", "<ssn> (SSN)"),
    ("SSN\n" + "123-45-6789\n" * 60, "SSN\n" + "<ssn>\n" * 60),
    ("SSN 123-45-6789. " + "Other words. " * 4 + "234-56-7890", "SSN <ssn>. " + "Other words. " * 4 + "234-56-7890"),
    ("my ssn is 123-45-6789", "my ssn is <ssn>"), ("part 123-45-6789", "part 123-45-6789"), ("mail a@b.cc now", "mail <email> now"),
    ("nothing", "nothing"), (None, None)])
def test_masking(docs, text, masked):
    assert pii.mask_personal_data(docs([text])).select("text", "n_tokens").first() == (masked, 7)


def test_trusted_ids_are_found_by_bitmaps_and_by_joining(spark, monkeypatch):
    rows = [(i, "x") for i in (-70_000, -1, 0, 1, 7, 8, 32_767, 32_768, 32_769, 2**40, 2**62, None, 7)]
    docs = spark.createDataFrame(rows, "id bigint, text string")
    ids = docs.filter("id in (-70000, 0, 7, 32768, 32769, 1099511627776)").select("id")
    want = Counter((i, i in (-70_000, 0, 7, 32_768, 32_769, 2**40)) for i, _ in rows)
    for most in (language_model.MOST_BITMAPS, 0):
        monkeypatch.setattr(language_model, "MOST_BITMAPS", most)
        assert Counter((r["id"], r["trusted"]) for r in language_model._marked(docs, ids).collect()) == want

"""Quality, toxicity, language and secrets on small texts made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hexcast.llm import language, quality, rules, secrets, toxicity
from hexcast.llm.automata import Automaton
from hexcast.llm.models import BoostedTrees

WORDS = {"en": "the of and house river water green little walking thing", "de": "der die und ist haus wasser schön straße kleine gehen"}


def prose(r, lang, n):
    return " ".join(r.choice(WORDS[lang].split()) + r.choice("abcdefghijklmnop") for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Prose, junk, insults, and odd rows, with labels for most."""
    r, rows, labels = random.Random(4), [], []
    for i in range(600):
        lang, bad, rude = r.choice(["en", "de"]), r.random() < 0.2, r.random() < 0.2
        words = prose(r, lang, r.randrange(60, 120)).split()
        if bad:
            words = [w.upper() + r.choice(["***", "###", "!!"]) for w in words]
        if rude:
            words.insert(r.randrange(len(words)), r.choice(["Dolt", "nitwit"]))
        rows.append((i, " ".join(words), lang, f"s{i % 7}", "x"))
        labels.append((i, int(not bad), int(rude)))
    odd = [(1000, None, None, None, "x"), (1001, "", "en", "s1", "x"), (1002, "a", None, "s1", "x"), (None, "a b c", "en", None, "x"), (1003, "12 34 !!", "de", "s2", "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, source string, host string").repartition(5)
    return docs.cache(), spark.createDataFrame(labels[:450] + [(1001, None, None)], "doc_id long, quality int, toxic int").cache(), {i: (q, t) for i, q, t in labels}


def accuracy(rows, truth, field, side):
    held = [(r[field], truth[r["doc_id"]][side]) for r in rows if r["doc_id"] is not None and 450 <= r["doc_id"] < 600]
    return sum(bool(a) == bool(b) for a, b in held) / len(held)


def test_quality_on_held_out_rows(corpus):
    docs, labels, truth = corpus
    found = quality.classify(docs, labels)
    assert found.columns == [*docs.columns, "quality"]
    rows = found.select("doc_id", "quality.*").collect()
    assert len(rows) == docs.count() and accuracy(rows, truth, "kept", 0) > 0.97
    assert quality.classify(docs, labels.limit(0)).where("quality.kept").count() == docs.count()


def test_small_sites_stay_near_the_corpus(spark):
    rows = [("big", "a", 0.1)] * 300 + [("fine", "a", 0.9)] * 300 + [("new", "a", 0.1), (None, None, 0.5)]
    shares = {r["host"]: r["share"] for r in quality.site_shares(spark.createDataFrame(rows, "host string, path string, p double")).collect()}
    assert shares["big"] < 0.15 and shares["fine"] > 0.85 and 0.15 < shares["new"] < 0.5


def test_toxicity_on_held_out_rows(corpus):
    docs, labels, truth = corpus
    chain = toxicity.fit(docs, labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic"), ["junk", "toxic"])
    rows = toxicity.classify(docs, chain).select("doc_id", (F.col("toxicity.toxic") > 0.5).alias("toxic")).collect()
    assert accuracy(rows, truth, "toxic", 1) > 0.97


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {j for i in range(len(words) - 2) if grams[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_counts_and_rules(spark, corpus):
    docs, labels, truth = corpus
    texts = [None, "", "\n\n a\n a\na \n a", "é ü é ü é ü é # | <b>", "x y z x y z", "a b\x0bc\x1cd\n\ta b\x0bc\x1cd", "w " * 60, prose(random.Random(1), "en", 50)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    trees = rules.fit(docs, labels)
    got = {r["doc_id"]: r["verdict"] for r in rules.judge(table, trees).collect()}
    for i, text in enumerate(texts):
        want = counts(text)
        assert tuple(got[i])[:5] == want, text
        assert got[i]["base_failed"] == (want[0] < 50 or 2 * want[4] > want[0])
    assert got[7]["kept"]
    assert accuracy(rules.judge(docs, trees).select("doc_id", "verdict.*").collect(), truth, "kept", 0) > 0.97


def test_trees_keep_their_directions():
    r = np.random.default_rng(3)
    x = r.uniform(size=(2000, 2))
    y = (r.uniform(size=2000) < 0.5 + 0.4 * np.sin(9 * x[:, 0]) * x[:, 1]).astype(float)
    trees = BoostedTrees([-1, 0]).fit(x, y)
    grid = np.stack(np.meshgrid(np.linspace(0, 1, 50), np.linspace(0, 1, 20)), axis=-1)
    scores = trees.predict(grid.reshape(-1, 2)).reshape(20, 50)
    assert (np.diff(scores, axis=1) <= 1e-12).all() and np.ptp(scores) > 0.1


def test_languages(corpus):
    docs, _, _ = corpus
    profiles = language.learn(docs.where("doc_id < 300"))
    rows = {r["doc_id"]: r for r in language.identify(docs, profiles).select("doc_id", "lang", "language").collect()}
    held = [rows[i]["lang"] == rows[i]["language"]["lang"] for i in range(300, 600)]
    assert sum(held) / len(held) > 0.97
    assert [rows[i]["language"]["lang"] for i in (1000, 1001, 1003)] == ["und"] * 3
    assert all(0 <= r["language"]["score"] <= 1 for r in rows.values())
    assert {r[0] for r in language.identify(docs, {}).select("language.lang").distinct().collect()} == {"und"}


def test_secrets(spark):
    """All credentials here are random strings made up for the test."""
    r = random.Random(6)
    key = lambda: "AKIA" + "".join(r.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567") for _ in range(16))
    texts = [f"some words {key()} and more" for _ in range(80)]
    odd = ["token=secret: abcdefghijklmnop", 'é Api_Key = "abcdefghijkl" x', "ſecret=abcdefghijklmnop", "0123456789abcdef0", "AKIAAKIA2345678901", "password:short", None, "", "a" * 15]
    hidden = "ASIA" + key()[4:]
    docs = spark.createDataFrame(list(enumerate([*texts, *odd, f"{hidden}, plain-words-with-hyphens-10-20"])), "doc_id long, text string")
    found = {r["doc_id"]: [tuple(s)[:3] for s in r["secrets"]] for r in secrets.scan_secrets(docs, secrets.learn_formats(docs)).collect()}
    assert all(found[i] == [("access", 11, 31)] for i in range(80))
    assert [found[80 + i] for i in range(9)] == [[], [("assign", 2, 25)], [], [("hex", 0, 17)], [("access", 0, 18)], [], [], [], []]
    assert found[89] == [("format", 0, 20)]
    clean = [r["text"] for r in secrets.redact(docs, secrets.learn_formats(docs)).orderBy("doc_id").collect()]
    assert clean[0] == "some words [access] and more" and clean[86] is None


def test_bare_keys_with_few_digits_are_found_and_words_are_not(spark):
    """All credentials here are random strings made up for the test."""
    r = random.Random(9)
    key = lambda n, chars="ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789": "".join(r.choice(chars) for _ in range(n))
    words = "understanding responsibility configuration international Representatives well-established characteristics documentation simultaneously"
    docs = spark.createDataFrame([(i, f"{words} token: {key(r.choice([12, 16, 20]))}") for i in range(300)], "doc_id long, text string")
    formats = secrets.learn_formats(docs)
    letters = [key(n, "BCDFGHJKLMNPQRSTVWXZbcdfghjklmnpqrstvwxz") for n in (12, 16, 20) for _ in range(100)]
    assert sum(secrets.find(f"see {k} now", formats) == [("format", 4, 4 + len(k), k)] for k in letters) >= 0.95 * len(letters)
    assert secrets.find(words, formats) == []


def test_formats_are_learned_from_whole_credentials(spark):
    """All credentials here are random strings made up for the test."""
    r = random.Random(4)
    start = "".join(r.choice("0123456789abcdef") for _ in range(250))
    ends = ["".join(r.choice("0123456789abcdef") for _ in range(12)) for _ in range(30)]
    docs = spark.createDataFrame([(i, start + end) for i, end in enumerate([*ends, ends[0]])], "doc_id long, text string")
    assert {row["secret"] for row in secrets.known_secrets(docs).collect()} == {start + end for end in ends}


def test_numbers_are_scored_and_ordinary(spark):
    """All credentials and numbers here are random strings made up for the test."""
    r = random.Random(8)
    number = lambda n: "".join(r.choice("0123456789") for _ in range(n))
    key = lambda n: "".join(r.choice("0123456789abcdefABCDEF") for _ in range(n))
    docs = spark.createDataFrame([(i, f"call {number(13)} or {number(12)} on {number(14)}, token: {key(16)}") for i in range(200)], "doc_id long, text string")
    formats = secrets.learn_formats(docs)
    assert all(secrets.find(f"order {number(n)} is here", formats) == [] for n in (12, 14, 15) for _ in range(50))
    # Where words are all that is ordinary, a long number of a learned format stands out.
    words = spark.createDataFrame([(i, f"some ordinary words, token: {number(15)}") for i in range(200)], "doc_id long, text string")
    formats = [secrets.Format(f.automaton, f.least, [[-9.0] * 128] * 128) for f in secrets.learn_formats(words)]
    assert secrets.find("order 492912341234123 is here", formats) == [("format", 6, 21, "492912341234123")]


def test_automaton_generalises():
    r = random.Random(2)
    sample = ["ab-" + "".join(r.choice("0123456789") for _ in range(8)) for _ in range(200)]
    automaton = Automaton(sample)
    assert len(automaton.counts) < 20
    assert automaton.likelihood("ab-99999999") > float("-inf") == automaton.likelihood("xy")

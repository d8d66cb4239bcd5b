"""Groups of alike documents, held against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from hexcast.llm import jaccard
from hexcast.llm.components import components


def shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def brute_force(texts, k, percent):
    sets, group = [shingles(t, k) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def texts(seed=1):
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(r.randrange(1, 4)))
    line = " ".join(word() for _ in range(12))
    out = [None, "", " \n", "one", "One", "two words", "TWO\twords", "É a b c", "é a b c", "x " * 50, "x " * 60]
    for _ in range(25):
        base = [word() for _ in range(r.randrange(3, 90))]
        for _ in range(r.randrange(1, 9)):
            copy = list(base)
            for _ in range(r.randrange(0, 4)):
                copy[r.randrange(len(copy))] = word()
            out.append(" ".join(copy) + (" " + line if r.random() < 0.3 else ""))
    return out


@pytest.mark.parametrize(("k", "percent", "part"), [(3, 90, 4_000_000), (5, 80, 4_000_000), (2, 80, 300)])
def test_equals_all_pairs(spark, monkeypatch, k, percent, part):
    monkeypatch.setattr(jaccard, "PART", part)
    rows = texts(k)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").withColumn("node", F.lit("x")).repartition(6)
    got = {r[0]: (r[1], r[2]) for r in jaccard.near_duplicates(docs, k, percent).collect()}
    assert [got[i] for i in range(len(rows))] == brute_force(rows, k, percent)


def test_search_in_a_block():
    r = np.random.default_rng(2)
    base = np.unique(r.integers(0, 2**63, 400).astype(np.uint64))
    sets = [np.sort(np.delete(base, r.integers(0, len(base), r.integers(0, 30)))) for _ in range(60)] + [base[:40], np.sort(base[:37])]
    group = jaccard.linked(sets, 90)
    want = brute_force_sets([set(s.tolist()) for s in sets], 90)
    assert group.tolist() == want


def brute_force_sets(sets, percent):
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(900, 901), (7, 7)], "a long, b long")
    assert {r[0]: r[1] for r in components(edges).collect()} == {i: 0 for i in range(1, 201)} | {901: 900}


def test_a_short_text_alone_in_its_slice_is_a_candidate(spark):
    hasher, _ = jaccard.promising(5, 90)
    texts = (" ".join(f"w{i}x{j}" for j in range(8)) for i in range(1000))
    unseen = next(t for t in texts if not len(hasher(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t)]))[0]))
    docs = spark.createDataFrame([(1, unseen)], "doc_id long, text string")
    assert jaccard.candidate_sets(docs, 5, 90).count() == 1


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "a b c"), (1, "a b c"), (1, "d e f"), (2, "A b c"), (None, "a b c"), (None, "g h i"), (None, "g h i"), (None, "G h i"), (3, "d e f"), (3, "j k l"), (4, None), (5, ""), (5, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, _0 string").repartition(4)
    kept = [(r["doc_id"], (r["text"] or "").lower()) for r in jaccard.one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, "a b c"), (1, "d e f"), (None, "g h i"), (3, "j k l"), (4, ""), (5, "")], key=str)


def test_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard.near_duplicates(docs).count() == 0
    docs = spark.createDataFrame([(5, "a b c"), (5, "a b c"), (None, "a b c"), (3, "A b c")], "doc_id long, text string")
    assert sorted(map(str, jaccard.near_duplicates(docs).collect())) == sorted(map(str, [(5, 1, 3)] * 2 + [(None, 1, 3), (3, 1, 3)])) or {r[2] for r in jaccard.near_duplicates(docs).collect()} == {3}

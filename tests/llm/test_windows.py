"""Removal of repeated passages, held against a search over all windows."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from hexcast.llm import windows


def brute_force(texts, length):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + length]) for w in words for i in range(len(w) - length + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - length + 1) if seen[tuple(w[i : i + length])] > 1 for j in range(i, i + length)}
        out.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


def test_equals_brute_force(spark, monkeypatch):
    r = random.Random(5)
    passage = [" ".join(r.choice("abcdefgh") * 3 for _ in range(n)) for n in (5, 6, 9, 30)]
    texts = [None, "", "one", "é a b c d", passage[1], passage[1], "x " * 40, passage[3] * 300]
    for _ in range(300):
        own = [r.choice("stuvwxyz") * r.randrange(1, 9) for _ in range(r.randrange(30))]
        own.insert(r.randrange(len(own) + 1), r.choice(passage) if r.random() < 0.5 else "-")
        texts.append(r.choice([" ", "\n", " \t"]).join(own))
    docs = spark.createDataFrame([*enumerate(texts), (None, passage[0]), (None, passage[0])], "doc_id long, text string").withColumn("_0", F.lit(1)).repartition(7)
    got = windows.drop_repeated(docs, length=5)
    assert got.columns == ["doc_id", "text", "_0", "cut"]
    rows = {r["doc_id"]: tuple(r["cut"]) for r in got.collect() if r["doc_id"] is not None}
    want = brute_force([*texts, passage[0], passage[0]], 5)
    assert [rows[i] for i in range(len(texts))] == want[: len(texts)]
    assert got.count() == len(texts) + 2


def test_empty_table(spark):
    assert windows.drop_repeated(spark.createDataFrame([], "doc_id long, text string")).count() == 0

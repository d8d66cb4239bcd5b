"""Benchmark passages in documents, held against a search for every window at every place."""

import random
import re

import pytest
from pyspark.sql import functions as F

from hexcast.llm import decontamination


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, window=10):
    mine, hit, found = words(text), set(), set()
    for item, other in items:
        other = words(other)
        size = min(window, len(other))
        cut = {tuple(other[i : i + size]) for i in range(len(other) - size + 1)} if size else set()
        for i in range(len(mine) - size + 1):
            if tuple(mine[i : i + size]) in cut:
                hit |= set(range(i, i + size))
                found.add(item)
    return len(mine), len(hit), sorted(i for i in found if i is not None)


def tables():
    r = random.Random(5)
    some = lambda n: " ".join(r.choice(["a", "B", "é", "É", "the", "c3", "x"]) for _ in range(n))
    items = [(i, some(r.randrange(10, 30))) for i in range(12)]
    items += [(20, "Short item."), (21, "one two three four five six seven eight nine"), (22, ""), (23, None), (24, "..."), (None, "without an id " * 4), (25, items[0][1]), (25, items[0][1])]
    texts = [None, "", "!?", "short, ITEM", "a short item, shortitem", "one two three four five six seven eight ten", "İstanbul " * 12, "without an id " * 9]
    texts += [some(50) for _ in range(40)] + [f"{some(5)} {r.choice(items[:12])[1].upper()}! {some(9)}" for _ in range(20)]
    # Repeated rows, and a very long text that holds items at both ends.
    texts += texts[-2:] + [items[3][1] + " z" * 60_000 + " " + items[4][1]]
    return texts, items


@pytest.mark.parametrize("part", [5, decontamination.PART])
def test_equals_the_plain_version(spark, part):
    texts, items = tables()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("words", F.lit("a clashing name"))
    long_items = [i for i in items if part > 5 or len(words(i[1])) in (2, 10)]
    found = decontamination.find_benchmark(docs, spark.createDataFrame(long_items, "item_id long, text string"), part=part)
    assert found.columns == ["doc_id", "text", "words", "contamination"]
    got = {r["doc_id"]: tuple(r["contamination"]) for r in found.collect()}
    assert [got[i] for i in range(len(texts))] == [plain(t, long_items) for t in texts]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r["contamination"]) for r in decontamination.find_benchmark(docs, items).collect()] == [(2, 0, [])]
    assert decontamination.find_benchmark(docs.limit(0), items).count() == 0

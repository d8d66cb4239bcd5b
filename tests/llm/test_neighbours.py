"""Nearest vectors, held against all inner products."""

import numpy as np
from pyspark.sql import functions as F

from hexcast.llm import neighbours


def exact(ids, vectors, query, nearest):
    scores = vectors @ vectors[query]
    order = [i for i in np.lexsort((ids, -scores)) if i != query][:nearest]
    return [(int(ids[i]), float(scores[i])) for i in order]


def test_odd_vectors_and_ties(spark):
    rows = [(i, [float(i % 5), 1.0, float(i % 3)]) for i in range(40)]
    odd = [(100, None), (120, [0.0, 0.0, 0.0]), (140, [1.0, None, 2.0]), (160, [float("nan"), 1.0, 1.0]), (180, [float("inf"), 1.0, 1.0]), (200, [5.0, 5.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("block", F.lit("x"))
    got = {}
    for r in neighbours.nearest_vectors(table, F.col("vec_id") % 20 == 0, 7).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    ids, vectors = np.arange(40), np.array([v for _, v in rows])
    assert got == {q: exact(ids, vectors, q, 7) for q in (0, 20)}
    assert neighbours.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_recall_beside_a_few_long_vectors():
    vectors = np.random.default_rng(5).standard_normal((8192, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[:3] *= [[2], [4], [10]]
    ids, asked = np.arange(8192), np.arange(100, 160)
    query, found, score = neighbours.search(ids, vectors, asked, vectors[asked], 20)
    hits = 0
    for q in asked:
        mine = found[query == q][np.argsort(-score[query == q])[:20]]
        hits += len({*mine.tolist()} & {i for i, _ in exact(ids, vectors, q, 20)})
    assert hits / (20 * len(asked)) >= 0.9


def test_recall_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VECTORS", 1500)
    monkeypatch.setattr(neighbours, "QUERIES", 40)
    vectors = np.random.default_rng(1).standard_normal((6000, 32)) * np.random.default_rng(2).uniform(0.5, 2, (6000, 1))
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest_vectors(table, F.col("vec_id") % 60 == 0).collect():
        got.setdefault(r["query_id"], set()).add(r["vec_id"])
    ids = np.arange(6000)
    hits = sum(len(got[q] & {i for i, _ in exact(ids, vectors, q, 20)}) for q in range(0, 6000, 60))
    assert hits / (20 * len(got)) >= 0.9 and all(len(v) == 20 for v in got.values())

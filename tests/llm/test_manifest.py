"""The hash tree of a dataset, held against one that is built level by level."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from hexcast.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars = row
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text))


def tree(leaves):
    """The root, and the digests beside each leaf's way up."""
    beside, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, place in enumerate(at):
            beside[i] += leaves[place ^ 1 : (place ^ 1) + 1]
            at[i] = place // 2
        leaves = [digest(leaves[i : i + 2]) for i in range(0, len(leaves), 2)]
    return leaves[0], beside


def plain(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    parts = [sorted(((r[0] is not None, r[0] or 0, leaf(r)) for r in rows if r[2] == lang)) for lang in langs]
    lower = [tree([x for _, _, x in part]) for part in parts]
    root, above = tree([subroot for subroot, _ in lower])
    return sorted((r[2], subroot, root, "".join(own + top)) for part, (subroot, beside), top in zip(parts, lower, above) for r, own in zip(part, beside))


def rows():
    # Invented rows: one language of 300 documents, some of few, null and odd values, repeated rows.
    out = [(i * 7 % 300, f"text {i}", "en", "web", i) for i in range(300)] + [(i, "é" * i, "dé", None, None) for i in range(5)]
    return out + [(1000, None, None, "web", 3), (1001, "", "", "", 0), (None, "no id", "en", "x", 1), (5, "again", "fr", "x", 1), (5, "again", "fr", "x", 1), (5, "other", "fr", "x", 1), (9, "x" * 300_000, "long", "x", 1)]


@pytest.mark.parametrize("span", [2, manifest.LEVELS])
def test_equals_the_plain_version(spark, span):
    docs = spark.createDataFrame(rows(), SCHEMA).withColumns({"digest": F.lit(1), "proof": F.lit(2)}).repartition(7)
    found = manifest.list_documents(docs, {"n_chars": F.when(F.col("doc_id") % 2 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}, span)
    listed = found.select("*", manifest.neighbours(F.col("proof")).alias("beside"), manifest.fold(F.col("leaf"), F.col("proof")).alias("true"), manifest.fold(F.col("claimed"), F.col("proof")).alias("copy")).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], r["beside"]) for r in listed) == plain(rows())
    altered = {r[0] for r in rows() if r[0] is not None and r[0] % 2 == 0 and r[4] is not None}
    assert all(r["true"] == r["root"] for r in listed)
    assert all((r["copy"] == r["root"]) == (r["leaf"] == r["claimed"]) for r in listed)
    assert {r["doc_id"] for r in listed if r["copy"] != r["root"]} == altered


def test_small_tables(spark):
    one = spark.createDataFrame([(1, "a", "en", None, 1)], SCHEMA)
    (row,) = manifest.list_documents(one).collect()
    assert row["leaf"] == row["subroot"] == row["root"] == leaf((1, "a", "en", None, 1)) and row["proof"] == []
    assert manifest.list_documents(one.limit(0)).count() == 0

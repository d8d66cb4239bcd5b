"""The whole pipeline on a few rows made up for the test, odd ones among them."""

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_stages_on_small_tables(spark, scratch, vocabulary):
    r = random.Random(8)
    word = lambda: "".join(r.choice("abcdefghijklm") for _ in range(5))
    prose = [" ".join(word() for _ in range(80)) for _ in range(60)]
    junk = [" ".join(word().upper() + "***" for _ in range(80)) for _ in range(30)]
    passage = " ".join(word() for _ in range(50))
    near = prose[0].replace(prose[0].split()[40], "other")
    own = [" ".join(word() for _ in range(60)) for _ in range(2)]
    odd = [near, f"{own[0]} {passage}", f"{passage} {own[1]}", 'here password = "k3yk3yk3yk3y" ends', None, ""]
    rows = [(i, t, "en", "s", len(t or ""), "x") for i, t in enumerate([*prose, *junk, *odd])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _0 string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(90)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    pieces = corpus_pipeline.run(spark, scratch).orderBy("doc_id", "start").collect()
    ids = {}
    for p in pieces:
        ids.setdefault(p["doc_id"], []).extend(np.frombuffer(p["ids"], np.uint32).tolist())
    library = Tokenizer.from_file(vocabulary)
    texts = {i: library.decode(v[:-1]) for i, v in ids.items() if v[-1] == 1}
    assert set(range(60)) <= set(texts) and not set(range(60, 91)) & set(texts)
    assert [texts[i] for i in range(60)] == prose and [texts[91], texts[92]] == own
    assert "k3yk3y" not in " ".join(texts.values())


def test_repeated_rows_leave_one_text(spark, scratch):
    """The words are made up."""
    r = random.Random(3)
    texts = [" ".join("".join(r.choice("abcdefghijklm") for _ in range(5)) for _ in range(80)) for _ in range(3)]
    docs = spark.createDataFrame([(1, texts[0])] * 3 + [(None, texts[1])] * 2 + [(2, texts[2]), (3, texts[0]), (3, texts[2])], "doc_id long, text string")
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = stage(spark, docs, scratch)
    assert sorted(r["text"] for r in docs.collect()) == sorted(texts)

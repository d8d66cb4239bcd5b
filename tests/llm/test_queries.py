"""The queries over a folder of tables, held against plain versions of what they return."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hexcast.llm import queries


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    """Texts and credentials made up for the test."""
    r = random.Random(12)
    word = lambda: "".join(r.choice("abcdefghiklmnop") for _ in range(r.randrange(2, 8)))
    passage = " ".join(word() for _ in range(50))
    prose = [" ".join(word() for _ in range(r.randrange(40, 90))) for _ in range(60)]
    keys = [f'see token = "{hashlib.md5(str(i).encode()).hexdigest()}" and AKIA{"".join(r.choice("ABC234") for _ in range(16))}, ok' for i in range(25)]
    odd = [None, "", "  \n", "short", f"{passage} tail", f"head {passage}\n{passage}", "the same line\nthe same line\n" * 30, "#$ " * 60]
    return dict(enumerate([*prose, *prose[:3], *keys, *odd]))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, ["en", "de", None][i % 3], f"s{i % 4}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{path}/documents.parquet")
    # Document 0 has two labels.
    labels = [(i, int(i < 60), int(i % 9 == 0)) for i in texts if i % 2 == 0] + [(0, 0, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(7, texts[2])], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    vectors = np.random.default_rng(2).standard_normal((60, 8)).tolist()
    spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").write.parquet(f"{path}/embeddings.parquet")
    return path


def rows(df):
    found = {r["doc_id"]: r.asDict() for r in df.collect()}
    assert all(r.pop("doc_id") == i for i, r in found.items())
    return found


def test_tokens_and_sequences(spark, folder, texts, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    blob = lambda values: np.array(values, "<u4").tobytes()
    want = {i: {"n_tokens": len(v), "ids_sha256": hashlib.sha256(blob(v)).hexdigest(), "decoded_sha256": sha(texts[i] or "")} for i, v in ids.items()}
    assert rows(queries.encoded_documents(spark, folder)) == want
    for p in queries.packed_sequences(spark, folder).collect():
        whole = [*ids[p["doc_id"]], 1]
        assert p["doc_tokens"] == len(whole) and p["ids_crc32"] == zlib.crc32(blob(whole[p["start"] : p["start"] + p["length"]]))


def test_repeated_passages(spark, folder, texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    counts = Counter(tuple(w[j : j + 35]) for w in words.values() for j in range(len(w) - 34))
    want = {}
    for i, w in words.items():
        gone = {j + k for j in range(len(w) - 34) if counts[tuple(w[j : j + 35])] > 1 for k in range(35)}
        want[i] = {"n_words": len(w), "n_removed": len(gone), "kept_sha256": sha(" ".join(x for j, x in enumerate(w) if j not in gone))}
    assert rows(queries.repeated_passages(spark, folder)) == want


def test_secrets(spark, folder, texts):
    patterns = [("assign", r"(?i:(?:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 12), ("access", r"(AKIA[A-Z0-9]+)", 18), ("hex", r"([0-9a-f]+)", 16)]
    got = rows(queries.found_secrets(spark, folder))
    for i, text in texts.items():
        found = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, pattern, least) in enumerate(patterns) for m in re.finditer(pattern, text or "") if len(m[1]) >= least]
        spans = [s for _, _, s in sorted(found)]
        assert [got[i][f"n_{kind}"] for kind, _, _ in patterns] == [sum(n == k for _, k, _ in found) for n in range(3)]
        assert got[i]["base_sha256"] == sha(",".join(spans)) and set(spans) <= set(got[i]["spans"].split(","))


def test_rule_counts(spark, folder, texts):
    got = rows(queries.rule_verdicts(spark, folder))
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[j : j + 3]) for j in range(len(words) - 2))
        again = len({j + k for j in range(len(words) - 2) if windows[tuple(words[j : j + 3])] > 1 for k in range(3)})
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), again)
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert got[i]["base_failed"] == (len(words) < 50 or 2 * again > len(words)) and not (got[i]["base_failed"] and got[i]["kept"])


def test_held_out_and_nearest(spark, folder, texts):
    assert {i: r["held_out"] for i, r in rows(queries.languages(spark, folder)).items()} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in texts}
    vectors = {r["vec_id"]: np.array(r["embedding"]) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    want = {(q, rank + 1): v for q in (0, 20, 40) for rank, v in enumerate(sorted(vectors.keys() - {q}, key=lambda v: -(vectors[q] @ vectors[v]))[:20])}
    assert {(r["query_id"], r["rank"]): r["vec_id"] for r in queries.nearest_embeddings(spark, folder).collect()} == want


def test_manifest_and_passages(spark, folder, texts):
    listed = rows(queries.document_manifest(spark, folder))
    assert {i for i, r in listed.items() if not r["verified"]} == {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 0}
    hit = {i: (r["n_items"], r["items_sha256"]) for i, r in rows(queries.benchmark_passages(spark, folder)).items() if r["contaminated"]}
    assert hit == {2: (1, sha("7")), 62: (1, sha("7"))}


def test_everything_on_empty_tables(spark, folder, tmp_path_factory):
    empty = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "benchmark", "embeddings"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    every = [queries.encoded_documents, queries.packed_sequences, queries.repeated_passages, queries.near_duplicate_groups, queries.quality_verdicts, queries.toxic_documents, queries.rule_verdicts,
             queries.found_secrets, queries.languages, queries.nearest_embeddings, queries.aligned_tokens, queries.benchmark_passages, queries.document_manifest, corpus_pipeline.run]
    assert [q(spark, empty).count() for q in every] == [0] * len(every)

"""Encoding, decoding and packing, held against the tokenizers library."""

import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hexcast.llm import bpe, packing

#: Texts made up for the test.
TEXTS = [
    None, "", " ", "a", "  \n\n x", "it's he'll 're'st '' 's", "naïve 日本語 🙂🙂 ½² 12.5€", "a<|endoftext|> b<|endof", "text|>", "a" * 5000,
    "same", "same", "one\ttwo  three   \r\n", "\x00\x1c\x85 y", "word " * 3000,
]


def texts():
    r = random.Random(3)
    return TEXTS + ["".join(r.choice("aesrtlv' '  \n\t1é!.<|日") for _ in range(r.randrange(40))) for _ in range(400)]


def test_round_trip_equals_the_library(spark, vocabulary):
    rows = texts()
    library = Tokenizer.from_file(vocabulary)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").withColumn("ids", F.lit("a clashing name"))
    got = {r["doc_id"]: r for r in bpe.round_trip(docs, vocabulary).collect()}
    assert len(got) == len(rows)
    for i, text in enumerate(rows):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i]["ids"], np.uint32).tolist() == want
        assert got[i]["decoded"] == library.decode(want, skip_special_tokens=False)


def test_pieces_rebuild_every_document(spark, vocabulary):
    rows = texts()
    library = Tokenizer.from_file(vocabulary)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").withColumn("sequence_id", F.lit(1)).repartition(5, "doc_id")
    pieces = packing.pack(docs, vocabulary).collect()
    by_doc, stream = {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append((p["start"], np.frombuffer(p["ids"], np.uint32).tolist()))
        stream.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
        assert len(p["ids"]) == 4 * p["length"] and zlib.crc32(p["ids"])
    for i, text in enumerate(rows):
        parts = sorted(by_doc[i])
        assert sum((ids for _, ids in parts), []) == library.encode(text or "", add_special_tokens=False).ids + [1]
    assert sorted(stream) == list(range(len(stream)))
    for sequence, parts in stream.items():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == packing.LENGTH or sequence == len(stream) - 1


def test_empty_table(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs, vocabulary).count() == 0
    assert bpe.round_trip(docs, vocabulary).count() == 0

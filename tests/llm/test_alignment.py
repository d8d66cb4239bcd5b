"""Aligned tokens, held against a plain version that compares all pairs of byte ranges."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hexcast.llm import alignment
from hexcast.llm.bpe import byte_letters

#: Texts made up for the test.
TEXTS = [
    None, "", " ", "a", "The tokens of two tokenizers.", "The tokens of two tokenizers.", "  two  spaces \n\n\tand tabs ", "naïve 日本語 🙂 ½² 12.5€",
    "a<|endoftext|> b</s><s>", "a ▁ mark", "zz\x00\x1fqq", "word " * 400, "x" * 700, "The tokens, the tokens, the tokens", "<0x41> é ﬁ",
]


@pytest.fixture(scope="module")
def pieces():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_ranges(parts):
    at, out = 0, []
    for i, part in parts:
        out.append((i, at, at + len(part)))
        at += len(part)
    return out


def plain(texts, vocabulary, pieces):
    a, b, letters = Tokenizer.from_file(vocabulary), sentencepiece.SentencePieceProcessor(model_file=pieces), byte_letters()
    a.encode_special_tokens = True
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    links, rows = [], []
    for text in texts:
        one = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        two = [(i, piece(i)) for i in b.encode(text or "")]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(p for _, p in one) != whole or b"".join(p for _, p in two) != whole:
            one, two = [], []
        one, two = byte_ranges(one), byte_ranges(two)
        links.append([(i, j) for i, s, e in one for j, t, f in two if s < f and t < e])
        ends = sorted({e for _, _, e in one} & {f for _, _, f in two})
        groups = [",".join(str(i) for i, s, e in one if lo < e <= hi) + "|" + ",".join(str(j) for j, t, f in two if lo < f <= hi) for lo, hi in zip([0, *ends], ends)]
        rows.append([len(one), len(two), len(ends), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""])
    counts = Counter(link for some in links for link in some)
    highest = defaultdict(int)
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    return [(n_a, n_b, n_groups, len(some), sum(counts[x] == highest[x[1]] for x in some), sum(counts[x] for x in some), digest) for (n_a, n_b, n_groups, digest), some in zip(rows, links)]


@pytest.mark.parametrize("slice_bytes", [40, alignment.SLICE_BYTES])
def test_equals_the_plain_version(spark, vocabulary, pieces, slice_bytes):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("n_a", F.lit("a clashing name"))
    found = alignment.align_tokenizers(docs, vocabulary, pieces, slice_bytes=slice_bytes)
    assert found.columns == ["doc_id", "text", "n_a", "alignment"]
    got = {r["doc_id"]: tuple(r["alignment"]) for r in found.collect()}
    assert [got[i] for i in range(len(TEXTS))] == plain(TEXTS, vocabulary, pieces)


def test_empty_table(spark, vocabulary, pieces):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokenizers(docs, vocabulary, pieces).count() == 0

"""How the tokens of two tokenizers line up in the same texts.

Both tokenizers cut a text, after one leading space, into tokens that cover its bytes.  Two
tokens are linked where their bytes overlap, and the places where both end a token divide the
text into groups.  How often a pair of ids is linked in the whole corpus tells which token of
one vocabulary stands for which of the other.

Texts are shuffled whole, so that each distinct one is encoded and aligned once and its links
count as often as it occurs.  Aligned texts are kept in slices that name each pair of ids once;
the slices' pair counts are added up over the corpus, and what came out is joined back to each
slice, and from there to the documents.

A text that is null or empty, or whose bytes a tokenizer doesn't give back, has no tokens.  A
long text is aligned whole, in a slice of its own.  Repeated rows each get their text's result.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexcast.llm import scan
from hexcast.llm.bpe import byte_letters
from hexcast.llm.repeats import packed, unpacked
from hexcast.session import stored

#: How byte-level vocabularies of this kind cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text in a slice.  Larger slices name common pairs less often and take more memory.
SLICE_BYTES = 2 << 20
#: A pair of ids is one number: the first id times this, plus the second.
IDS = 1 << 20

TEXTS = "array<struct<text_key: binary, n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups_sha256: string>>"
SLICES = f"slice bigint, texts {TEXTS}, pairs array<bigint>, counts array<bigint>, links binary"
TEXT_KIND = pa.struct([("text_key", pa.binary()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string())])
MEASURES = "text_key binary, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"


class Pieces:
    """Byte strings by number, joined, for taking many at once."""

    def __init__(self, parts: list[bytes]):
        self.data = np.frombuffer(b"".join(parts), np.uint8)
        self.sizes = np.array([len(p) for p in parts])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def join(self, chosen: np.ndarray) -> np.ndarray:
        return self.data[scan.ragged(self.starts[chosen], self.sizes[chosen])]


class ByteLevel:
    """A byte-level BPE vocabulary in the ``tokenizers`` JSON form, special tokens left out."""

    def __init__(self, text: bytes):
        letters, spec = byte_letters(), json.loads(text)
        special = {t["id"] for t in spec.get("added_tokens") or []}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if i not in special}
        parts = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            parts[i] = token
        self.pieces = Pieces(parts)
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class SentencePieces:
    """A SentencePiece model, which puts the leading space itself."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = Pieces([self.bytes_of(i) for i in range(self.processor.vocab_size())])

    def bytes_of(self, i: int) -> bytes:
        piece = self.processor.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.processor.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


@lru_cache(maxsize=2)
def tokenizers(byte_level: bytes, pieces: bytes) -> tuple[ByteLevel, SentencePieces]:
    return ByteLevel(byte_level), SentencePieces(pieces)


#: The number of each id, a comma, and zeros up to the same width.
NUMBERS = np.array([b"%d," % i for i in range(1 << 16)], "S6").view(np.uint8).reshape(-1, 6)


def joined(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, one after the other, and how many each has."""
    counts = np.array([len(i) for i in ids], np.int64)
    return np.fromiter(chain.from_iterable(ids), np.int64, int(counts.sum())), counts


def same_bytes(pieces: Pieces, ids: np.ndarray, counts: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text's tokens give back its bytes."""
    sizes = np.diff(np.concatenate([[0], np.cumsum(pieces.sizes[ids])])[np.concatenate([[0], np.cumsum(counts)])])
    same = sizes == np.diff(offsets)
    wrong = np.flatnonzero(pieces.join(ids[np.repeat(same, counts)]) != data[np.repeat(same, np.diff(offsets))])
    same[np.flatnonzero(same)[np.searchsorted(np.cumsum(sizes[same]), wrong, "right")]] = False
    return same


def group_digests(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, n_groups: np.ndarray) -> list[str]:
    """SHA-256 of each text's groups, written ``a1,a2|b1;a3|b2,b3``, from the tokens of all texts,
    the group that each is in, and how many groups each text has."""
    in_a, in_b = np.bincount(group_a), np.bincount(group_b)
    upto_a, upto_b = np.cumsum(in_a), np.cumsum(in_b)
    at_a = np.arange(len(a)) + (upto_b - in_b)[group_a]
    at_b = np.arange(len(b)) + upto_a[group_b]
    ids = np.empty(len(a) + len(b), np.int64)
    ids[at_a], ids[at_b] = a, b
    text = NUMBERS[ids]
    ends = np.cumsum(np.count_nonzero(text, axis=1))
    text = text[text != 0]
    text[ends[upto_a + upto_b - in_b - 1] - 1] = ord("|")
    last = ends[upto_a + upto_b - 1]
    text[last - 1] = ord(";")
    last = last[np.cumsum(n_groups) - 1]
    return [hashlib.sha256(text[s : e - 1]).hexdigest() for s, e in zip(np.concatenate([[0], last[:-1]]), last)]


def align(texts: list[str], copies: np.ndarray, first: ByteLevel, second: SentencePieces) -> tuple[dict[str, np.ndarray | list], np.ndarray, np.ndarray, bytes]:
    """Measures by text; the slice's pairs, and how often they are linked, copies included; and
    the links as ascending numbers: text times the number of pairs, plus the pair's place."""
    raw = [b" " + t.encode() for t in texts]
    data, offsets = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])
    (a, n_a), (b, n_b) = joined(first.encode(texts)), joined(second.encode(texts))
    good = same_bytes(first.pieces, a, n_a, data, offsets) & same_bytes(second.pieces, b, n_b, data, offsets)
    a, b = a[np.repeat(good, n_a)], b[np.repeat(good, n_b)]
    docs = np.cumsum(np.diff(offsets)[good])
    facts: dict[str, np.ndarray | list] = {"n_a": n_a * good, "n_b": n_b * good, "n_groups": np.zeros(len(texts), np.int64), "n_links": np.zeros(len(texts), np.int64), "groups_sha256": [""] * len(texts)}
    if not len(docs):
        return facts, np.zeros(0, np.int64), np.zeros(0, np.int64), packed(np.zeros(0, np.int64))
    end_a, end_b = np.cumsum(first.pieces.sizes[a]), np.cumsum(second.pieces.sizes[b])
    edge_a, edge_b = np.zeros((2, int(docs[-1]) + 1), bool)
    edge_a[end_a], edge_b[end_b] = True, True
    groups = np.cumsum(edge_a & edge_b)
    # Between two neighbouring edges lie the bytes that one token of each side has in common.
    either = edge_a | edge_b
    links = np.flatnonzero(either)
    codes = a[(np.cumsum(edge_a) - edge_a)[links]] * IDS + b[(np.cumsum(edge_b) - edge_b)[links]]
    pairs, place = np.unique(codes, return_inverse=True)
    facts["n_groups"][good] = np.diff(groups[docs], prepend=0)
    facts["n_links"][good] = np.diff(np.cumsum(either)[docs], prepend=0)
    weights = np.zeros(len(pairs), np.int64)
    np.add.at(weights, place, np.repeat(copies, facts["n_links"]))
    for i, digest in zip(np.flatnonzero(good), group_digests(a, b, groups[end_a - 1], groups[end_b - 1], facts["n_groups"][good])):
        facts["groups_sha256"][i] = digest
    return facts, pairs, weights, packed(np.sort(np.repeat(np.arange(len(texts)), facts["n_links"]) * len(pairs) + place))


def aligned_slices(texts: DataFrame, vocabularies: Broadcast, slice_bytes: int) -> DataFrame:
    """``texts`` (``text_key``, ``text`` and its number of ``copies``) aligned, in slices."""

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, end, _, _ in scan.slices(batch["text"], slice_bytes):
                some = batch.slice(start, end - start)
                facts, pairs, counts, links = align(some["text"].to_pylist(), some["copies"].to_numpy(), *tokenizers(*vocabularies.value))
                rows = pa.StructArray.from_arrays([some["text_key"], *(pa.array(facts[f.name], f.type) for f in list(TEXT_KIND)[1:])], fields=list(TEXT_KIND))
                whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name]), whole(rows), whole(pa.array(pairs, pa.int64())), whole(pa.array(counts, pa.int64())), pa.array([links])],
                    ["slice", "texts", "pairs", "counts", "links"],
                )
                name += 1

    return texts.mapInArrow(slices, SLICES)


def measured(slices: DataFrame) -> DataFrame:
    """One row per distinct text, with ``n_best`` and ``count_sum`` from the whole corpus's counts."""
    pairs = slices.select("slice", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "p")).select("slice", "place", "p.pairs", "p.counts")
    totals = pairs.groupBy("pairs").agg(F.sum("counts").alias("total"))
    partner = F.col("pairs") % IDS
    highest = totals.groupBy(partner.alias("partner")).agg(F.max("total").alias("highest"))
    known = totals.join(highest, partner == F.col("partner")).select("pairs", "total", (F.col("total") == F.col("highest")).alias("best"))
    answers = pairs.join(known, "pairs").select(F.col("slice").alias("of"), "place", "total", "best")

    def measure(slice_: pa.Table, answers: pa.Table) -> pa.Table:
        texts = slice_["texts"].combine_chunks().flatten()
        size = len(answers)
        place, total, best = (answers[c].to_numpy() for c in ("place", "total", "best"))
        order = np.argsort(place)
        total, best = total[order], best[order]
        links = unpacked(slice_["links"][0].as_py())
        text, pair = np.divmod(links, max(size, 1))
        edges = np.searchsorted(text, np.arange(len(texts) + 1))
        per_text = lambda values: np.diff(np.concatenate([[0], np.cumsum(values[pair], dtype=np.int64)])[edges])
        columns = dict(zip((f.name for f in texts.type), texts.flatten()))
        columns |= {"n_best": pa.array(per_text(best)), "count_sum": pa.array(per_text(total))}
        return pa.table({c: columns[c] for c in ("text_key", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")})

    return slices.select("slice", "texts", "links").groupBy("slice").cogroup(answers.groupBy("of")).applyInArrow(measure, MEASURES)


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str, name: str = "alignment", slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Docs with a struct column ``name``: the tokens ``n_a`` and ``n_b`` of the text by each
    tokenizer, ``n_groups``, ``n_links``, the links ``n_best`` whose pair is the commonest of its
    second id, the ``count_sum`` of the links' pairs, and the groups' digest ``groups_sha256``.

    ``byte_level`` is a byte-level BPE file of the ``tokenizers`` library, ``pieces`` a
    SentencePiece model.  A column that has the name already is replaced.
    """
    # Two vocabulary files of a few MB at most, whatever the corpus.
    files = []
    for path in (byte_level, pieces):
        with open(path, "rb") as file:
            files.append(file.read())
    vocabularies = docs.sparkSession.sparkContext.broadcast(tuple(files))
    texts = docs.where(F.length("text") > 0).groupBy("text").agg(F.count("*").alias("copies"))
    found = measured(stored(aligned_slices(texts.select(scan.text_key(F.col("text")).alias("text_key"), "text", "copies"), vocabularies, slice_bytes), "aligned"))
    key, other = scan.free_names(docs, 2, name)
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    result = F.struct(*[F.coalesce(n, F.lit(0).cast("long")).alias(n) for n in numbers], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
    measures = found.select(F.col("text_key").alias(other), result.alias(name))
    none = F.struct(*[F.lit(0).cast("long").alias(n) for n in numbers], F.lit("").alias("groups_sha256"))
    rows = docs.drop(name).withColumn(key, scan.text_key(F.col("text")))
    return rows.join(measures, F.col(key) == F.col(other), "left").withColumn(name, F.coalesce(name, none)).drop(key, other)

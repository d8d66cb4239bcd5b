"""Byte-level BPE encoding and decoding of whole text columns.

The vocabulary is a ``tokenizers`` JSON file of the byte-level kind.  Texts are
split into pieces with the byte-level split rule, each distinct piece of a slice is
encoded once, and the ids are put back in text order.

Merging keeps a segment tree over the ranks of a piece's adjacent pairs.  Its root is
the leftmost pair of lowest rank; a merge changes three leaves, which are carried up
the tree in a logarithmic number of steps.  Trees of many pieces are held as rows of
one array and advance together, one merge per piece and step.

A null text counts as empty and gives no ids.  Special tokens written in a text are
taken as those tokens, as the library does.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexcast.llm import scan

NO_PAIR = np.int64(1) << 62
#: Cells of the trees that are merged together, which bounds memory.
TREE_CELLS = 1 << 17


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shifted = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(shifted)}


class Vocabulary:
    """Token bytes and merge ranks read from a ``tokenizers`` JSON text."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model, added = spec["model"], spec.get("added_tokens") or []
        split = spec.get("pre_tokenizer") or {}
        if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec.get("normalizer") or model.get("ignore_merges"):
            raise ValueError("only byte-level BPE files without a normaliser or a prefix space can be read")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("added tokens with trimming or word rules can't be read")
        letters, ids = byte_letters(), model["vocab"]
        size = max([*ids.values(), *(t["id"] for t in added)]) + 1
        tokens = [b""] * size
        for token, i in ids.items():
            tokens[i] = bytes(letters[c] for c in token)
        self.special = {t["content"].encode(): t["id"] for t in added}
        for token, i in self.special.items():
            tokens[i] = token
        self.special_pattern = re.compile(b"|".join(re.escape(t) for t in sorted(self.special, key=len, reverse=True))) if added else None
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_sizes = np.array([len(t) for t in tokens])
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.byte_ids = np.array([ids[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])])
        self.no_token = size
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merged = np.array([ids[a + b] for a, b in pairs])
        self._index_pairs(np.array([ids[a] * (size + 1) + ids[b] for a, b in pairs], np.uint64))

    def _index_pairs(self, keys: np.ndarray) -> None:
        """A hash table with linear probing, filled from the highest rank down so that the
        lowest rank of a repeated pair stays."""
        self.mask = np.uint64((1 << int(4 * len(keys) + 1).bit_length()) - 1)
        self.keys = np.full(int(self.mask) + 1, np.uint64(2**64 - 1))
        self.ranks = np.full(int(self.mask) + 1, -1)
        left = np.arange(len(keys))
        step = np.uint64(0)
        while len(left):
            slot = self._slots(keys[left], step)
            free = (self.ranks[slot] < 0) | (self.keys[slot] == keys[left])
            take, at = left[free][::-1], slot[free][::-1]
            self.keys[at], self.ranks[at] = keys[take], take
            left = left[self.keys[slot] != keys[left]]
            step += np.uint64(1)

    def _slots(self, keys: np.ndarray, step: np.uint64) -> np.ndarray:
        return ((((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) + step) & self.mask).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids, -1 where there is none."""
        keys = left.astype(np.uint64) * np.uint64(self.no_token + 1) + right.astype(np.uint64)
        slot = self._slots(keys, np.uint64(0))
        ranks = np.where(self.keys[slot] == keys, self.ranks[slot], -1)
        open_ = np.flatnonzero((self.keys[slot] != keys) & (self.ranks[slot] >= 0))
        step = np.uint64(1)
        while len(open_):
            slot = self._slots(keys[open_], step)
            found = self.keys[slot] == keys[open_]
            ranks[open_[found]] = self.ranks[slot[found]]
            open_ = open_[~found & (self.ranks[slot] >= 0)]
            step += np.uint64(1)
        return ranks

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merge each row of ids, padded with ``no_token``, until no pair has a rank.  The
        width is a power of two and the last column is padding."""
        rows, width = symbols.shape
        tree = np.full((rows, 2 * width), NO_PAIR)
        ranks = self.pair_ranks(symbols[:, :-1].ravel(), symbols[:, 1:].ravel()).reshape(rows, width - 1)
        tree[:, width : 2 * width - 1] = np.where(ranks < 0, NO_PAIR, ranks * width + np.arange(width - 1))
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        # The padding column closes the ring of neighbours at both ends.
        after = np.tile(np.roll(np.arange(width), -1), (rows, 1)).ravel()
        before = np.tile(np.roll(np.arange(width), 1), (rows, 1)).ravel()
        lengths = (symbols != self.no_token).sum(axis=1)
        after[np.arange(rows) * width + lengths - 1] = width - 1
        tree, symbols = tree.ravel(), symbols.ravel().copy()
        live = np.flatnonzero(tree[1 :: 2 * width] != NO_PAIR)
        while len(live):
            rank, at = np.divmod(tree[live * 2 * width + 1], width)
            base = live * width
            gone = after[base + at]
            following, previous = after[base + gone], before[base + at]
            token = self.merged[rank]
            symbols[base + at], symbols[base + gone] = token, self.no_token
            after[base + at], before[base + following] = following, at
            near = self.pair_ranks(np.concatenate([token, symbols[base + previous]]), np.concatenate([symbols[base + following], token])).reshape(2, -1)
            node = np.stack([gone, at, previous]) + width + base * 2
            tree[node[0]] = NO_PAIR
            tree[node[1]] = np.where(near[0] < 0, NO_PAIR, near[0] * width + at)
            tree[node[2]] = np.where(near[1] < 0, NO_PAIR, near[1] * width + previous)
            root = base * 2
            node -= root
            while node[0, 0] > 1:
                node >>= 1
                tree[root + node] = np.minimum(tree[root + 2 * node], tree[root + 2 * node + 1])
            live = live[tree[live * 2 * width + 1] != NO_PAIR]
        return symbols.reshape(rows, width)

    def encode_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each byte span, joined, and how many each span has."""
        sizes = ends - starts
        widths = np.left_shift(1, np.ceil(np.log2(sizes + 1)).astype(np.int64))
        parts, owners = [], []
        for width in np.unique(widths):
            chosen = np.flatnonzero(widths == width)
            for some in np.array_split(chosen, -(-len(chosen) * int(width) // TREE_CELLS)):
                columns = np.arange(width)
                real = columns < sizes[some, None]
                symbols = np.full(real.shape, self.no_token)
                symbols[real] = self.byte_ids[data[scan.ragged(starts[some], sizes[some])]]
                symbols = self.merge(symbols)
                kept = symbols != self.no_token
                parts.append(symbols[kept])
                owners.append(np.repeat(some, kept.sum(axis=1)))
        if not parts:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        owner = np.concatenate(owners)
        return np.concatenate(parts)[np.argsort(owner, kind="stable")].astype(np.uint32), np.bincount(owner, minlength=len(starts))

    def split(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, dict[int, int]]:
        """Byte positions at which pieces start, and the id of each piece that is a special
        token by its start."""
        special: dict[int, int] = {}
        edges = [offsets[:-1][np.diff(offsets) > 0]]
        for m in self.special_pattern.finditer(data.tobytes()) if self.special_pattern else ():
            if np.searchsorted(offsets, m.start(), "right") == np.searchsorted(offsets, m.end(), "left"):
                special[m.start()] = self.special[m[0]]
                edges.append([m.start(), m.end()])
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        codes = scan.code_points(data)
        kinds = np.concatenate([scan.character_kinds()[codes], np.zeros(4, np.uint8)])
        codes = np.concatenate([codes, np.zeros(4, np.uint32)])
        first = np.zeros(len(codes), bool)
        at = np.unique(np.concatenate(edges)).astype(np.int64)
        first[np.searchsorted(lead, at)] = True
        first[len(lead) :] = True
        space = kinds == scan.SPACE
        starts = first.copy()
        # A run of white space leaves its last character to what follows it.
        starts[1:] |= np.where(space[1:], ~space[:-1], (kinds[1:] != kinds[:-1]) & (codes[:-1] != 32))
        starts[:-1] |= space[:-1] & ~space[1:] & ~first[1:]
        # 's 't 'm 'd and 're 've 'll are pieces of their own.
        quote = np.flatnonzero(starts[: len(lead)] & (codes[: len(lead)] == 39) & ~first[1 : len(lead) + 1])
        one, two = codes[quote + 1], codes[quote + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ~first[quote + 2] & np.isin(one * 1000 + two, [ord(a) * 1000 + ord(b) for a, b in ("re", "ve", "ll")])
        starts[quote[short | long] + 1] = False
        starts[quote[short] + 2] = True
        starts[quote[long] + 3] = True
        starts = lead[np.flatnonzero(starts[: len(lead)])]
        if special:
            inside = np.concatenate([np.arange(a + 1, a + self.token_sizes[i]) for a, i in special.items()])
            starts = starts[~np.isin(starts, inside)]
        return starts, special

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a slice of documents, joined, and each document's offset among them."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        starts, special = self.split(data, offsets)
        ends = np.append(starts[1:], len(data))
        _, index, inverse = np.unique(scan.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        ids, counts = self.encode_pieces(data, starts[index], ends[index])
        if special:
            where = np.searchsorted(starts, np.fromiter(special, np.int64))
            ids, counts = np.append(ids, np.array(list(special.values()), np.uint32)), np.append(counts, np.ones(len(where), np.int64))
            inverse = inverse.copy()
            inverse[where] = np.arange(len(index), len(counts))
        sizes = counts[inverse]
        total = np.concatenate([[0], np.cumsum(sizes)])
        return ids[scan.ragged((np.cumsum(counts) - counts)[inverse], sizes)], total[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The text of each document's ids; bytes that aren't UTF-8 become U+FFFD."""
        sizes = self.token_sizes[ids]
        data = self.token_bytes[scan.ragged(self.token_starts[ids], sizes)].tobytes()
        at = np.concatenate([[0], np.cumsum(sizes)])[offsets]
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:])]


@lru_cache(maxsize=2)
def vocabulary(text: str) -> Vocabulary:
    return Vocabulary(text)


def load(docs: DataFrame, path: str) -> Broadcast:
    """Send the vocabulary file's text (a few MB, whatever the corpus) to the executors."""
    with open(path, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode(text: Column, words: Broadcast) -> Column:
    """The ids of a text as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("binary")
    def ids_of(texts: pa.Array) -> pa.Array:
        parts = []
        for _, _, data, offsets in scan.slices(texts):
            ids, at = vocabulary(words.value).encode(data, offsets)
            parts.append(pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer((at * 4).astype(np.int32)), pa.py_buffer(ids)]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return ids_of(text)


def decode(ids: Column, words: Broadcast) -> Column:
    """The text of ids as ``encode`` gives them."""

    @F.arrow_udf("string")
    def text_of(blobs: pa.Array) -> pa.Array:
        parts = []
        for _, _, data, offsets in scan.slices(blobs, 4 * scan.SLICE_BYTES):
            parts.append(pa.array(vocabulary(words.value).decode(np.frombuffer(data, np.uint32), offsets // 4), pa.string()))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return text_of(ids)


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``ids`` and the text ``decoded`` from them, one row per row of docs."""
    words = load(docs, path)
    return docs.select("doc_id", encode(F.col("text"), words).alias("ids")).select("doc_id", "ids", decode(F.col("ids"), words).alias("decoded"))

"""Language identification by comparing ranks of frequent character n-grams.

A language's profile is the ranking of the one- to three-letter sequences that are most
frequent in its labelled texts, with the gaps between words as a letter of their own.  A
document is ranked in the same way, and gets the language whose profile is least out of
place: the distances between the two ranks of each of its n-grams, added up.

A null text or one without letters is ``und`` with score 0.  Equal distances go to the
language that is first by name; so do all texts when nothing was learned but that one.
Very long texts are ranked whole, and repeated rows each get their text's result.  An empty table
stays empty.  A column that has the result's name already is replaced.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from hexcast.llm import scan

TOP, GAP = 300, 1
ROW_BITS, GRAM_BITS = np.uint64(20), np.uint64(44)
#: Grams that a task holds before it hands on their counts.
HELD = 1 << 20


@lru_cache(maxsize=1)
def small_letters() -> np.ndarray:
    """The code point to count for each code point: small letters, and GAP for the rest."""
    codes = np.where(scan.character_kinds() == scan.LETTER, np.arange(0x110000, dtype=np.uint64), np.uint64(GAP))
    for code in np.flatnonzero(codes != GAP):
        small = chr(code).lower()
        codes[code] = ord(small) if len(small) == 1 else code
    return codes


def count_grams(data: np.ndarray, offsets: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, n-gram (a 44-bit hash) and count, by group and n-gram.  ``groups`` gives each
    document's group, below 2**20."""
    letters = small_letters()[scan.code_points(data)]
    at = np.searchsorted(np.flatnonzero((data & 0xC0) != 0x80), offsets)
    row = np.repeat(np.arange(len(groups)), np.diff(at))
    # Each document gets a gap before and after it; of several gaps in a row one stays.
    letters, row = np.insert(letters, at[:-1], GAP), np.insert(row, at[:-1], np.arange(len(groups)))
    keep = np.ones(len(letters), bool)
    keep[1:] = (letters[1:] != GAP) | (letters[:-1] != GAP) | (row[1:] != row[:-1])
    letters, row = np.append(letters[keep], np.full(2, GAP, np.uint64)), np.append(row[keep], [len(groups)] * 2)
    a, b, c, n = letters[:-2], letters[1:-1], letters[2:], len(letters) - 2
    same = row[:-2] == row[1:-1]
    shift = np.uint64(21)
    third = np.where(row[:n] == row[2:], c, np.uint64(GAP))
    second = np.where(same, b, np.uint64(GAP))
    real = [a != GAP, (a != GAP) | (second != GAP), (second != GAP) & ((a != GAP) | (third != GAP))]
    codes = [a, a << shift | second, (a << shift | second) << shift | third]
    group = groups.astype(np.uint64)[row[:n]] << GRAM_BITS
    keys = np.sort(np.concatenate([group[r] | scan.mix(g[r]) >> ROW_BITS for r, g in zip(real, codes)]))
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return (keys[first] >> GRAM_BITS).astype(np.int64), keys[first] & np.uint64(2**44 - 1), np.diff(np.append(first, len(keys)))


def learn(docs: DataFrame, top: int = TOP) -> dict[str, np.ndarray]:
    """The n-grams of each ``lang`` from the most frequent on, from all rows with a language."""

    def grams(batches):
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def out():
            for lang, (codes, counts) in held.items():
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes.astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"])
            held.clear()

        for batch in batches:
            for first, end, data, offsets in scan.slices(batch["text"]):
                names = batch["lang"].slice(first, end - first).dictionary_encode()
                group, codes, counts = count_grams(data, offsets, names.indices.to_numpy())
                for i, lang in enumerate(names.dictionary.to_pylist()):
                    own = group == i
                    old = held.get(lang, (codes[:0], counts[:0]))
                    both, where = np.unique(np.concatenate([old[0], codes[own]]), return_inverse=True)
                    held[lang] = both, np.bincount(where, np.concatenate([old[1], counts[own]]), len(both)).astype(np.int64)
            if sum(len(c) for c, _ in held.values()) > HELD:
                yield from out()
        yield from out()

    counted = docs.where("lang is not null").select("lang", "text").mapInArrow(grams, "lang string, gram long, n long")
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    profiles: dict[str, list[int]] = {}
    for row in ranked.orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {lang: np.array(codes, np.uint64) for lang, codes in profiles.items()}


def predict(data: np.ndarray, offsets: np.ndarray, profiles: dict[str, np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest profile of each document, -1 for none, and 1 less its distance as a
    share of the largest one."""
    n = len(offsets) - 1
    row, codes, counts = count_grams(data, offsets, np.arange(n))
    order = np.lexsort((codes, -counts, row))
    row, codes = row[order], codes[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    row, codes, rank = row[rank < top], codes[rank < top], rank[rank < top]
    sizes = np.bincount(row, minlength=n)
    distances = []
    for profile in profiles.values():
        by_code = np.argsort(profile)
        at = by_code[np.minimum(np.searchsorted(profile, codes, sorter=by_code), len(profile) - 1)]
        apart = np.where(profile[at] == codes, np.abs(rank - at), top)
        distances.append(np.bincount(row, apart, n) / np.maximum(sizes * top, 1))
    if not distances:
        return np.full(n, -1), np.zeros(n)
    near = np.argmin(distances, axis=0)
    return np.where(sizes > 0, near, -1), np.where(sizes > 0, 1 - np.min(distances, axis=0), 0)


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], name: str = "language", top: int = TOP) -> DataFrame:
    """Docs with a struct column ``name``: the language ``lang`` and a ``score`` from 0 to 1."""
    names = np.array([*profiles, "und"], object)

    @F.arrow_udf(StructType([StructField("lang", StringType()), StructField("score", DoubleType())]))
    def nearest(texts: pa.Array) -> pa.Array:
        found, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
        for _, _, data, offsets in scan.slices(texts):
            at, score = predict(data, offsets, profiles, top)
            found.append(at)
            scores.append(score)
        return pa.StructArray.from_arrays([pa.array(names[np.concatenate(found)], pa.string()), pa.array(np.concatenate(scores))], ["lang", "score"])

    return docs.withColumn(name, nearest("text"))

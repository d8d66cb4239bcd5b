"""Removal of passages that occur more than once in the corpus.

A window is ``length`` consecutive words of a document.  The Rabin-Karp hashes of all
windows are counted over the corpus, and the windows whose hash occurs more than once are
merged into the maximal runs of removed words of each document.

A null or short text has no window and stays as it is; equal rows repeat each other.
Hashes have 64 bits: two different windows share one with probability 2**-64 a pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hexcast.llm import scan
from hexcast.llm.repeats import repeats

LENGTH = 35


def runs_of_windows(length: int):
    """The hasher and the merger that find the runs of words in repeated windows."""

    def hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        starts, ends, first = scan.word_spans(data, offsets)
        windows = scan.window_hashes(scan.span_hashes(data, starts, ends), length)
        return windows[scan.window_starts(first, length)], np.maximum(np.diff(first) - length + 1, 0), []

    def merge(rows: np.ndarray, firsts: np.ndarray, at: np.ndarray) -> pa.Table:
        row = np.searchsorted(firsts, at, "right") - 1
        word = at - firsts[row]
        new = np.ones(len(at), bool)
        new[1:] = (row[1:] != row[:-1]) | (word[1:] > word[:-1] + length)
        start = np.flatnonzero(new)
        end = np.append(start[1:], len(at)) - 1 if len(at) else start
        owners, counts = np.unique(row[start], return_counts=True)
        edges = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
        lists = [pa.ListArray.from_arrays(edges, pa.array(v.astype(np.int32))) for v in (word[start], word[end] + length)]
        return pa.table([pa.array(rows[owners, 0]), *lists], ["row_key", "starts", "ends"])

    return hashes, merge


def repeated_runs(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``row_key`` and the ``starts`` and ``ends`` (word indexes, end exclusive) of the runs of
    words that lie in a window found elsewhere too; rows without such a run are left out."""
    keyed = docs.select(scan.row_key().alias("row_key"), "text")
    return repeats(keyed, *runs_of_windows(length), "row_key long, starts array<int>, ends array<int>").dropDuplicates(["row_key"])


@F.arrow_udf(StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept", StringType())]))
def cut(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """The words outside the runs, joined by one space."""
    words_, removed, kept = [], [], []
    for text, a, b in zip(texts.cast(pa.binary()), starts, ends):
        words = (text.as_py() or b"").split()
        words_.append(len(words))
        runs = list(zip(a.as_py() or [], b.as_py() or []))
        removed.append(sum(e - s for s, e in runs))
        for s, e in reversed(runs):
            del words[s:e]
        kept.append(b" ".join(words))
    return pa.StructArray.from_arrays([pa.array(words_, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["n_words", "n_removed", "kept"])


def drop_repeated(docs: DataFrame, name: str = "cut", length: int = LENGTH) -> DataFrame:
    """Docs with a struct column ``name``: the number of words, how many were removed, and
    the kept words joined by one space."""
    row, key, starts, ends = scan.free_names(docs, 4, name)
    runs = repeated_runs(docs, length).toDF(key, starts, ends)
    keyed = docs.withColumn(row, scan.row_key())
    joined = keyed.join(runs, F.col(row) == F.col(key), "left")
    return joined.withColumn(name, cut("text", starts, ends)).drop(row, key, starts, ends)

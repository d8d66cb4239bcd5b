"""Counts over whole texts that tell prose from junk.

Words are ``[^\\x20\\x09-\\x0D]+``; a null text has none.  All counts of a text without words
are 0.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexcast.llm import scan

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Inputs of the quality models, and the direction in which each may move the verdict of
#: the boosted rules: -1 means that more of it never makes a text better.
FEATURES = {"symbols": -1, "repeated_lines": -1, "repeated_words": -1, "capitals": -1, "exclamations": -1, "word_length": 0, "words": 0}


def repeated(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts by row and hash, and whether each entry equals the one before."""
    keys = scan.mix(hashes + scan.mix(rows.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys), bool)
    same[1:] = keys[order[1:]] == keys[order[:-1]]
    return order, same


def measure(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The COUNTS and the FEATURES of each document of a slice, one row per document."""
    starts, ends, first = scan.word_spans(data, offsets)
    words = np.diff(first)
    spaces = (data == 32) | ((data - np.uint8(9)) <= 4)
    chars = scan.per_row(((data & 0xC0) != 0x80) & ~spaces, offsets)
    symbols = scan.per_row(SYMBOLS[data], offsets)

    begins, stops = scan.spans(data != 10, offsets)
    worded = np.searchsorted(starts, stops) > np.searchsorted(starts, begins)
    begins, stops = begins[worded], stops[worded]
    line_rows = np.searchsorted(offsets, begins, "right") - 1
    _, again = order = repeated(scan.span_hashes(data, begins, stops), line_rows)
    dup_lines = np.bincount(line_rows[order[0]][again], minlength=len(words))

    at = scan.window_starts(first, 3)
    rows = np.searchsorted(first, at, "right") - 1
    order, again = repeated(scan.window_hashes(scan.span_hashes(data, starts, ends), 3)[at], rows)
    again |= np.append(again[1:], False)
    covered = np.zeros(len(starts) + 1, bool)
    for step in range(3):
        covered[at[order[again]] + step] = True
    repeats = scan.per_row(covered[:-1], first)

    counts = np.stack([words, chars, symbols, dup_lines, repeats], axis=1)
    n, c = np.maximum(words, 1), np.maximum(chars, 1)
    lines = np.maximum(np.bincount(line_rows, minlength=len(words)), 1)
    capitals = scan.per_row((data - np.uint8(65)) < 26, offsets)
    exclaims = scan.per_row(data == 33, offsets)
    return counts, np.stack([symbols / c, dup_lines / lines, repeats / n, capitals / c, exclaims / n, chars / n, np.log1p(words)], axis=1)


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """``doc_id``, ``text`` and the label columns of at most ``limit`` labelled documents, picked
    by a hash of the id.  Of different labels for one document the least counts.  The limit bounds
    what is broadcast and what the driver fits on."""
    names = [c for c in labels.columns if c != "doc_id"]
    known = labels.na.drop().groupBy("doc_id").agg(F.min(F.struct(*names)).alias("label")).select("doc_id", "label.*").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(limit)

"""Vectorised scanning of text columns inside Arrow batches.

The text operators share these helpers.  They look at the UTF-8 bytes of many
documents at once, so the work per document is a few numpy passes and no loop
over words.  A slice holds whole documents of at most ``SLICE_BYTES`` together
(a longer document gets a slice of its own), which bounds a worker's memory.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
#: Kinds of characters.
OTHER, LETTER, NUMBER, SPACE = range(4)
#: Odd multiplier of the rolling hash over bytes, and the one over words.
BYTE_BASE, WORD_BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def free_names(df: DataFrame, n: int, *used: str) -> list[str]:
    """Column names that neither the table has yet nor are ``used``."""
    taken = {c.lower() for c in [*df.columns, *used]}
    return list(islice((name for i in count() if (name := f"_{i}") not in taken), n))


def row_key() -> Column:
    """A number for a row that depends on nothing but its ``doc_id`` and ``text``."""
    return F.xxhash64("doc_id", "text")


def text_key(text: Column) -> Column:
    """A name for a text that no other one has in practice."""
    return F.unhex(F.sha2(text, 256))


def slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, end row, bytes, offsets)``; a null text counts as empty."""
    chunks = texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]
    row = 0
    for chunk in chunks:
        binary = pa.types.is_binary(chunk.type) or pa.types.is_large_binary(chunk.type)
        chunk = chunk.cast(pa.large_binary() if binary else pa.large_string()).fill_null(b"" if binary else "")
        if not len(chunk):
            continue
        offsets = np.frombuffer(chunk.buffers()[1], np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(chunk.buffers()[2] or b"", np.uint8)
        start = 0
        while start < len(chunk):
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            end = min(end, len(chunk))
            yield row + start, row + end, data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
            start = end
        row += len(chunk)
    # Workers live on between tasks; what Arrow keeps for later is given back.
    pa.default_memory_pool().release_unused()


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True; a run never crosses a document's edge."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    after[edges[1:] - 1] = False
    return starts, np.flatnonzero(inside & ~after) + 1


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and first word index per document (one more at the end) of the
    words ``[^\\x20\\x09-\\x0D]+``."""
    starts, ends = spans((data != 32) & ((data - np.uint8(9)) > 4), offsets)
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    return _powers(int(base), 1 << max(10, int(n - 1).bit_length()))[:n]


def _inverse(base: np.uint64) -> np.uint64:
    return np.uint64(pow(int(base), -1, 1 << 64))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * BYTE_BASE)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span, equal for equal spans."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(BYTE_BASE, len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(_inverse(BYTE_BASE), len(data))[starts])


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``length`` consecutive word hashes."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(WORD_BASE, len(words)), out=total[1:])
    return mix((total[length:] - total[:n]) * powers(_inverse(WORD_BASE), n))


def window_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Indexes of the words at which a window of ``length`` words starts that lies in
    one document; ``first`` is the third value of ``word_spans``."""
    counts = np.maximum(np.diff(first) - (length - 1), 0)
    return ragged(first[:-1], counts)


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...``, ``counts[i]`` values for each i, joined."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return data + ((data - np.uint8(65)) < 26).astype(np.uint8) * np.uint8(32)


def code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    kinds = np.zeros(0x110000, np.uint8)
    by_first = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    for code in range(0x110000):
        kinds[code] = by_first.get(unicodedata.category(chr(code))[0], OTHER)
    kinds[[9, 10, 11, 12, 13, 0x85]] = SPACE
    return kinds


def per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags each row has; row i holds ``offsets[i]`` to ``offsets[i + 1]``."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(total[offsets])

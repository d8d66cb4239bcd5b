"""Credentials in texts: fixed patterns, and strings of a format learned from their matches.

What the patterns find are the labelled credentials.  An automaton per kind is inferred from
a bounded sample of them, whole, and every other long token is scored by it.  A token counts as
a secret when it is as likely as all but the oddest of the samples, and likelier a random string
of that format than an ordinary word or number, by the pairs of characters in the texts.

A null text counts as empty, and very long texts are searched whole.  Repeated rows each get their
text's result; without enough credentials to learn from, as in an empty table, only the patterns
count.  A column that has the result's name already is replaced.  Spans are code points, the end
exclusive.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from hexcast.llm import scan
from hexcast.llm.automata import Automaton, symbol

ASSIGN, ACCESS, HEX, LEARNED = "assign", "access", "hex", "format"
#: Pattern, the group that holds the secret, and its least length.
PATTERNS = {
    ASSIGN: (re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    ACCESS: (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    HEX: (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{12,}(?![A-Za-z0-9+/_=-])")
#: Samples per kind, the fewest that are worth a format, and the share of them that may be odd.
SAMPLE, FEWEST, ODD = 500, 20, 0.01
#: Characters of a token, and how many of them a symbol of an automaton stands for, if not one.
CHARACTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", np.uint8)
SYMBOL_SIZES = {"0": 10, "a": 6, "z": 20, "A": 6, "Z": 20}
SPAN = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("secret", StringType())]))


def find_patterns(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start and end of each match, and the secret in it, by start and then kind."""
    found = [(kind, *m.span(), m[group]) for kind, (pattern, group, least) in PATTERNS.items() for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found, key=lambda s: s[1])


def known_secrets(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``kind`` and ``secret`` of at most ``sample`` different matches of each kind."""

    @F.arrow_udf(SPAN)
    def matches(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(SPAN.elementType.names, s)) for s in find_patterns(t.as_py() or "")] for t in texts], SPAN_ARROW)

    found = docs.select(F.explode(matches("text")).alias("s")).select("s.kind", "s.secret").distinct()
    first = Window.partitionBy("kind").orderBy(F.xxhash64("secret"), "secret")
    return found.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") <= sample).drop("_rank")


SPAN_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("secret", pa.string())]))


def word_pairs(docs: DataFrame) -> np.ndarray:
    """Log-probability of each character after another one in the words and numbers: the tokens
    without a digit, and those of digits only."""
    inside = np.isin(np.arange(256), CHARACTERS)

    def count(batches):
        total = np.zeros(1 << 14, np.int64)
        for batch in batches:
            for _, _, data, offsets in scan.slices(batch["text"]):
                starts, ends = scan.spans(inside[data], offsets)
                digits = np.concatenate([[0], np.cumsum((data - np.uint8(48)) < 10)])
                held = digits[ends] - digits[starts]
                plain = (held == 0) | (held == ends - starts)
                at = scan.ragged(starts[plain], ends[plain] - starts[plain] - 1)
                total += np.bincount(data[at].astype(np.int64) * 128 + data[at + 1], minlength=1 << 14)
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])

    counts = np.zeros(1 << 14)
    for row in docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        counts[row["pair"]] = row["n"]
    counts = counts.reshape(128, 128)
    return np.log((counts + 1) / (counts.sum(axis=1, keepdims=True) + len(CHARACTERS)))


@dataclass
class Format:
    """An automaton, the least likelihood that it accepts, and the pairs of ordinary words."""

    automaton: Automaton
    least: float
    pairs: list[list[float]]

    def fits(self, token: str) -> bool:
        mean = self.automaton.likelihood(token)
        if mean < self.least:
            return False
        random = mean * (len(token) + 1) - sum(log(SYMBOL_SIZES.get(symbol(c), 1)) for c in token)
        codes = token.encode()
        return random > sum(self.pairs[a][b] for a, b in zip(codes, codes[1:])) - log(len(CHARACTERS))


def learn_formats(docs: DataFrame, sample: int = SAMPLE) -> list[Format]:
    """A format per kind with enough samples."""
    by_kind: dict[str, list[str]] = {}
    for row in known_secrets(docs, sample).orderBy("kind", "secret").collect():
        by_kind.setdefault(row["kind"], []).append(row["secret"])
    formats, enough = [], [secrets for secrets in by_kind.values() if len(secrets) >= FEWEST]
    pairs = word_pairs(docs).tolist() if enough else []
    for secrets in enough:
        automaton = Automaton(secrets)
        scores = sorted(automaton.likelihood(s) for s in secrets)
        formats.append(Format(automaton, scores[int(ODD * len(scores))], pairs))
    return formats


def find(text: str, formats: list[Format]) -> list[tuple[str, int, int, str]]:
    """The patterns' matches and, outside them, the tokens that fit a learned format."""
    found = find_patterns(text)
    for m in CANDIDATE.finditer(text):
        token, (start, end) = m[0], m.span()
        if any(s < end and start < e for _, s, e, _ in found):
            continue
        if any(f.fits(token) for f in formats):
            found.append((LEARNED, start, end, token))
    return sorted(found, key=lambda s: s[1])


def scan_secrets(docs: DataFrame, formats: list[Format], name: str = "secrets") -> DataFrame:
    """Docs with a column ``name``: an array of the ``kind``, ``start``, ``end`` and ``secret`` found."""

    @F.arrow_udf(SPAN)
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(SPAN.elementType.names, s)) for s in find(t.as_py() or "", formats)] for t in texts], SPAN_ARROW)

    return docs.withColumn(name, spans("text"))


def redact(docs: DataFrame, formats: list[Format]) -> DataFrame:
    """Docs with each secret in ``text`` replaced by its kind in brackets."""

    @F.arrow_udf(StringType())
    def clean(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            at, parts = 0, []
            for kind, start, end, _ in find(text or "", formats):
                if end > at:
                    parts += [text[at:start], f"[{kind}]" if start >= at else ""]
                    at = end
            out.append(text if text is None else "".join([*parts, text[at:]]))
        return pa.array(out, pa.string())

    return docs.withColumn("text", clean("text"))

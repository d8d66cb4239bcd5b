"""Toxicity categories, predicted one after the other by a chain of linear classifiers.

The inputs are the words that tell a labelled category best.  Each classifier of the chain
also sees the probabilities of the categories before it.  It learns with probabilities
that come from classifiers fitted without the row in question, as it will see them on new
texts.  The models are fitted on at most ``sample`` labelled documents.

A null text or one without letters has no words and gets the probabilities of such a text.
Very long texts are read whole, and repeated rows each get their text's result.  An empty table
stays empty.  A column that has the result's name already is replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from hexcast.llm import scan
from hexcast.llm.models import fit_logistic, logistic
from hexcast.llm.statistics import labelled_sample

SAMPLE, WORDS, FOLDS = 20_000, 200, 4


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of letters, A-Z as a-z, and the row of each."""
    low = scan.lower(data)
    starts, ends = scan.spans(((low - np.uint8(97)) < 26) | (low >= 128), offsets)
    return scan.span_hashes(low, starts, ends).view(np.int64), np.searchsorted(offsets, starts, "right") - 1


def presence(data: np.ndarray, offsets: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Whether each row holds each of the ascending word hashes."""
    found = np.zeros((len(offsets) - 1, len(vocabulary)), np.float32)
    if len(vocabulary):
        words, rows = words_of(data, offsets)
        at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
        hit = vocabulary[at] == words
        found[rows[hit], at[hit]] = 1
    return found


def telling_words(sample: DataFrame, categories: list[str], n: int) -> np.ndarray:
    """The ``n`` words whose presence goes most with some category (by chi-squared)."""

    def rows(batches):
        for batch in batches:
            for first, end, data, offsets in scan.slices(batch["text"]):
                words, row = words_of(data, offsets)
                pairs = np.unique(np.stack([row, words], axis=1), axis=0) if len(words) else np.zeros((0, 2), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 1]), *(batch[c].slice(first, end - first).take(pa.array(pairs[:, 0])) for c in categories)], ["word", *categories])

    counted = sample.select("text", *categories).mapInArrow(rows, ", ".join(["word long", *(f"`{c}` int" for c in categories)]))
    totals = sample.agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories)).first()
    if not totals["n"]:
        return np.zeros(0, np.int64)
    df, rows_ = F.count("*"), float(totals["n"])
    scores = []
    for c in categories:
        share = min(max((totals[c] or 0) / rows_, 1e-6), 1 - 1e-6)
        scores.append(F.pow(F.sum(c) - df * share, 2) / (df * share * (1 - share) * (1 - df / (rows_ + 1))))
    top = counted.groupBy("word").agg(df.alias("df"), F.greatest(*scores, F.lit(0.0)).alias("score")).where("df > 2").orderBy(F.desc("score"), "word").limit(n)
    return np.sort(np.array([r["word"] for r in top.collect()], np.int64))


class Chain:
    """The words looked for and the weights of each category's classifier."""

    def __init__(self, categories: list[str], vocabulary: np.ndarray):
        self.categories, self.vocabulary, self.weights = categories, vocabulary, []

    def fit(self, x: np.ndarray, labels: np.ndarray, folds: int = FOLDS) -> Chain:
        fold = np.arange(len(x)) % folds
        for y in labels.T:
            self.weights.append(fit_logistic(x, y))
            unseen = np.zeros(len(x))
            for f in range(folds):
                unseen[fold == f] = logistic(x[fold == f], fit_logistic(x[fold != f], y[fold != f]))
            x = np.column_stack([x, unseen])
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        for w in self.weights:
            x = np.column_stack([x, logistic(x, w)])
        return x[:, len(self.vocabulary) :]


def fit(docs: DataFrame, labels: DataFrame, categories: list[str], sample: int = SAMPLE, words: int = WORDS) -> Chain:
    """``labels`` has ``doc_id`` and a 0/1 column for each category, in the chain's order."""
    chosen = labelled_sample(docs, labels.select("doc_id", *(F.col(c).cast("int").alias(c) for c in categories)), sample)
    chain = Chain(categories, telling_words(chosen, categories, words))

    def rows(batches):
        for batch in batches:
            for first, end, data, offsets in scan.slices(batch["text"]):
                bits = np.packbits(presence(data, offsets, chain.vocabulary).astype(bool), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array([b.tobytes() for b in bits], pa.binary()), *(batch[c].slice(first, end - first) for c in categories)], ["bits", *categories])

    table = chosen.select("text", *categories).mapInArrow(rows, ", ".join(["bits binary", *(f"`{c}` int" for c in categories)])).toArrow()
    packed = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint8).reshape(len(table), -1) if len(table) else np.zeros((0, 0), np.uint8)
    x = np.unpackbits(packed, axis=1, count=len(chain.vocabulary)).astype(np.float64) if packed.size else np.zeros((len(table), len(chain.vocabulary)))
    return chain.fit(x, np.stack([table[c].to_numpy() for c in categories], axis=1).astype(float))


def classify(docs: DataFrame, chain: Chain, name: str = "toxicity") -> DataFrame:
    """Docs with a struct column ``name`` that holds each category's probability."""

    @F.arrow_udf(StructType([StructField(c, DoubleType()) for c in chain.categories]))
    def probabilities(texts: pa.Array) -> pa.Array:
        parts = [chain.predict(presence(data, offsets, chain.vocabulary)) for _, _, data, offsets in scan.slices(texts)]
        found = np.concatenate([np.zeros((0, len(chain.categories))), *parts])
        return pa.StructArray.from_arrays([pa.array(c.copy()) for c in found.T], chain.categories)

    return docs.withColumn(name, probabilities("text"))

"""Quality rules: hard limits on text statistics, and boosted trees for the rest.

The trees are fitted on at most ``sample`` labelled documents.  More symbols, capitals or
repetition can never make a text pass.  Texts under 50 words, null ones among them, and
texts that repeat most of their words fail before the trees are asked.  Without labels of
both kinds only these limits hold.  Very long texts are measured whole, and repeated rows each get
their text's result.  An empty table stays empty.  A column that has the result's name already is
replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from hexcast.llm import scan
from hexcast.llm.models import BoostedTrees
from hexcast.llm.statistics import COUNTS, FEATURES, labelled_sample, measure

SAMPLE, MIN_WORDS, MAX_REPEATED, LEAST_SCORE = 20_000, 50, 50, 0.5
RESULT = StructType([*(StructField(c, LongType()) for c in COUNTS), StructField("base_failed", BooleanType()), StructField("score", DoubleType()), StructField("kept", BooleanType())])


def features_of(sample: DataFrame, label: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of a bounded sample, measured on the executors."""

    def rows(batches):
        for batch in batches:
            for first, end, data, offsets in scan.slices(batch["text"]):
                columns = list(measure(data, offsets)[1].T)
                yield pa.RecordBatch.from_arrays([batch["y"].slice(first, end - first), *map(pa.array, columns)], ["y", *FEATURES])

    schema = ", ".join(["y double", *(f"{f} double" for f in FEATURES)])
    table = sample.select("text", F.col(label).cast("double").alias("y")).mapInArrow(rows, schema).toArrow()
    return np.stack([table[f].to_numpy() for f in FEATURES], axis=1), table["y"].to_numpy()


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> BoostedTrees | None:
    x, y = features_of(labelled_sample(docs, labels.select("doc_id", label), sample), label)
    return BoostedTrees(list(FEATURES.values())).fit(x, y) if 0 < y.sum() < len(y) else None


def judge(docs: DataFrame, trees: BoostedTrees | None, name: str = "verdict") -> DataFrame:
    """Docs with a struct column ``name``: the counts, ``base_failed``, the trees' ``score`` and
    whether the text is ``kept``."""

    @F.arrow_udf(RESULT)
    def verdict(texts: pa.Array) -> pa.Array:
        parts = []
        for _, _, data, offsets in scan.slices(texts):
            counts, features = measure(data, offsets)
            failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED * counts[:, 0])
            score = trees.predict(features) if trees else np.ones(len(failed))
            parts.append(pa.StructArray.from_arrays([*map(pa.array, counts.T), pa.array(failed), pa.array(score), pa.array(~failed & (score >= LEAST_SCORE))], RESULT.names))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([(c, pa.int64()) for c in COUNTS] + [("base_failed", pa.bool_()), ("score", pa.float64()), ("kept", pa.bool_())]))

    return docs.withColumn(name, verdict("text"))

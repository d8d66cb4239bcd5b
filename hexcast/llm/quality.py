"""Document quality from the text and from the site it comes from.

Boosted trees on text statistics give each document's own evidence.  The share of good
documents of a host is estimated from all its documents and drawn towards the corpus's
share, that of a path towards its host's; how strongly follows from how much the hosts differ,
and the paths within them.
A site with few documents thus says little.  The path's share is the prior that the
document's evidence is weighed against.

Null hosts and paths are groups of their own.  A null or empty text is judged as one
without words, a very long one as a whole.  Repeated rows each get their text's result.  Without labels
of both kinds every document is kept; an empty table stays empty.  A column that has the result's
name already is replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from hexcast.llm import scan
from hexcast.llm.models import BoostedTrees
from hexcast.llm.rules import features_of
from hexcast.llm.statistics import FEATURES, labelled_sample, measure

SAMPLE, LEAST = 20_000, 0.5


def text_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE):
    """A function that gives a text column's probability of good quality, and the share of
    good documents that it was fitted on."""
    x, y = features_of(labelled_sample(docs, labels.select("doc_id", "quality"), sample), "quality")
    if not 0 < y.sum() < len(y):
        return lambda text: F.lit(0.5), 0.5
    trees = BoostedTrees(list(FEATURES.values())).fit(x, y)

    @F.arrow_udf(DoubleType())
    def quality(texts: pa.Array) -> pa.Array:
        parts = [trees.predict(measure(data, offsets)[1]) for _, _, data, offsets in scan.slices(texts)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return quality, float(y.mean())


def strength(groups: DataFrame, mean: float) -> float:
    """The weight, in documents, of the share ``above`` a group: small if groups differ much from it."""
    row = groups.agg((F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col("above"), 2)) / F.sum("n")).alias("spread"), (F.count("*") / F.sum("n")).alias("noise")).first()
    one = mean * (1 - mean)
    between = max((row["spread"] or 0.0) - one * (row["noise"] or 0.0), 1e-6)
    return float(np.clip(one / between - 1, 1, 1e4))


def site_shares(scored: DataFrame) -> DataFrame:
    """``host``, ``path`` and the ``share`` of good documents expected there, from rows with
    ``host``, ``path`` and the text's probability ``p``."""
    paths = scored.groupBy("host", "path").agg(F.sum("p").alias("good"), F.count("*").alias("n"))
    hosts = paths.groupBy(F.col("host").alias("site")).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    total = hosts.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    mean = float(np.clip((total["good"] or 0) / max(total["n"] or 0, 1), 0.01, 0.99))
    weight = strength(hosts.withColumn("above", F.lit(mean)), mean)
    by_host = hosts.select("site", ((F.col("good") + weight * mean) / (F.col("n") + weight)).alias("above"))
    joined = paths.join(by_host, F.col("host").eqNullSafe(F.col("site")))
    weight = strength(joined, mean)
    return joined.select("host", "path", ((F.col("good") + weight * F.col("above")) / (F.col("n") + weight)).alias("share"))


def log_odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def classify(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", name: str = "quality", sample: int = SAMPLE) -> DataFrame:
    """Docs with a struct column ``name``: ``text_score``, ``site_share``, the ``score`` that
    combines them, and whether the document is ``kept``."""
    quality, share = text_quality(docs, labels, sample)
    p, h, q, s = scan.free_names(docs, 4, name)
    shares = site_shares(docs.select(F.col(host).alias("host"), F.col(path).alias("path"), quality(F.col("text")).alias("p"))).toDF(h, q, s)
    scored = docs.withColumn(p, quality(F.col("text"))).join(shares, docs[host].eqNullSafe(F.col(h)) & docs[path].eqNullSafe(F.col(q)), "left")
    score = 1 / (1 + F.exp(-(log_odds(F.col(p)) - log_odds(F.lit(share)) + log_odds(F.col(s)))))
    return scored.withColumn(name, F.struct(F.col(p).alias("text_score"), F.col(s).alias("site_share"), score.alias("score"), (score >= LEAST).alias("kept"))).drop(p, h, q, s)

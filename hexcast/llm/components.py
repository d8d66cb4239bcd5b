"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexcast.session import work_root


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that its links reach, for every node but the
    roots themselves.  ``edges`` has long columns ``a`` and ``b``.

    Two steps alternate until nothing changes: every node hands its larger neighbours to the
    smallest one it knows, then its smaller ones.  The number of edges never grows, and trees
    become stars in a number of rounds that grows with the logarithm of their size.
    """
    work_root(edges.sparkSession)
    now = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        now = now.checkpoint()
        mark = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before or not mark[0]:
            return now.toDF("node", "root")
        before = mark
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        now = small.select("e.*").where("a != b").distinct()

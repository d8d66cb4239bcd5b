"""Nearest vectors by inner product, found by counting collisions of projections.

Vectors are scaled to at most unit length and given one more component that makes them unit
vectors; then the nearest ones by angle have the largest inner product.  Each is projected on
random lines, and each line's values are sorted.  Around a query's own value a window widens
step by step on all lines at once, and a vector that lies in enough windows is a candidate.
Widening stops when there are enough candidates, whose inner products are then computed.

Vectors are searched in blocks of bounded size, and a query's best of all blocks are merged.
Within a block, vectors of similar length form a band with its own scale and sorted lines: next
to a much longer vector, the others would shrink together and their collisions tell little.  Vectors that are null or zero, or hold a null or a number
that isn't finite, take no part.  Only vectors of equal length are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


NEAREST, VECTORS, QUERIES = 20, 16_384, 1024
#: Lines, the share of their windows that a candidate lies in, the growth of the windows,
#: and the candidates wanted: a number and a share of the block.
LINES, COLLISIONS, GROWTH, CANDIDATES, SHARE = 128, 0.8, 1.05, 200, 0.05
FIRST_WIDTH = 1.0
#: How many times its shortest vector the longest one of a band may be.
BAND = 1.25
SEED = 7


def projections(vectors: np.ndarray, lines: np.ndarray) -> np.ndarray:
    return (vectors @ lines.T).T


def bands(norms: np.ndarray) -> list[np.ndarray]:
    """The indexes of vectors of similar length, the longest first."""
    order = np.argsort(-norms, kind="stable")
    falling, out, start = -norms[order], [], 0
    while start < len(order):
        end = int(np.searchsorted(falling, falling[start] / BAND, "right"))
        out.append(np.sort(order[start:end]))
        start = end
    return out


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, nearest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, neighbour and inner product of each query's nearest vectors in each band of a block."""
    found = [search_band(ids[b], vectors[b], query_ids, queries, nearest) for b in bands(np.linalg.norm(vectors, axis=1))]
    return tuple(np.concatenate(c) for c in zip(*found))


def search_band(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, nearest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n, m = len(ids), LINES
    norms = np.linalg.norm(vectors, axis=1)
    scaled = vectors / (norms.max() or 1.0)
    unit = np.column_stack([scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))])
    asked = np.column_stack([queries / np.linalg.norm(queries, axis=1)[:, None], np.zeros(len(queries))])
    lines = np.random.default_rng(SEED).standard_normal((m, unit.shape[1]))
    values, centres = projections(unit, lines), projections(asked, lines)
    order = np.argsort(values, axis=1)
    values = np.take_along_axis(values, order, axis=1)
    wanted = min(n, nearest + 1 + CANDIDATES + int(SHARE * n))
    out, width = [], FIRST_WIDTH
    for q in range(len(queries)):
        near = np.arange(n)
        # The windows of the query before are a good start, unless they held too many.
        while wanted < n:
            low, high = (np.array([np.searchsorted(v, c) for v, c in zip(values, centres[:, q] + side)]) for side in (-width, width))
            # Wide windows leave less outside than inside, so misses are counted.
            outside = np.concatenate([part for o, a, b in zip(order, low, high) for part in (o[:a], o[b:])])
            near = np.flatnonzero(np.bincount(outside, minlength=n) <= (1 - COLLISIONS) * m)
            if len(near) >= wanted:
                width /= GROWTH if len(near) > 2 * wanted else 1
                break
            width *= GROWTH
        near = near[ids[near] != query_ids[q]]
        scores = vectors[near] @ queries[q]
        best = np.lexsort((ids[near], -scores))[:nearest]
        out.append((np.full(len(best), query_ids[q]), ids[near[best]], scores[best]))
    return tuple(np.concatenate(c) for c in zip(*out))


def nearest_vectors(vectors: DataFrame, is_query: Column, nearest: int = NEAREST) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the nearest vectors of each row
    that ``is_query`` picks.  ``vectors`` has ``vec_id`` and ``embedding``."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    clean = vectors.where("vec_id is not null and embedding is not null").where(~bad & F.exists("embedding", lambda x: x != 0))
    clean = clean.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("asks"), F.size("embedding").alias("length"))
    sizes = clean.agg(F.count("*").alias("n"), F.count_if("asks").alias("asks")).first()
    blocks, groups = -(-sizes["n"] // VECTORS) or 1, -(-sizes["asks"] // QUERIES) or 1
    spread = F.xxhash64("vec_id")
    rows = clean.withColumns({"block": F.pmod(spread, F.lit(blocks)), "group": F.pmod(spread, F.lit(groups))})
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    # Every block meets every group of queries once.
    stored = rows.select("vec_id", "embedding", F.lit(False).alias("asks"), "length", "block", every(groups).alias("group"))
    asking = rows.where("asks").select("vec_id", "embedding", "asks", "length", every(blocks).alias("block"), "group")

    def find(table: pa.Table) -> pa.Table:
        ids, asks = table["vec_id"].to_numpy(), table["asks"].to_numpy()
        flat = table["embedding"].combine_chunks()
        values = flat.flatten().to_numpy().reshape(len(ids), -1)
        found = search(ids[~asks], values[~asks], ids[asks], values[asks], nearest) if asks.any() and not asks.all() else (ids[:0], ids[:0], np.zeros(0))
        return pa.table([*map(pa.array, found)], ["query_id", "vec_id", "score"])

    found = stored.union(asking).groupBy("block", "group", "length").applyInArrow(find, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")

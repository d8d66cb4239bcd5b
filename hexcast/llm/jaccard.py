"""Groups of documents whose sets of word n-grams are alike.

Two documents link when the Jaccard similarity of their sets reaches ``percent``.  The
search is exact up to collisions of 64-bit hashes:

1. A document can only have a partner if nearly all of its n-grams occur elsewhere too.
   That is counted over the corpus on a fixed share of the n-grams, and leaves the few
   documents that are worth a search.  Equal sets go on as one.
2. Documents that share one of their rarest n-grams meet in a block.  Of two linked sets, the
   rarest ones overlap if each gives as many as it may lack in the other, plus one.
3. In a block, inverted lists of the n-grams are searched for the documents that occur in
   enough of a query's lists.  Short lists are merged and counted; the long ones are only
   probed for the documents that can still reach the overlap.  A query is left out when
   all that it could find is linked to it already.  Large blocks are searched in parts.

A null text or one without words has an empty set and links with nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hexcast.llm import scan
from hexcast.llm.components import components
from hexcast.llm.repeats import repeats
from hexcast.session import stored

WORDS, PERCENT = 5, 80
#: N-grams in one part of a block.
PART = 4_000_000
#: Weight of a long list's length when lists are divided into short and long ones.
LONG_WEIGHT = 1.0


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Ascending distinct n-gram hashes of each document, joined, and their number.  A text
    with fewer words has its whole sequence as the one member."""
    starts, ends, first = scan.word_spans(data := scan.lower(data), offsets)
    hashes, sizes = scan.span_hashes(data, starts, ends), np.diff(first)
    owners = np.repeat(np.arange(len(sizes)), np.maximum(sizes - words + 1, 0))
    grams = scan.window_hashes(hashes, words)[scan.window_starts(first, words)]
    for row in np.flatnonzero((sizes > 0) & (sizes < words)):
        grams = np.append(grams, scan.window_hashes(hashes[first[row] : first[row + 1]], int(sizes[row])))
        owners = np.append(owners, row)
    order = np.lexsort((grams, owners))
    grams, owners = grams[order], owners[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])
    return grams[new], np.bincount(owners[new], minlength=len(sizes))


def set_names(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A hash of each set."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scan.mix(grams ^ scan.WORD_BASE), dtype=np.uint64)])
    at = np.concatenate([[0], np.cumsum(counts)])
    return scan.mix(total[at[1:]] - total[at[:-1]] + counts.astype(np.uint64)).view(np.int64)


def set_facts(text: Column, words: int) -> Column:
    """Size and name of a text's set."""

    @F.arrow_udf(StructType([StructField("n", LongType()), StructField("node", LongType())]))
    def facts(texts: pa.Array) -> pa.Array:
        sizes, names = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for _, _, data, offsets in scan.slices(texts):
            grams, counts = shingle_sets(data, offsets, words)
            sizes.append(counts)
            names.append(set_names(grams, counts))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(sizes)), pa.array(np.concatenate(names))], ["n", "node"])

    return facts(text)


def overlap(size, percent: int):
    """Members that a linked set must share with a set of this size."""
    return -(-size * percent // 100)


def promising(words: int, percent: int):
    """The hasher and the merger that find documents which may have a partner."""
    share = np.uint64(2**64 - 1) // np.uint64(100) * np.uint64(min(100, 3 * (100 - percent)))

    def hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        grams, counts = shingle_sets(data, offsets, words)
        chosen = scan.mix(grams) <= share
        owners = np.repeat(np.arange(len(counts)), counts)[chosen]
        return grams[chosen], np.bincount(owners, minlength=len(counts)), [counts, set_names(grams, counts)]

    def merge(rows: np.ndarray, firsts: np.ndarray, at: np.ndarray) -> pa.Table:
        repeated = np.diff(np.searchsorted(at, firsts))
        alone = np.diff(firsts) - repeated
        rows = rows[(rows[:, 1] > 0) & (alone <= rows[:, 1] - overlap(rows[:, 1], percent))]
        return pa.table([pa.array(rows[:, 0]), pa.array(rows[:, 2])], ["row_key", "node"])

    return hashes, merge


def candidate_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``node`` and ``grams`` (packed) of each distinct set that may have a partner."""
    keyed = docs.select(scan.row_key().alias("row_key"), "text")
    found = repeats(keyed, *promising(words, percent), "row_key long, node long")
    chosen = found.groupBy("node").agg(F.min("row_key").alias("row_key"))

    def sets(batches):
        for batch in batches:
            for first, end, data, offsets in scan.slices(batch["text"]):
                grams, counts = shingle_sets(data, offsets, words)
                at = (np.concatenate([[0], np.cumsum(counts)]) * 8).astype(np.int32)
                blobs = pa.Array.from_buffers(pa.binary(), end - first, [None, pa.py_buffer(at), pa.py_buffer(grams)])
                yield pa.RecordBatch.from_arrays([pa.array(set_names(grams, counts)), blobs], ["node", "grams"])

    return keyed.join(chosen, "row_key").mapInArrow(sets, "node long, grams binary").dropDuplicates(["node"])


def blocks_of(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``block`` of the sets that share one of their rarest n-grams with another."""

    def members(batches):
        for batch in batches:
            for first, end, data, offsets in scan.slices(batch["grams"]):
                sizes, nodes = np.diff(offsets) // 8, batch["node"].to_numpy()[first:end]
                row = np.repeat(np.arange(len(sizes)), sizes)
                yield pa.RecordBatch.from_arrays([pa.array(nodes[row]), pa.array(sizes[row]), pa.array(np.frombuffer(data, np.int64))], ["node", "n", "gram"])

    grams = sets.mapInArrow(members, "node long, n long, gram long")
    shared = grams.groupBy("gram").agg(F.count("*").alias("df")).where("df > 1")
    by_node = Window.partitionBy("node")
    # What a set doesn't share at all comes first among its rarest, and finds nobody.
    spare = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - (F.col("n") - F.count("*").over(by_node))
    rarest = grams.join(shared, "gram").withColumns({"spare": spare, "rank": F.row_number().over(by_node.orderBy("df", "gram"))}).where("rank <= spare").select("gram", "node")
    hubs = rarest.groupBy("gram").agg(F.min("node").alias("hub"))
    met = components(rarest.join(hubs, "gram").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    return met.union(met.select("root", "root").distinct()).toDF("node", "block")


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the index of the first set in its group."""
    sizes, n = np.array([len(s) for s in sets]), len(sets)
    _, ranks = np.unique(np.concatenate(sets), return_inverse=True)
    # The inverted lists, one after the other: list * n + set.
    postings = np.sort(ranks * n + np.repeat(np.arange(n), sizes))
    lengths = np.bincount(ranks)
    begins = np.cumsum(lengths) - lengths
    at = np.cumsum(sizes) - sizes
    group, asked = np.arange(n), np.zeros(n, bool)

    def partners(query: int) -> np.ndarray:
        lists = ranks[at[query] : at[query] + sizes[query]]
        lists = lists[np.argsort(lengths[lists])]
        need = overlap(int(sizes[query]), percent)
        longs = min(need - 1, int(need / (LONG_WEIGHT * np.log2(lengths[lists[-1]] + 1) + 1)))
        short, long = lists[: len(lists) - longs], lists[len(lists) - longs :]
        counts = np.bincount(postings[scan.ragged(begins[short], lengths[short])] % n, minlength=n)
        found = np.flatnonzero((counts >= need - longs) & (sizes >= need) & (overlap(sizes, percent) <= sizes[query]))
        keys = (long[:, None] * n + found).ravel()
        hits = postings[np.minimum(np.searchsorted(postings, keys), len(postings) - 1)] == keys
        shared = counts[found] + hits.reshape(len(long), len(found)).sum(axis=0)
        return found[100 * shared >= percent * (sizes[query] + sizes[found] - shared)]

    while True:
        rest = group[~asked]
        if not len(rest) or (rest == rest[0]).all():
            return group
        names, counts = np.unique(rest, return_counts=True)
        query = int(np.flatnonzero(~asked & (group != names[counts.argmax()]))[0])
        asked[query] = True
        joined = np.unique(group[partners(query)])
        group[np.isin(group, joined)] = joined.min()


def links(sets: DataFrame, blocks: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` from the members of each group of alike sets to one of them.  Links of
    blocks that were searched in parts aren't ``whole``: their groups may go on in other parts."""
    sizes = sets.join(blocks, "node").select("block", "node", (F.length("grams") / 8).alias("n"))
    parts = sizes.groupBy("block").agg(F.ceil(F.sum("n") / PART).alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    others = F.expr("transform(sequence(0L, greatest(parts - 2, 0L)), i -> if(i < part, i, i + 1))")
    cell = F.explode(F.when(F.col("parts") == 1, F.array(F.lit("0"))).otherwise(F.transform("others", lambda o: F.concat_ws("-", F.least("part", o), F.greatest("part", o)))))
    rows = blocks.join(parts, "block").withColumn("part", part).withColumn("others", others).select("node", "block", cell.alias("cell")).join(sets, "node")

    def search(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        first = linked([np.frombuffer(g.as_buffer(), np.uint64) for g in table["grams"]], percent)
        apart = first != np.arange(len(first))
        whole = table["cell"][0].as_py() == "0"
        return pa.table([pa.array(nodes[apart]), pa.array(nodes[first[apart]]), pa.array(np.full(apart.sum(), whole))], ["a", "b", "whole"])

    return rows.groupBy("block", "cell").applyInArrow(search, "a long, b long, whole boolean")


def alike(rows: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``rows`` with a column ``root``, which the members of a group have in common and which is
    null where ``node``, the name of the row's set, has no link to another one."""
    sets = stored(candidate_sets(docs, words, percent), "sets")
    found = stored(links(sets, blocks_of(sets, percent), percent), "links")
    roots = found.where("whole").select(F.col("a").alias("node"), F.col("b").alias("root")).union(components(found.where("not whole")))
    return rows.join(roots, "node", "left")


def one_of_each(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Docs with one row of each group: the one with the smallest id, and one without an id only
    if no other has one.  Of rows with equal ids and texts one stays, also if they have no words."""
    (key,) = scan.free_names(docs, 1)
    facts = docs.select("doc_id", scan.row_key().alias("row_key"), set_facts(F.col("text"), words).alias("set")).select("doc_id", "row_key", "set.*")
    # An empty set has no partner, so its row is a group of its own.
    facts = facts.withColumn("node", F.when(F.col("n") > 0, F.col("node")).otherwise(F.col("row_key")))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    kept = alike(facts, docs, words, percent).groupBy(F.coalesce("root", "node")).agg(first.alias("first")).select(F.col("first.row_key").alias(key))
    return docs.withColumn(key, scan.row_key()).dropDuplicates([key]).join(kept, key, "left_semi").select(*docs.columns)


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, the size ``n_shingles`` of its set, and ``component_id``, the smallest id that
    links reach from it; for an empty set, its own."""
    facts = docs.select("doc_id", set_facts(F.col("text"), words).alias("set")).select("doc_id", "set.*")
    grouped = alike(facts.where("n > 0"), docs, words, percent).select("doc_id", "n", F.coalesce("root", "node").alias("group"))
    smallest = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    full = grouped.join(smallest, "group").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return full.union(facts.where("n = 0").select("doc_id", "n", "doc_id"))

"""A hash tree over a dataset, with a proof for every document.

Each document is a leaf.  The leaves of one language form a tree, in the order of their ids, and
the languages' roots form the tree above them.  Two neighbours have their common digest as parent;
a last one without a neighbour is hashed alone.  With the root of the whole and the digests beside
its way up, anyone can check that a document is the one that was listed.

The trees are computed by time-forward processing.  A node's digest is a message to its parent,
and messages are taken from a priority queue in the order of the nodes' labels: level, then place.
The queue of a block of leaves fits in memory; what leaves the block goes on through Spark's sorted
shuffle, which takes the queue's part between blocks.  The way back runs in the reverse order: a
parent hands the part of the proof above it to its children, down to the leaves.

Null values have a mark of their own, also in the digests.  Documents with equal ids follow each
other by digest, those without an id come first, and repeated rows are leaves of their own.  An
empty table has no root and gives no rows.
"""

from __future__ import annotations

import heapq
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexcast.session import stored

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
#: Levels of a tree that a block spans; it has two to the power of this many leaves.
LEVELS = 12
NODE = ["tree", "place", "total", "digest"]
#: Marks of a proof's steps: the side on which the neighbour's digest goes, if there is one.
LEFT, RIGHT, ALONE = "<", ">", ""


def leaf_digest(values: dict[str, Column]) -> Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and the value, or ``-`` if null."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-")) for v in values.values()]
    return F.sha2(F.concat(*parts), 256)


def parent(run: list[str]) -> str:
    return sha256("".join(run).encode()).hexdigest()


def sweep(leaves: list[str], height: int) -> list[list[str]]:
    """The digests of each level above the leaves, and the leaves first."""
    levels: list[list[str]] = [[] for _ in range(height + 1)]
    queue = [(0, place, digest) for place, digest in enumerate(leaves)]
    heapq.heapify(queue)
    while queue:
        level, place, digest = heapq.heappop(queue)
        run = [digest]
        if level < height and queue and queue[0][:2] == (level, place + 1):
            run.append(heapq.heappop(queue)[2])
        levels[level] += run
        if level < height:
            heapq.heappush(queue, (level + 1, place // 2, parent(run)))
    return levels


def proofs(levels: list[list[str]], above: list[str]) -> list[list[str]]:
    """The steps from each leaf up to the root, given those from the top of ``levels``."""
    below = [above]
    for digests in reversed(levels[:-1]):
        steps = [LEFT + digests[i - 1] if i % 2 else RIGHT + digests[i + 1] if i + 1 < len(digests) else ALONE for i in range(len(digests))]
        below = [[step, *below[i // 2]] for i, step in enumerate(steps)]
    return below


def block_levels(block: pa.Table, span: int) -> tuple[pa.Table, list[list[str]]]:
    """The rows of a block in their order, and its levels."""
    block = block.take(np.argsort(block["place"].to_numpy()))
    return block, sweep(block["digest"].to_pylist(), min(span, (block["total"][0].as_py() - 1).bit_length()))


def placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Leaves with their ``place`` in their ``tree`` by ``order``, and the tree's ``total``.

    Rows are dealt by range and numbered within partitions; sums over the partitions' counts turn
    these numbers into places.  Rows that are equal in all of it are dealt by number, so that many
    copies don't meet in one partition.
    """
    keys = ["tree", *order, "digest", "copy"]
    dealt = leaves.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = stored(dealt.withColumn("copy", F.monotonically_increasing_id()), "leaves")
    # The upper bits of the number are the partition's.
    part = F.shiftright("copy", 33)
    runs = rows.groupBy("tree", part.alias("part")).agg(F.min("copy").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    return rows.withColumn("part", part).join(shifts, ["tree", "part"]).withColumn("place", F.col("copy") + F.col("shift")).drop("part", "copy", "shift")


def rise(leaves: DataFrame, span: int) -> list[DataFrame]:
    """The leaves, then the tops of their blocks of ``span`` levels, and so on, up to one node per tree."""

    def top(block: pa.Table) -> pa.Table:
        block, levels = block_levels(block, span)
        total = -(-block["total"][0].as_py() // 2**span)
        return pa.table([block["tree"][:1], pa.array([block["place"][0].as_py() >> span]), pa.array([total]), pa.array(levels[-1])], NODE)

    rounds = [stored(leaves, "nodes")]
    largest = rounds[0].agg(F.max("total")).first()[0] or 1
    while largest > 1:
        nodes = rounds[-1].select(*NODE, F.shiftright("place", span).alias("block"))
        rounds.append(stored(nodes.groupBy("tree", "block").applyInArrow(top, "tree string, place long, total long, digest string"), "nodes"))
        largest = -(-largest // 2**span)
    return rounds


def descend(rounds: list[DataFrame], above: DataFrame, span: int) -> DataFrame:
    """The leaves with the ``proof`` of each.  ``above`` has each ``tree`` with the steps ``above`` its root."""
    above = above.select("tree", F.lit(0).cast("long").alias("block"), "above")
    for nodes in reversed(rounds[:-1]):

        def hand_down(block: pa.Table, above: pa.Table) -> pa.Table:
            block, levels = block_levels(block, span)
            steps = proofs(levels, above["above"][0].as_py())
            return block.drop_columns(["block"]).append_column("proof", pa.array(steps, pa.list_(pa.string())))

        schema = ", ".join(f"{c} {t}" for c, t in nodes.dtypes) + ", proof array<string>"
        blocks = nodes.withColumn("block", F.shiftright("place", span)).groupBy("tree", "block")
        found = blocks.cogroup(above.groupBy("tree", "block")).applyInArrow(hand_down, schema)
        above = found.select("tree", F.col("place").alias("block"), F.col("proof").alias("above"))
    if len(rounds) == 1:
        return rounds[0].join(above.select("tree", F.col("above").alias("proof")), "tree")
    return found


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    beside = lambda step: F.substring(step, 2, 64)
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.when(step.startswith(LEFT), F.concat(beside(step), node)).otherwise(F.concat(node, beside(step))), 256))


def neighbours(proof: Column) -> Column:
    """The digests in a proof, joined from the leaf up."""
    return F.array_join(F.transform(proof, lambda step: F.substring(step, 2, 64)), "")


def list_documents(docs: DataFrame, found: dict[str, Column] | None = None, span: int = LEVELS) -> DataFrame:
    """``doc_id`` of each document with its ``leaf``, the roots ``subroot`` of its language and ``root``
    of all, and its ``proof``, an array of steps from the leaf up.  ``claimed`` is the digest of the
    document as it is ``found`` elsewhere: the fields given there in place of its own."""
    own = {f: F.col(f) for f in FIELDS}
    # Null sorts before all languages.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("-"))
    leaves = docs.select("doc_id", tree.alias("tree"), leaf_digest(own).alias("digest"), leaf_digest(own | (found or {})).alias("claimed"))
    lower = rise(placed(stored(leaves, "digests"), ["doc_id"]), span)
    subroots = lower[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    upper = rise(placed(subroots, ["name"]), span)
    (root,) = upper[-1].select("digest").collect() or [[None]]
    top = docs.sparkSession.createDataFrame([("", [])], "tree string, above array<string>")
    tops = stored(descend(upper, top, span).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), F.col("proof").alias("above")), "subroots")
    listed = descend(lower, tops, span)
    return listed.join(tops.select("tree", "subroot"), "tree").select("doc_id", F.col("digest").alias("leaf"), "claimed", "subroot", F.lit(root[0]).cast("string").alias("root"), "proof")

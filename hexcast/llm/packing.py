"""Packing of documents into training sequences by concatenating and cutting.

All documents' tokens, each followed by an end token, form one long stream that is cut
every ``length`` tokens, so that only the very last sequence is short.  The first pass
encodes the texts, notes each document's start within its partition, and stores the ids.
Prefix sums over the partitions' token totals turn these into places in the stream.  The
second pass cuts each document where it crosses the windows' edges.

A null text counts as empty and gives the end token alone; repeated rows are packed each
on their own; an empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexcast.llm import bpe, scan
from hexcast.session import stored

LENGTH, END_TOKEN = 2048, 1


def token_runs(docs: DataFrame, vocabulary: str, end_token: int = END_TOKEN) -> DataFrame:
    """``doc_id``, its ``ids`` with the end token (little-endian unsigned 32-bit), their
    number ``doc_tokens``, and where the document starts among the tokens of its ``part``."""
    words = bpe.load(docs, vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, end, data, offsets in scan.slices(batch["text"]):
                ids, at = bpe.vocabulary(words.value).encode(data, offsets)
                ids = np.insert(ids, at[1:], end_token)
                at = at + np.arange(len(at))
                blobs = pa.Array.from_buffers(pa.binary(), end - first, [None, pa.py_buffer((at * 4).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, end - first), pa.array(np.full(end - first, part, np.int32)), pa.array(total + at[:-1]), pa.array(np.diff(at)), blobs],
                    ["doc_id", "part", "part_start", "doc_tokens", "ids"],
                )
                total += int(at[-1])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, part int, part_start long, doc_tokens long, ids binary")


def pack(docs: DataFrame, vocabulary: str, length: int = LENGTH, end_token: int = END_TOKEN) -> DataFrame:
    """One row per piece: ``doc_id``, ``start`` and ``length`` within the document's
    ``doc_tokens``, the piece's ``ids``, and its ``offset`` in sequence ``sequence_id``."""
    runs = stored(token_runs(docs, vocabulary, end_token), "tokens")
    # One row per partition of the first pass, however many documents there are.
    totals = runs.groupBy("part").agg(F.sum("doc_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    placed = runs.join(F.broadcast(bases), "part").withColumn("first", F.col("base") + F.col("part_start"))
    last = F.col("first") + F.col("doc_tokens") - 1
    cut = placed.withColumn("sequence_id", F.explode(F.sequence(F.floor(F.col("first") / length), F.floor(last / length))))
    start = F.greatest(F.col("sequence_id") * length - F.col("first"), F.lit(0))
    end = F.least((F.col("sequence_id") + 1) * length - F.col("first"), F.col("doc_tokens"))
    pieces = cut.withColumns({"start": start, "length": end - start})
    return pieces.select(
        "doc_id", "start", "length",
        F.expr("substring(ids, cast(start * 4 + 1 as int), cast(length * 4 as int))").alias("ids"),
        "doc_tokens", "sequence_id", (F.col("first") + F.col("start") - F.col("sequence_id") * length).alias("offset"),
    )

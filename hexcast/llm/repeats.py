"""Which of the hashes that documents hold occur anywhere else in the corpus.

Each slice of documents deals its hashes over buckets in packed blocks.  A bucket finds the
hashes that it got more than once and answers with the places they came from; the answers
of a slice meet again with the facts about its rows.

A hash that a slice holds several times is known there to be repeated, and travels once per
slice without its places.  So a very common passage doesn't fill one bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hexcast.llm import scan

BLOCKS = "bucket int, slice long, hashes binary, places binary, rows binary, firsts binary"
ANSWERS = "slice long, places binary, rows binary, firsts binary"
KINDS = (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.binary())
CODEC = "zstd"

#: From the bytes and offsets of a slice: hashes, how many each row has, and more facts by row.
Hasher = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, list[np.ndarray]]]
#: From facts by row (key first), the first place of each row, and the repeated places: a table.
Merger = Callable[[np.ndarray, np.ndarray, np.ndarray], pa.Table]


def packed(values: np.ndarray) -> bytes:
    """Ascending integers, as their compressed differences."""
    steps = np.diff(values, prepend=0).astype(np.uint32).tobytes()
    return len(steps).to_bytes(8, "little") + pa.compress(steps, CODEC, asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    steps = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), CODEC, asbytes=True)
    return np.cumsum(np.frombuffer(steps, np.uint32), dtype=np.int64)


def dealt(values: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts hashes by bucket, and where each bucket starts in it."""
    bucket = (values >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def blocks(hasher: Hasher, buckets: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["row_key"].to_numpy()
            for first, end, data, offsets in scan.slices(batch["text"]):
                hashes, counts, facts = hasher(data, offsets)
                rows = np.stack([keys[first:end], *(f.view(np.int64) for f in facts)], axis=1)
                name = int(scan.window_hashes(rows[:, 0].view(np.uint64).copy(), len(rows)).view(np.int64)[0])
                order = np.argsort(hashes)
                ordered = hashes[order]
                new = np.ones(len(ordered), bool)
                new[1:] = ordered[1:] != ordered[:-1]
                once = new.copy()
                once[:-1] &= new[1:]
                asked, many = np.sort(order[once]), ordered[new & ~once]
                firsts = np.concatenate([[0], np.cumsum(counts)])
                out = [(name % buckets, name, None, packed(np.sort(order[~once])), rows.tobytes(), firsts.tobytes())]
                (asks, ask_at), (knowns, known_at) = dealt(hashes[asked], buckets), dealt(many, buckets)
                for b in range(buckets):
                    at = asked[asks[ask_at[b] : ask_at[b + 1]]]
                    known = many[knowns[known_at[b] : known_at[b + 1]]]
                    if len(at) or len(known):
                        out.append((b, name, hashes[at].tobytes() + known.tobytes(), packed(at), None, None))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), KINDS)], ["bucket", "slice", "hashes", "places", "rows", "firsts"])

    return deal


def answer(table: pa.Table) -> pa.Table:
    """The places of a bucket's hashes that came more than once; blocks about rows pass."""
    about = table.filter(pc.is_valid(table["rows"])).select(["slice", "places", "rows", "firsts"])
    table = table.filter(pc.is_valid(table["hashes"]))
    if not len(table):
        return about
    hashes = [np.frombuffer(h.as_buffer(), np.uint64) for h in table["hashes"]]
    places = [unpacked(p.as_py()) for p in table["places"]]
    ordered = np.sort(np.concatenate(hashes))
    # A hash without a place was repeated where it came from.
    known = np.concatenate([h[len(p) :] for h, p in zip(hashes, places)])
    repeated = np.unique(np.concatenate([ordered[1:][ordered[1:] == ordered[:-1]], known]))
    names, found = [], []
    for name, h, p in zip(table["slice"].to_pylist(), hashes, places):
        asked = h[: len(p)]
        at = np.minimum(np.searchsorted(repeated, asked), max(len(repeated) - 1, 0))
        hit = p[repeated[at] == asked] if len(repeated) else p[:0]
        if len(hit):
            names.append(name)
            found.append(packed(hit))
    none = pa.nulls(len(names), pa.binary())
    return pa.concat_tables([about, pa.table([pa.array(names, pa.int64()), pa.array(found, pa.binary()), none, none], about.schema)])


def repeats(docs: DataFrame, hasher: Hasher, merger: Merger, schema: str) -> DataFrame:
    """What ``merger`` makes of each slice's rows.  Docs has ``row_key`` and ``text``."""

    def merge(table: pa.Table) -> pa.Table:
        about = table.filter(pc.is_valid(table["rows"])).slice(0, 1)
        firsts = np.frombuffer(about["firsts"][0].as_buffer(), np.int64)
        rows = np.frombuffer(about["rows"][0].as_buffer(), np.int64).reshape(len(firsts) - 1, -1)
        return merger(rows, firsts, np.unique(np.concatenate([unpacked(p.as_py()) for p in table["places"]])))

    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = docs.select("row_key", "text").mapInArrow(blocks(hasher, buckets), BLOCKS).groupBy("bucket").applyInArrow(answer, ANSWERS)
    return found.groupBy("slice").applyInArrow(merge, schema)

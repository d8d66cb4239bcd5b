"""Documents that contain passages of a benchmark, found by winnowing.

A window is ``WINDOW`` consecutive words of a benchmark item, or the whole of a shorter item.
Of the k-grams of words in a window, the one with the least hash is its print, where k is about
half of the window.  A passage that a document and an item have in common holds whole windows,
and these have the same prints on both sides, so no shared window is missed.  Documents' windows
whose print the benchmark has too are then compared word by word, and the equal ones extend over
the words that they cover.

Words are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
A null or empty text has no words and is clean; repeated rows get the same result each; an item
without words is in no document, and one without an id counts for the words hit alone.  Very long
texts are searched whole.  The benchmark's windows go to the executors ``PART`` at a time, and the
documents are searched once for each part, so that a large benchmark takes time and not memory.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexcast.llm import scan
from hexcast.session import stored

WINDOW = 10
#: Windows of the benchmark that are sent to the executors at once, of about 100 bytes each.
PART = 1_000_000
NO_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, NO_WORDS), "")


def word(at: int) -> Column:
    return F.get("words", F.col("first") + at)


def window_print(size: int) -> Column:
    """The least hash of the k-grams in the window of ``size`` words from ``first`` on."""
    k = (size + 1) // 2
    grams = [F.xxhash64(*[word(i + j) for j in range(k)]) for i in range(size - k + 1)]
    return F.array_min(F.array(*grams)) if len(grams) == 1 else F.least(*grams)


def window_name(size: int) -> Column:
    return F.sha2(F.concat_ws(" ", *[word(i) for i in range(size)]), 256)


def windows(rows: DataFrame, size: int) -> DataFrame:
    """``rows``, which have ``words``, once for each window, with its ``first`` word and its ``print``."""
    starts = F.when(F.size("words") >= size, F.sequence(F.lit(0), F.size("words") - size))
    return rows.withColumn("first", F.explode(starts)).withColumn("print", window_print(size))


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """``item_id``, ``size``, ``print`` and ``name`` of the different windows of each item."""
    cut = items.select("item_id", words(F.col("text")).alias("words"))
    short = [cut.where(F.size("words") == n) for n in range(1, window)]
    sized = [(n + 1, rows) for n, rows in enumerate([*short, cut])]
    parts = [windows(rows, n).select("item_id", F.lit(n).alias("size"), "print", window_name(n).alias("name")) for n, rows in sized]
    every = parts[0]
    for part in parts[1:]:
        every = every.union(part)
    return every.distinct()


def shared_windows(docs: DataFrame, items: DataFrame, window: int = WINDOW, part: int = PART) -> DataFrame:
    """``text_key``, ``first``, ``size`` and ``item_id`` of the windows that a text has in common with an item."""
    wanted = stored(item_windows(items, window), "benchmark_windows")
    sizes = wanted.groupBy("size").agg(F.count("*").alias("n")).orderBy("size").collect()
    cut = docs.select(scan.text_key(F.col("text")).alias("text_key"), words(F.col("text")).alias("words"))
    found = None
    for size, n in sizes:
        parts = -(-n // part)
        for i in range(parts):
            some = wanted.where((F.col("size") == size) & (F.pmod(F.xxhash64("item_id", "name"), F.lit(parts)) == i))
            near = windows(cut, size).join(F.broadcast(some.select("print").distinct()), "print", "left_semi")
            named = near.select("text_key", "first", F.lit(size).alias("size"), window_name(size).alias("name"))
            hits = named.join(F.broadcast(some.select("name", "item_id")), "name").drop("name")
            found = hits if found is None else found.union(hits)
    if found is None:
        return docs.sparkSession.createDataFrame([], f"text_key binary, first int, size int, item_id {dict(items.dtypes)['item_id']}")
    return found


def words_covered(spots: Column) -> Column:
    """The number of words in windows, given as structs of ``first`` and ``size``, each word once."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def add(so_far: Column, spot: Column) -> Column:
        end = spot["first"] + spot["size"]
        return F.struct(F.greatest(so_far["end"], end).alias("end"), (so_far["n"] + F.greatest(end - F.greatest(so_far["end"], spot["first"]), F.lit(0))).alias("n"))

    return F.aggregate(F.array_sort(spots), start, add)["n"].cast("long")


def find_benchmark(docs: DataFrame, items: DataFrame, name: str = "contamination", window: int = WINDOW, part: int = PART) -> DataFrame:
    """Docs with a struct column ``name``: the text's ``n_words``, how many of them lie in a window
    of an item (``n_hit``), and the ids of these items in ascending order (``items``).  A column
    that has the name already is replaced."""
    key, other, hit = scan.free_names(docs, 3, name)
    spots = F.collect_set(F.struct("first", "size"))
    by_text = shared_windows(docs, items, window, part).groupBy("text_key").agg(spots.alias("spots"), F.collect_set("item_id").alias("items"))
    hits = by_text.select(F.col("text_key").alias(other), F.struct(words_covered(F.col("spots")).alias("n_hit"), F.array_sort("items").alias("items")).alias(hit))
    rows = docs.drop(name).withColumns({key: scan.text_key(F.col("text")), name: F.size(words(F.col("text"))).cast("long")})
    joined = rows.join(hits, F.col(key) == F.col(other), "left")
    none = F.array().cast(f"array<{dict(items.dtypes)['item_id']}>")
    result = F.struct(F.col(name).alias("n_words"), F.coalesce(F.col(hit)["n_hit"], F.lit(0).cast("long")).alias("n_hit"), F.coalesce(F.col(hit)["items"], none).alias("items"))
    return joined.withColumn(name, result).drop(key, other, hit)

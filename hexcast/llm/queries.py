"""The operators applied to the tables of a folder: one function ``(spark, folder)`` each.

Each gives the operator's whole result, with long texts and token lists as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexcast.llm import alignment, bpe, decontamination, jaccard, language, manifest, neighbours, packing, quality, rules, secrets, toxicity, windows


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text decoded from them."""
    both = bpe.round_trip(table(spark, folder, "documents"), vocabulary_path())
    return both.select(
        "doc_id", F.expr("cast(length(ids) / 4 as bigint)").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in sequences of 2048."""
    pieces = packing.pack(table(spark, folder, "documents"), vocabulary_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 35 words found elsewhere too."""
    docs = windows.drop_repeated(table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "cut.n_words", "cut.n_removed", F.sha2(F.col("cut.kept").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return jaccard.near_duplicates(table(spark, folder, "documents"), words=3, percent=90)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, from its text and its site."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    return quality.classify(docs, table(spark, folder, "labels")).select("doc_id", "quality.*")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being junk and, given that, of being toxic."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    found = toxicity.classify(docs, toxicity.fit(docs, labels, ["junk", "toxic"]))
    return found.select("doc_id", F.col("toxicity.junk").alias("junk_score"), F.col("toxicity.toxic").alias("toxic_score"), (F.col("toxicity.toxic") >= 0.5).alias("toxic"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's statistics and whether the quality rules keep it."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return rules.judge(docs, rules.fit(docs, table(spark, folder, "labels"))).select("doc_id", "verdict.*")


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document, by pattern and by learned format."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.scan_secrets(docs, secrets.learn_formats(docs))
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("secrets", lambda s: s["kind"] != secrets.LEARNED)
    return found.select("doc_id", *map(count, secrets.PATTERNS), F.sha2(joined(fixed), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = language.identify(docs.select("doc_id", "text"), language.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours.nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return alignment.align_tokenizers(docs, vocabulary_path(), vocabulary_path("piece_bpe_32k.model")).select("doc_id", "alignment.*")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The words of every document that lie in passages of a benchmark, and the items they are from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark(docs, table(spark, folder, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("contamination.items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "contamination.n_words", "contamination.n_hit", F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (F.col("contamination.n_hit") > 0).alias("contaminated"),
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the dataset's hash tree, and whether a copy of the dataset, in
    which every seventh document is altered, still agrees with it."""
    docs = table(spark, folder, "documents")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    copy = {"n_chars": F.when(altered, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    listed = manifest.list_documents(docs, copy).withColumn("folded_root", manifest.fold(F.col("claimed"), F.col("proof")))
    return listed.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(manifest.neighbours(F.col("proof")), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )

"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, with all their columns:

1. quality: rejected documents go;
2. near duplicates: of each group of alike documents the row with the smallest id stays;
3. repeated passages: words of passages that occur more than once are cut out;
4. secrets: credentials are replaced by their kind in brackets;
5. packing: what is left becomes pieces of token sequences.

The first reads the ``labels`` table of the folder besides the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexcast.llm import jaccard, packing, quality, scan, secrets, windows
from hexcast.llm.queries import table, vocabulary_path
from hexcast.session import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    (name,) = scan.free_names(docs, 1)
    return quality.classify(docs, table(spark, folder, "labels"), name=name).where(F.col(name)["kept"]).drop(name)


def keep_one_of_a_kind(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return jaccard.one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without a repeated passage keep their white space; ``n_chars`` follows the text."""
    (name,) = scan.free_names(docs, 1)
    cut = windows.drop_repeated(docs, name).withColumn("text", F.when(F.col(name)["n_removed"] > 0, F.col(name)["kept"]).otherwise(F.col("text")))
    return with_length(cut.drop(name))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return with_length(secrets.redact(docs, secrets.learn_formats(docs)))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack(docs, vocabulary_path())


def with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_a_kind),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed pieces of the folder's documents; every stage's result is stored first."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs

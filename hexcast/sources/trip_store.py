"""A store of trips in which each monthly file's delivery replaces the one before, and nothing else.

A delivery writes its rows into a folder of its own, and is then recorded for each monthly file
that it brought.  Readers take the rows of every file's last recorded delivery.  So a job that
stops half-way changes nothing, files can come in any order, again, or without rows, and trips
filed late don't touch those of the month that they start in.

Rows lie in ``<root>/rows`` by file, delivery and start date; ``<root>/deliveries`` is the record.
Replaced deliveries stay on disk until someone removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD = "FileMonth string, version bigint, delivery string"


def exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def last_deliveries(spark: SparkSession, root: str) -> dict[str, tuple[int, str]]:
    """Version and name of each file's last delivery; there is one file a month."""
    if not exists(spark, f"{root}/deliveries"):
        return {}
    last = spark.read.schema(RECORD).parquet(f"{root}/deliveries").groupBy("FileMonth").agg(F.max(F.struct("version", "delivery")).alias("last"))
    return {r.FileMonth: tuple(r["last"]) for r in last.collect()}


def deliver(rows: DataFrame, months: list[str], root: str) -> None:
    """Store ``rows`` as all that the files of ``months`` hold.  They have ``FileMonth`` and
    ``start_date``, and each task writes a file per day, so they are best dealt by day."""
    spark, delivery = rows.sparkSession, f"delivery-{uuid.uuid4().hex}"
    rows.withColumn("delivery", F.lit(delivery)).write.mode("append").partitionBy("FileMonth", "delivery", "start_date").parquet(f"{root}/rows")
    known = last_deliveries(spark, root)
    record = [(m, known.get(m, (0, ""))[0] + 1, delivery) for m in months]
    spark.createDataFrame(record, RECORD).coalesce(1).write.mode("append").parquet(f"{root}/deliveries")


def delivered(spark: SparkSession, root: str, schema: T.StructType, months: list[str] | None = None) -> DataFrame:
    """The rows that the files hold now, of ``months`` or of all; only their folders are read."""
    last = {m: d for m, (_, d) in last_deliveries(spark, root).items() if months is None or m in months}
    if not last:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("delivery", T.StringType())])).parquet(f"{root}/rows")
    current = F.lit(False)
    for month, delivery in last.items():
        current = current | ((F.col("FileMonth") == month) & (F.col("delivery") == delivery))
    return rows.where(current).select(schema.names)

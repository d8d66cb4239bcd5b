"""The trip log: reading monthly files with a fixed schema, and the columns
every later job derives from a trip (parsed start, calendar parts, cell).

A trip *counts* toward demand when its start text parses and its start point
is a usable position; repeats count, whatever their status or file.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hexcast.functions import timeparts as tp
from hexcast.functions.h3 import with_h3_cell
from hexcast.sources.trip_store import exists

log = logging.getLogger(__name__)

H3_RESOLUTION = 7

TRIP_SCHEMA = T.StructType([
    T.StructField("TripId", T.LongType()),
    T.StructField("SpecifiedStartDate", T.StringType()),
    T.StructField("LatitudeStart", T.DoubleType()),
    T.StructField("LongitudeStart", T.DoubleType()),
    T.StructField("LatitudeEnd", T.DoubleType()),
    T.StructField("LongitudeEnd", T.DoubleType()),
    T.StructField("PickupPlace", T.StringType()),
    T.StructField("VehicleClass", T.StringType()),
    T.StructField("Status", T.StringType()),
    T.StructField("Fare", T.DoubleType()),
    T.StructField("Note", T.StringType()),
    T.StructField("FileMonth", T.StringType()),
    T.StructField("ExportedAt", T.TimestampNTZType()),
    T.StructField("ReceivedAt", T.TimestampNTZType()),
])

# Fields of one record in a delivered monthly file (the file gives the month).
RECORD_SCHEMA = T.StructType([f for f in TRIP_SCHEMA.fields if f.name not in ("FileMonth", "ExportedAt")])

STATUS_COL = "parse_status"
START_COL = "start_date_full"
CELL_COL = "h3_cell"


class NoTripFilesError(FileNotFoundError):
    """No monthly trip file exists for the requested range."""


def months_between(first_day: dt.date, last_day: dt.date) -> list[str]:
    """Every calendar month from first_day's to last_day's, as YYYY-MM."""
    out, y, m = [], first_day.year, first_day.month
    while (y, m) <= (last_day.year, last_day.month):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def file_name(month: str) -> str:
    return f"data-{month}-01.json"


def read_monthly_files(spark: SparkSession, folder: str, first_day: dt.date, last_day: dt.date,
                       json_lines: bool = False) -> tuple[DataFrame, list[str]]:
    """The records of ``data-YYYY-MM-01.json`` for each month of the range, and the months found.

    Months without a file are logged and skipped; no file at all raises
    :class:`NoTripFilesError`.  Files hold a JSON array of records (or JSON
    Lines); the fixed schema means nothing is inferred.  Paths go through
    Hadoop's FileSystem, so any URI works.
    """
    found = []
    for month in months_between(first_day, last_day):
        if exists(spark, f"{folder.rstrip('/')}/{file_name(month)}"):
            found.append(month)
        else:
            log.warning("no trip file for %s", month)
    if not found:
        raise NoTripFilesError(f"no trip files under {folder} for {first_day}..{last_day}")
    # Arrival times are read as text, since their fraction can have any length.
    schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name == "ReceivedAt" else f for f in RECORD_SCHEMA])
    paths = {m: f"{folder.rstrip('/')}/{file_name(m)}" for m in found}
    month = F.regexp_extract(F.input_file_name(), r"data-(\d{4}-\d{2})-01\.json", 1).alias("FileMonth")
    if json_lines:
        df = spark.read.schema(schema).json(list(paths.values())).select("*", month)
    else:
        df = read_arrays(spark, paths, schema, month)
    return df.withColumn("ReceivedAt", F.col("ReceivedAt").cast("timestamp")), found


def starts_with_short_line(spark: SparkSession, path: str, most: int = 1 << 20) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    reader = jvm.org.apache.hadoop.util.LineReader(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(p))
    try:
        return reader.readLine(jvm.org.apache.hadoop.io.Text(), most, most) < most
    finally:
        reader.close()


def read_arrays(spark: SparkSession, paths: dict[str, str], schema: T.StructType, month: Column) -> DataFrame:
    """The records of files that hold one JSON array each, with their month.

    Line breaks never lie inside a JSON text value.  So where no record spans lines, each line is
    an array of its own once the file's brackets and the commas at its ends are gone, and many
    tasks share the file.  Files laid out otherwise are read whole, by one task each.
    """
    inner = F.regexp_replace("value", r"^\s*[\[,]?|[,\]]?\s*$", "")
    records = F.from_json(F.concat(F.lit("["), inner, F.lit("]")), T.ArrayType(schema)).alias("records")
    whole = {m for m, p in paths.items() if not starts_with_short_line(spark, p)}
    by_line = [p for m, p in paths.items() if m not in whole]
    if by_line:
        broken = spark.read.text(by_line).select(month, records).where("records is null")
        whole |= {r.FileMonth for r in broken.select("FileMonth").distinct().collect()}
    shared = [p for m, p in paths.items() if m not in whole]
    parts = []
    if shared:
        parts.append(spark.read.text(shared).select(month, records).select(F.inline("records"), "FileMonth"))
    if whole:
        parts.append(spark.read.schema(schema).option("multiLine", True).json([paths[m] for m in sorted(whole)]).select("*", month))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def in_file_months(trips: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Rows of the monthly files first_month..last_month (a pushed-down filter)."""
    return trips.where((F.col("FileMonth") >= first_month) & (F.col("FileMonth") <= last_month))


def with_start(trips: DataFrame) -> DataFrame:
    """Add parse_status and start_date_full (UTC instant, null unless 'ok')."""
    status, instant = tp.parse_start(F.col("SpecifiedStartDate"))
    return trips.withColumn(STATUS_COL, status).withColumn(START_COL, instant)


def with_start_date(trips: DataFrame) -> DataFrame:
    """Add start_date_full and its UTC date, both null where the start doesn't parse."""
    return with_start(trips).withColumn("start_date", F.to_date(START_COL)).drop(STATUS_COL)


def usable_position() -> Column:
    lat, lng = F.col("LatitudeStart"), F.col("LongitudeStart")
    return lat.isNotNull() & lng.isNotNull() & (F.abs(lat) <= 90.0) & (F.abs(lng) <= 180.0)


def with_cell(trips: DataFrame, res: int = H3_RESOLUTION) -> DataFrame:
    """Add h3_cell for the start point (null for unusable positions)."""
    return with_h3_cell(trips, "LatitudeStart", "LongitudeStart", CELL_COL, res)


def enriched(trips: DataFrame) -> DataFrame:
    """Trips with the parsed start, its UTC calendar parts and the cell.

    Rows whose start does not parse keep null derived columns.
    """
    ts = F.col(START_COL)
    dow = tp.weekday(ts)
    df = with_start(trips).withColumns({
        "start_date_year": F.year(ts),
        "start_date_month": F.month(ts),
        "start_date_season": tp.season(F.month(ts)),
        "start_date_dow": dow,
        "is_weekend": F.when(ts.isNotNull(), dow.isin(5, 6).cast("int")),
        "is_sunday": F.when(ts.isNotNull(), (dow == 6).cast("int")),
        "start_date": F.to_date(ts),
        "start_time": F.date_format(ts, "HH:mm:ss"),
        "start_time_part_of_day": tp.part_of_day(ts),
    })
    return with_cell(df)


ENRICHED_COLUMNS = [
    "TripId", START_COL, "start_date_year", "start_date_month", "start_date_season",
    "start_date_dow", "is_weekend", "is_sunday", "start_date", "start_time",
    "start_time_part_of_day", CELL_COL, "LatitudeStart", "LongitudeStart", "FileMonth",
]


#: What the store of delivered monthly files keeps of a trip.
DELIVERED_SCHEMA = T.StructType([
    *[f for f in TRIP_SCHEMA if f.name in ("TripId", "SpecifiedStartDate", "LatitudeStart", "LongitudeStart")],
    *[f for f in TRIP_SCHEMA if f.name in ("Status", "Note", "FileMonth")],
    T.StructField("ReceivedAt", T.TimestampType()), T.StructField(START_COL, T.TimestampType()),
    T.StructField("start_date", T.DateType()), T.StructField(CELL_COL, T.StringType()),
])
DELIVERED_COLUMNS = DELIVERED_SCHEMA.names


def counting_trips(trips: DataFrame, start_ranges: list[tuple[dt.datetime, dt.datetime]] | None = None,
                   res: int = H3_RESOLUTION) -> DataFrame:
    """The rows that count toward demand: (TripId, h3_cell, start, FileMonth, ReceivedAt).

    ``start_ranges`` optionally keeps only starts inside any of the given
    half-open ranges; the filter sits below the cell projection, so cells
    are computed only for rows a plan needs.
    """
    df = trips if START_COL in trips.columns else with_start(trips)
    df = df.where(F.col(START_COL).isNotNull() & usable_position())
    if start_ranges:
        cond = None
        for lo, hi in start_ranges:
            c = (F.col(START_COL) >= tp.ts_lit(lo)) & (F.col(START_COL) < tp.ts_lit(hi))
            cond = c if cond is None else (cond | c)
        df = df.where(cond)
    df = with_cell(df, res)
    return df.select("TripId", CELL_COL, F.col(START_COL).alias("start"), "FileMonth", "ReceivedAt")

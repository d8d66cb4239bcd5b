"""Storing monthly trip files one after another."""

import datetime as dt
import json
import os

import pytest

from hexcast.plans import jobs
from hexcast.sources.trips import NoTripFilesError, read_monthly_files

DELIVERED = [  # trip, start, monthly file; trip 3 of April is filed late, in May's file
    (1, "2025-04-10T10:00:00Z", "2025-04"), (2, "2025-04-30T23:50:00Z", "2025-04"),
    (3, "2025-04-30T23:55:00Z", "2025-05"), (4, "2025-05-02T08:00:00Z", "2025-05"), (5, "2025-05-20T08:00:00Z", "2025-05"),
]
APRIL, MAY = (dt.date(2025, 4, 1), dt.date(2025, 4, 30)), (dt.date(2025, 5, 1), dt.date(2025, 5, 31))


@pytest.fixture
def tables(spark):
    trips = spark.createDataFrame([(i, s, -6.8, 39.2, m) for i, s, m in DELIVERED], "TripId long, SpecifiedStartDate string, LatitudeStart double, LongitudeStart double, FileMonth string")
    return trips, spark.createDataFrame([("2025-04",), ("2025-05",)], "file_month string")


def ids(rows):
    return sorted(r["TripId"] for r in rows.collect())


def test_a_later_file_keeps_the_earlier_one(tables, scratch):
    assert ids(jobs.ingest_trip_months(*tables, *APRIL, scratch)) == [1, 2]
    for _ in range(2):
        assert ids(jobs.ingest_trip_months(*tables, *MAY, scratch)) == [3, 4, 5]
    assert ids(jobs.ingest_trip_months(*tables, APRIL[0], MAY[1], scratch)) == [1, 2, 3, 4, 5]


def test_a_shorter_or_empty_rerun_leaves_no_old_rows(tables, scratch):
    trips, files = tables
    jobs.ingest_trip_months(trips, files, *MAY, scratch)
    assert ids(jobs.ingest_trip_months(trips, files, MAY[0], dt.date(2025, 5, 15), scratch)) == [3, 4]
    assert ids(jobs.ingest_trip_months(trips.limit(0), files, *MAY, scratch)) == []


def write(folder, month, records):
    with open(os.path.join(folder, f"data-{month}-01.json"), "w", encoding="utf-8") as file:
        json.dump(records, file)


#: Made-up records: odd texts, a null and an absent field, a late-filed trip, a repeated one.
APRIL_FILE = [
    {"TripId": 1, "SpecifiedStartDate": " 2025-04-10T10:00:00Z ", "LatitudeStart": -6.8, "LongitudeStart": 39.2, "Status": "", "Note": "é \n\"x\"  ", "ReceivedAt": "2025-04-10T09:00:00.123456"},
    {"TripId": 2, "SpecifiedStartDate": "N/A", "Note": None, "ReceivedAt": "2025-04-10T09:00:00"},
]
MAY_FILE = [{"TripId": 3, "SpecifiedStartDate": "2025-04-10T23:30:00+03:00", "LatitudeStart": -6.8, "LongitudeStart": 39.2, "ReceivedAt": "2025-05-01T00:00:00.5"}] * 2


@pytest.mark.parametrize("order", [["2025-04", "2025-05", "2025-05"], ["2025-05", "2025-04"]])
def test_each_file_replaces_its_own_delivery(spark, scratch, order):
    write(scratch, "2025-04", APRIL_FILE)
    write(scratch, "2025-05", MAY_FILE)
    for month in order:
        day = dt.date.fromisoformat(f"{month}-01")
        jobs.ingest_monthly_files(spark, scratch, day, day, f"{scratch}/store")
    rows = sorted(jobs.ingested_trips(spark, f"{scratch}/store").collect(), key=lambda r: r["TripId"])
    assert [(r["TripId"], r["FileMonth"], r["start_date"]) for r in rows] == [(1, "2025-04", dt.date(2025, 4, 10)), (2, "2025-04", None)] + [(3, "2025-05", dt.date(2025, 4, 10))] * 2
    first, second, third, _ = rows
    assert (first["SpecifiedStartDate"], first["Status"], first["Note"], second["Note"]) == (" 2025-04-10T10:00:00Z ", "", "é \n\"x\"  ", None)
    assert second["h3_cell"] is None and third["h3_cell"] == first["h3_cell"] and first["ReceivedAt"].microsecond == 123456
    # A new delivery with fewer trips leaves none of the old ones.
    write(scratch, "2025-04", APRIL_FILE[1:])
    jobs.ingest_monthly_files(spark, scratch, *APRIL, f"{scratch}/store")
    assert ids(jobs.ingested_trips(spark, f"{scratch}/store")) == [2, 3, 3]


def test_missing_files(spark, scratch, caplog):
    with pytest.raises(NoTripFilesError):
        jobs.ingest_monthly_files(spark, scratch, *APRIL, f"{scratch}/store")
    write(scratch, "2025-04", APRIL_FILE)
    assert jobs.ingest_monthly_files(spark, scratch, APRIL[0], MAY[1], f"{scratch}/store") == ["2025-04"]
    assert "no trip file for 2025-05" in caplog.text
    # A job that stopped before its delivery was recorded changes nothing.
    rows = jobs.ingested_trips(spark, f"{scratch}/store")
    rows.selectExpr("*", "'stopped' AS delivery").write.mode("append").partitionBy("FileMonth", "delivery", "start_date").parquet(f"{scratch}/store/rows")
    assert ids(jobs.ingested_trips(spark, f"{scratch}/store")) == [1, 2]


def test_tasks_share_a_file_with_a_record_a_line(spark, scratch):
    """Made-up records with brackets and commas in their notes, and a latitude that is no number."""
    records = [{"TripId": i, "Note": note, "LatitudeStart": lat} for i, (note, lat) in enumerate([("},{ ]", 1.5), ("a,\n", "x"), ("[", None), (" ", 2)] * 50)]
    day = APRIL[0]
    read = {}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        for layout, text in {"lines": "[" + "\n,".join(map(json.dumps, records)) + "]\n", "trailing": "[\n" + ",\r\n".join(map(json.dumps, records)) + "\n]",
                             "one line": json.dumps(records), "indented": json.dumps(records, indent=1)}.items():
            with open(f"{scratch}/data-2025-04-01.json", "w", newline="") as file:
                file.write(text)
            rows, _ = read_monthly_files(spark, scratch, day, day)
            tasks = [n for n in rows.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect() if n]
            read[layout] = len(tasks), sorted((r.TripId, r.Note, r.LatitudeStart, r.FileMonth) for r in rows.where("LatitudeStart is not null").collect()), rows.count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before[0])
        spark.conf.set("spark.sql.files.openCostInBytes", before[1])
    assert read["lines"][0] > 2 and read["trailing"][0] > 2
    assert all(r[1:] == read["indented"][1:] for r in read.values()) and read["lines"][2] == 200

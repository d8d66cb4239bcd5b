"""Scalar rules: start parsing, slots, calendar codes, rounding and proximity."""

import datetime as dt

from pyspark.sql import functions as F

from hexcast.functions import timeparts as tp


def _one(spark, expr_fn, values, schema):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr_fn(F.col(df.columns[0]))).collect()]


def test_parse_start(spark):
    # Made-up start texts covering the delivered variants.
    texts = ["2025-05-01T16:07:00+02:00", "2025-05-01T14:07:00", " 2025-05-01 14:07:00Z ",
             "2025-05-01T14:07:00.1234567Z", "2024-02-30T10:00:00Z", "01/05/2025 14:07", "", None, "N/A",
             "2025-13-01T09:00:00Z"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    st, ts = tp.parse_start(F.col("s"))
    rows = df.select(st.alias("st"), ts.alias("ts")).collect()
    assert [r.st for r in rows] == ["ok", "ok", "ok", "ok", "unparseable", "unparseable", "missing", "missing",
                                    "unparseable", "unparseable"]
    assert rows[0].ts == rows[1].ts == rows[2].ts == dt.datetime(2025, 5, 1, 14, 7)
    assert rows[3].ts == dt.datetime(2025, 5, 1, 14, 7, 0, 123456)
    assert all(r.ts is None for r in rows[4:])


def test_floor_part_of_day_season(spark):
    ts = [dt.datetime(2025, 5, 1, 14, 7), dt.datetime(2025, 5, 1, 14, 9, 59, 999999), dt.datetime(2025, 5, 1, 14, 10)]
    got = _one(spark, lambda c: tp.slot_id(tp.slot_of(c.cast("timestamp"))), ts, "t timestamp_ntz")
    assert got == ["2025_05_01_14_00_00", "2025_05_01_14_00_00", "2025_05_01_14_10_00"]
    hours = [dt.datetime(2025, 5, 1, 2, 59), dt.datetime(2025, 5, 1, 3), dt.datetime(2025, 5, 1, 20, 59),
             dt.datetime(2025, 5, 1, 21)]
    assert _one(spark, lambda c: tp.part_of_day(c.cast("timestamp")), hours, "t timestamp_ntz") == [1, 2, 7, 8]
    assert _one(spark, tp.season, [12, 2, 3, 8, 11], "m int") == [1, 1, 2, 3, 4]


def test_month_shift(spark):
    got = _one(spark, lambda c: tp.minus_months(c.cast("timestamp"), 12), [dt.datetime(2024, 2, 29, 14, 10)],
               "t timestamp_ntz")
    assert got == [dt.datetime(2023, 2, 28, 14, 10)]
    assert _one(spark, lambda c: F.add_months(c, -1), [dt.date(2025, 3, 31)], "d date") == [dt.date(2025, 2, 28)]


def test_round_and_proximity(spark):
    assert _one(spark, tp.round_half_even, [0.5, 1.5, 2.5, -0.6], "x double") == [0, 2, 2, -1]
    df = spark.createDataFrame([(0, 0.0), (0, 0.25), (4, 2.0), (1, -0.5)], "a long, p double")
    got = [r[0] for r in df.select(tp.proximity(F.col("a"), F.col("p"))).collect()]
    assert got == [1.0, 0.75, 0.5, -0.5]

"""Hand-worked feature cases: window edges, the lag rule, empty weeks,
midnight-crossing weekly hours and the popularity look-back."""

import datetime as dt

from pyspark.sql import functions as F

from hexcast.operators.demand import FeatureBuild, SlotRange


def _trips(spark, rows):
    df = spark.createDataFrame(
        [(c, dt.datetime.fromisoformat(t)) for c, t in rows], "h3_cell string, start_ntz timestamp_ntz"
    )
    return df.select("h3_cell", F.col("start_ntz").cast("timestamp").alias("start"))


CASE_1 = [
    ("A", "2025-05-01 11:00:00"), ("A", "2025-05-01 12:30:00"), ("A", "2025-05-01 13:00:00"),
    ("A", "2025-05-01 13:59:59"), ("A", "2025-05-01 14:00:00"), ("A", "2025-05-01 14:59:59"),
    ("A", "2025-05-01 15:00:00"), ("A", "2025-04-24 14:00:00"), ("A", "2025-04-24 14:30:00"),
    ("A", "2025-04-24 15:00:00"), ("A", "2025-04-10 14:10:00"), ("A", "2024-05-01 14:20:00"),
    ("A", "2024-05-01 15:00:00"),
    ("B", "2025-05-01 12:15:00"), ("B", "2025-04-30 09:00:00"), ("B", "2025-03-13 14:05:00"),
    ("C", "2025-05-01 14:10:00"), ("C", "2024-05-01 14:10:00"),
    ("D", "2025-05-01 13:30:00"),
]


def test_slot_1400(spark):
    slots = SlotRange(dt.datetime(2025, 5, 1, 14), dt.datetime(2025, 5, 1, 14, 10))
    rows = {r.h3_cell: r for r in FeatureBuild(_trips(spark, CASE_1), slots).features(True).collect()}
    assert set(rows) == {"A", "B", "D"}
    a, b, d = rows["A"], rows["B"], rows["D"]
    assert (a.prev_1_hour_cnt, a.prev_2_hour_cnt, a.prev_3_hour_cnt) == (2, 1, 1)
    assert [a[f"{s}_weeks_back_moving_avg"] for s in (1, 2, 3, 4)] == [2, 1, 1, 0]
    assert (a.h3_cell_1_week_popularity, a.h3_cell_1_month_popularity) == (1, 1)
    assert (a.trip_count_1_year_back, a.trip_count) == (1, 2)
    assert (b.prev_1_hour_cnt, b.prev_2_hour_cnt, b.prev_3_hour_cnt) == (0, 0, 0)
    assert [b[f"{s}_weeks_back_moving_avg"] for s in (1, 2, 3, 4)] == [0, 0, 0, 1]
    assert abs(b.h3_cell_1_week_popularity - 1 / 3) < 1e-12 and b.h3_cell_1_month_popularity == 0.25
    assert (b.trip_count_1_year_back, b.trip_count) == (0, 0)
    assert (d.prev_1_hour_cnt, d.prev_2_hour_cnt, d.prev_3_hour_cnt) == (1, 0, 0)
    assert (d.h3_cell_1_week_popularity, d.h3_cell_1_month_popularity) == (0, 0)
    assert all(r.id_timestamp == "2025_05_01_14_00_00" and r.part_of_day == 5 for r in rows.values())


def test_slot_2330_crosses_midnight(spark):
    case = [
        ("E", "2025-04-24 23:40:00"), ("E", "2025-04-25 00:10:00"), ("E", "2025-04-17 23:35:00"),
        ("E", "2025-04-18 00:05:00"), ("E", "2025-04-18 00:10:00"), ("E", "2025-04-18 00:30:00"),
        ("F", "2025-04-25 00:10:00"),
    ]
    slots = SlotRange(dt.datetime(2025, 5, 1, 23, 30), dt.datetime(2025, 5, 1, 23, 40))
    rows = {r.h3_cell: r for r in FeatureBuild(_trips(spark, case), slots).features(True).collect()}
    assert set(rows) == {"E"}
    e = rows["E"]
    assert abs(e["1_weeks_back_moving_avg"] - 5 / 3) < 1e-12
    assert [e[f"{s}_weeks_back_moving_avg"] for s in (2, 3, 4)] == [1, 0, 0]
    assert (e.h3_cell_1_week_popularity, e.h3_cell_1_month_popularity) == (1, 1)
    assert (e.prev_1_hour_cnt, e.prev_2_hour_cnt, e.prev_3_hour_cnt, e.trip_count_1_year_back, e.trip_count) == (0, 0, 0, 0, 0)

"""Reports over a small folder of tables made up for the test, against plain counts."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hexcast.operators import reviews as rv
from hexcast.plans import queries as q

HOUR, SLOT = dt.timedelta(hours=1), dt.timedelta(minutes=10)
#: (start, latitude, longitude): noon trips of one place over weeks, and a few elsewhere.
TRIPS = [(dt.datetime(2025, 4, 1, 12, 5) + dt.timedelta(days=7 * (i % 6), minutes=i), -6.8, 39.2) for i in range(24)]
TRIPS += [(dt.datetime(2025, 5, 6, 12, 30), -6.9, 39.3), (dt.datetime(2025, 5, 6, 23, 55), -6.9, 39.3), (dt.datetime(2025, 4, 8, 9, 0), -6.9, 39.3)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, f"{s.isoformat()}Z", lat, lng, s.strftime("%Y-%m"), s) for i, (s, lat, lng) in enumerate(TRIPS)]
    schema = "TripId long, SpecifiedStartDate string, LatitudeStart double, LongitudeStart double, FileMonth string, ReceivedAt timestamp_ntz"
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/trips.parquet")
    start = dt.datetime(2025, 3, 5, 12)
    scored = [("a", "2025_03_05_12_00_00", start, start + HOUR, 2, 1.735, "m1"), ("a", "2025_03_05_12_00_00", start, start + HOUR, 2, 2.5, "m2"),
              ("b", "2025_03_05_12_00_00", start, start + HOUR, None, -0.001, "m1"), ("a", "2025_03_05_12_10_00", start + SLOT, start + SLOT + HOUR, 0, 1e-5, "m1"), ("c", "2025_03_05_12_10_00", start + SLOT, start + SLOT + HOUR, 1, None, "m1")]
    reviewed = spark.createDataFrame(scored, "h3_cell string, id_timestamp string, prediction_date_time_start timestamp_ntz, prediction_date_time_end timestamp_ntz, trip_count long, trip_count_predict double, model_version string")
    averages = {f"moving_avg_weeks_back_{s}": F.lit(1.5) for s in (1, 2, 3, 4)} | {"h3_cell_1_week_popularity": F.lit(0.25), "h3_cell_1_month_popularity": F.lit(1.0)}
    counts = {n: F.lit(3).cast("long") for n in ("prev_1_hour_cnt", "prev_2_hour_cnt", "prev_3_hour_cnt", "trip_count_1_year_back")}
    reviewed.withColumns({**averages, **counts, "is_weekend": F.lit(0), "score_month": F.lit("2025-03")}).write.parquet(f"{path}/scored_slots.parquet")
    return path


@pytest.fixture(scope="module")
def cells(spark, folder):
    """The cell of each of the two places."""
    return {r.LatitudeStart: r.h3_cell for r in q.assign_hex_cells(spark, folder).collect()}


def windows(cells):
    """Trips by cell and one-hour window."""
    out = Counter()
    for start, lat, _ in TRIPS:
        mark = start.replace(minute=start.minute // 10 * 10)
        out.update((cells[lat], mark - k * SLOT) for k in range(6))
    return out


def test_demand_without_a_forecast(spark, folder, cells):
    active = {(r.h3_cell, r.id_timestamp) for r in q.active_cells(spark, folder).collect()}
    target, missed, gaps = Counter(), Counter(), Counter()
    for (cell, start), n in windows(cells).items():
        name = start.strftime("%Y_%m_%d_%H_%M_%S")
        target[name] += n
        if (cell, name) not in active:
            missed[name] += n
            gaps[name] += 1
    rows = q.uncovered_demand(spark, folder).collect()
    assert {r.id_timestamp: (r.n_target_trips, r.n_target_trips - r.n_covered_trips, r.n_uncovered_cells) for r in rows} == {s: (n, missed[s], gaps[s]) for s, n in target.items()}
    cells_missed = q.cell_coverage_gaps(spark, folder).collect()
    assert sum(r.n_gap_slots for r in cells_missed) == sum(gaps.values()) > 0
    assert sum(r.missed_slot_trips for r in cells_missed) == sum(missed.values()) == round(6 * sum(r.missed_trips for r in cells_missed))


def test_labels_of_training_rows(spark, folder):
    rows = q.label_histogram(spark, folder).collect()
    training = Counter(r.trip_count for r in q.build_training_features(spark, folder).collect())
    assert {r.trip_count: r.n_rows for r in rows} == training and abs(sum(r.share for r in rows) - 1) < 1e-9


def test_one_slot_on_the_map(spark, folder):
    view = sorted(((r.h3_cell, r.trip_count_predict_round, r.trip_count_predict_accuracy) for r in q.slot_view(spark, folder).collect()), key=str)
    assert [v[:2] for v in view] == [("a", 2), ("a", 2), ("b", 0)] and view[2][2] is None
    labels = {(r.h3_cell, r.label) for r in q.cell_labels(spark, folder).collect()}
    # 1.735 is stored as a little more than that; 0.00001 has no exponent in it.
    assert labels == {("a", "A: 2\nPr: 2 (1.74)"), ("a", "A: 2\nPr: 2 (2.50)"), ("b", "A: null\nPr: 0 (-0.00)"), ("a", "A: 0\nPr: 0 (0.00)"), ("c", "A: 1\nPr: null (null)")}
    detail = q.cell_detail(spark, folder).orderBy("position").collect()
    assert [r.field for r in detail] == rv.DETAIL_FIELDS
    assert [r.value for r in detail][:8] == ["2025-03-05 12:00:00", "2025-03-05 13:00:00", "2", "2.5", "0.8", "2", "1.0", "3"]


def test_prediction_files_hold_what_was_reviewed(spark, folder):
    rows = sorted((r.h3_cell, r.id_timestamp, r.trip_count_predict_raw, r.trip_count_predict) for r in q.write_prediction_files(spark, folder).collect())
    assert rows == [("a", "2025_03_05_12_00_00", 1.735, 2), ("a", "2025_03_05_12_00_00", 2.5, 2), ("a", "2025_03_05_12_10_00", 1e-5, 0), ("b", "2025_03_05_12_00_00", -0.001, 0)]

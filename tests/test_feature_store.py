"""Stored features: what a rerun replaces, and what is recorded beside them."""

import datetime as dt
import json
from pathlib import Path

from hexcast.operators.demand import SlotRange
from hexcast.plans import jobs, queries

TRIPS = [(i, f"2025-04-{day:02d}T10:05:00Z", -6.8, 39.2, "2025-04") for i, day in enumerate((1, 8, 15, 22, 23))]
DAYS = SlotRange.days(dt.date(2025, 4, 22), dt.date(2025, 4, 23))


def _trips(spark, rows):
    return spark.createDataFrame(rows, "TripId long, SpecifiedStartDate string, LatitudeStart double, LongitudeStart double, FileMonth string").selectExpr("*", "timestamp_ntz'2025-05-01' AS ReceivedAt")


def test_a_rerun_without_rows_empties_the_days_it_covers(spark, scratch):
    feats = jobs.labelled_features(_trips(spark, TRIPS), DAYS)
    jobs.write_training_features(feats, scratch, DAYS)
    days = [dt.date(2025, 4, 22), dt.date(2025, 4, 23)]
    before = {r.slot_date for r in jobs.read_training_features(spark, scratch, days).collect()}
    assert before == set(days)
    last = SlotRange.days(days[1], days[1])
    jobs.write_training_features(feats.limit(0), scratch, last)
    assert {r.slot_date for r in jobs.read_training_features(spark, scratch, days).collect()} == {days[0]}


def test_row_counts_are_recorded_with_a_build(spark, scratch):
    root = f"{scratch}/train"
    late = (9, "2025-05-01T00:00:00Z", -6.8, 39.2, "2025-04")
    n = jobs.build_training_features(_trips(spark, TRIPS + [late]), "2025-05-01", root).count()
    record = json.loads(spark.read.text(f"{root}_row_counts_2025-05-01").first().value)
    assert n > 0 and record == {"id_date": "2025-05-01", "n_trip_rows_read": 6, "n_trip_rows_kept": 5, "n_feature_rows": n}


def test_a_delivery_rewrites_only_the_days_it_changes(spark, scratch):
    """April's trips are stored; May's file also brings one of 29 April, which May's and that day's rows show."""
    root, april = f"{scratch}/train", _trips(spark, TRIPS)
    assert jobs.refresh_training_features(april, "2025-04", root).count() > 0
    late = [(9, "2025-04-29T10:05:00Z", -6.8, 39.2, "2025-05"), (10, "2025-05-06T10:05:00Z", -6.8, 39.2, "2025-05")]
    both = _trips(spark, TRIPS + late)
    changes = jobs.refresh_training_features(both, "2025-05", root)
    kinds = {(r["change"], r["id_timestamp"][:7]) for r in changes.collect()}
    assert kinds == {("added", "2025_04"), ("changed", "2025_04"), ("added", "2025_05")}
    days = [dt.date(2025, 4, 1) + dt.timedelta(days=i) for i in range(61)]
    stored = jobs.read_training_features(spark, root, days)
    wanted = jobs.with_slot_date(jobs.labelled_features(both, SlotRange.days(days[0], days[-1]))).select(*jobs.TRAIN_COLUMNS)
    assert stored.exceptAll(wanted).count() == wanted.exceptAll(stored).count() == 0
    assert jobs.refresh_training_features(both, "2025-05", root).count() == 0


def test_parts_of_a_range_share_its_counts(spark):
    trips = _trips(spark, TRIPS)
    whole = jobs.feature_build(trips, DAYS)
    whole.store_buckets()
    last = SlotRange.days(dt.date(2025, 4, 23), dt.date(2025, 4, 23))
    part, alone = whole.within(last).features(labelled=True), jobs.labelled_features(trips, last)
    assert part.count() > 0 and part.exceptAll(alone).count() == alone.exceptAll(part).count() == 0


def test_each_slot_of_exported_forecasts_is_one_file(spark, scratch):
    _trips(spark, TRIPS).write.parquet(f"{scratch}/trips.parquet")
    rows = spark.range(400).selectExpr("concat('2025_04_01_10_0', id % 3, '_00') AS id_timestamp", "concat('c', id) AS h3_cell", "id / 7 AS trip_count_predict")
    rows.repartition(8).write.parquet(f"{scratch}/scored_slots.parquet")
    assert queries.write_prediction_files(spark, scratch).count() == 400
    files = list(Path(queries.work(spark, scratch, "prediction_files").removeprefix("file://")).glob("slot=*/part-*"))
    assert len(files) == 3

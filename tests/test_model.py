"""Model checks on feature rows with a planted pattern (made up for the test)."""

import datetime as dt
import random

from pyspark.sql import functions as F

from hexcast.operators import model as mdl
from hexcast.operators.demand import FEATURE_COLUMNS
from hexcast.plans import jobs


def _rows(spark, n=4000, seed=7):
    rnd = random.Random(seed)
    out = []
    base = dt.datetime(2025, 3, 1)
    for i in range(n):
        start = base + dt.timedelta(minutes=10 * (i % 4000))
        p1 = rnd.randint(0, 6)
        wk = rnd.random() * 3
        label = max(0, int(round(0.8 * p1 + 0.5 * wk + rnd.gauss(0, 0.5))))
        out.append((f"c{i % 37}", start.strftime("%Y_%m_%d_%H_%M_%S"), p1, rnd.randint(0, 3), rnd.randint(0, 3),
                    wk, wk, wk, wk, rnd.random(), rnd.random(), rnd.randint(0, 2), start,
                    start + dt.timedelta(hours=1), 0, 0, 1, label))
    schema = ("h3_cell string, id_timestamp string, prev_1_hour_cnt long, prev_2_hour_cnt long, "
              "prev_3_hour_cnt long, `1_weeks_back_moving_avg` double, `2_weeks_back_moving_avg` double, "
              "`3_weeks_back_moving_avg` double, `4_weeks_back_moving_avg` double, h3_cell_1_week_popularity double, "
              "h3_cell_1_month_popularity double, trip_count_1_year_back long, prediction_date_time_start timestamp_ntz, "
              "prediction_date_time_end timestamp_ntz, is_weekend int, is_sunday int, part_of_day int, trip_count long")
    df = spark.createDataFrame(out, schema)
    return df.withColumn("prediction_date_time_start", F.col("prediction_date_time_start").cast("timestamp"))


def test_beats_mean_and_round_trips(spark, scratch):
    rows = _rows(spark).withColumn("is_test", mdl.split_flag())
    train, test = rows.where(~F.col("is_test")), rows.where(F.col("is_test"))
    model = mdl.fit(train, maxIter=30)
    m = mdl.evaluate(mdl.predict(model, test)).first()
    sd = test.agg(F.stddev_pop("trip_count")).first()[0]
    assert m.rmse < sd and m.r2 > 0
    mdl.save_versions(model, scratch, "2025-05-01")
    again = mdl.load_current(scratch)
    a = {r.id_timestamp + r.h3_cell: r[mdl.RAW] for r in mdl.predict(model, test).collect()}
    b = {r.id_timestamp + r.h3_cell: r[mdl.RAW] for r in mdl.predict(again, test).collect()}
    assert a == b
    imp = mdl.importance(spark, model).collect()
    assert len(imp) == 24 and abs(sum(r.importance_pct for r in imp) - 100) < 1e-9
    top = mdl.top_features(mdl.importance(spark, model), 20).collect()
    assert [r.rank for r in top] == list(range(1, 21))


def test_trees_have_more_than_32_leaves(spark):
    tree = mdl.fit(_rows(spark), maxIter=1).stages[-1].trees[0]
    assert tree.depth == 6 and 32 < (tree.numNodes + 1) // 2 <= 64


def test_split_is_reproducible(spark):
    rows = _rows(spark, 12000)
    a = {(r.h3_cell, r.id_timestamp): r.is_test for r in mdl.train_test_split(rows).collect()}
    b = {(r.h3_cell, r.id_timestamp): r.is_test for r in mdl.train_test_split(rows.repartition(7).orderBy("h3_cell")).collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert abs(share - 0.2) < 0.01


def test_matrix_order(spark):
    m = mdl.model_matrix(_rows(spark, 10)).first()
    assert len(m.features) == 24 and len(FEATURE_COLUMNS) == 17


def test_days_train_side_by_side_and_the_last_becomes_current(spark, scratch):
    trips = spark.createDataFrame(
        [(i, f"2025-{4 + i % 2:02d}-{1 + i % 28:02d}T{i % 24:02d}:05:00Z", -6.8, 39.2, f"2025-{4 + i % 2:02d}") for i in range(200)],
        "TripId long, SpecifiedStartDate string, LatitudeStart double, LongitudeStart double, FileMonth string",
    ).withColumn("ReceivedAt", F.lit(dt.datetime(2025, 6, 1)).cast("timestamp_ntz"))
    asked = spark.createDataFrame([("train", dt.datetime(2025, m, 1, h)) for m, h in ((6, 1), (5, 1), (5, 2))], "mode string, requested_at timestamp")
    runs = jobs.monthly_retraining(trips, asked, scratch, maxIter=2).collect()
    assert [r.id_date for r in runs] == ["2025-05-01", "2025-06-01"]
    assert mdl.load_current(scratch).stages[-1].toDebugString == mdl.PipelineModel.load(runs[1].model_file).stages[-1].toDebugString
    drift = jobs.retraining_drift_report(spark, scratch, jobs.training_days(asked)).collect()
    assert len(drift) == 2 * 28 and {(r.id_date, r.previous_id_date) for r in drift} == {("2025-05-01", None), ("2025-06-01", "2025-05-01")}
    of = {(r.id_date, r.name): r for r in drift}
    assert of["2025-06-01", "mae"].value == runs[1].mae and of["2025-06-01", "mae"].previous_value == runs[0].mae
    shares = [{r.feature: r.importance_pct for r in mdl.importance(spark, mdl.PipelineModel.load(run.model_file)).collect()} for run in runs]
    assert all(abs(of["2025-06-01", name].change - (share - shares[0][name])) < 1e-9 for name, share in shares[1].items())


def test_forecasts_are_settled_with_all_that_happened(spark, scratch):
    """A made-up week of noon trips at one place, and one elsewhere that no forecast expects."""
    rows = [(i, f"2025-0{4 + d // 30}-{1 + d % 30:02d}T12:05:00Z", -6.8, 39.2, f"2025-0{4 + d // 30}") for i, d in enumerate([8, 15, 22, 29, 36, 36])]
    rows.append((9, "2025-05-07T12:30:00Z", -6.9, 39.3, "2025-05"))
    trips = spark.createDataFrame(rows, "TripId long, SpecifiedStartDate string, LatitudeStart double, LongitudeStart double, FileMonth string").withColumn("ReceivedAt", F.lit(dt.datetime(2025, 4, 1)).cast("timestamp_ntz"))
    jobs.train_demand_model(trips, "2025-05-01", scratch, maxIter=1).collect()
    asked = lambda *at: spark.createDataFrame([("score", a) for a in at], "mode string, requested_at timestamp_ntz")
    noon = dt.datetime(2025, 5, 7, 12)
    out = f"{scratch}/predictions"
    both = jobs.score_requested_slots(trips, asked(noon, noon + dt.timedelta(minutes=3), noon - dt.timedelta(days=7)), scratch, out).collect()
    assert sorted(r.id_timestamp for r in both) == ["2025_04_30_12_00_00", "2025_05_07_12_00_00"]
    # Slots that are no longer asked for stay on disk and out of the answer.
    requests = asked(noon + dt.timedelta(minutes=9), noon + dt.timedelta(hours=8))
    assert [r.id_timestamp for r in jobs.score_requested_slots(trips, requests, scratch, out).collect()] == ["2025_05_07_12_00_00"]
    settled = sorted(jobs.settle_requested_forecasts(trips, requests, out).collect(), key=lambda r: not r.has_forecast)
    assert [(r.has_forecast, r.trip_count) for r in settled] == [(True, 2), (False, 1)]
    p = settled[0].trip_count_predict_raw
    assert abs(settled[0].raw_accuracy - (1 - abs(2 - p) / max(2, abs(p)))) < 1e-9 and settled[1].raw_accuracy is None
    quality = {r.side: r for r in jobs.train_test_quality(trips, "2025-05-01", scratch).collect()}
    assert sum(r.n_rows for r in quality.values()) == jobs.build_training_features(trips, "2025-05-01").count()

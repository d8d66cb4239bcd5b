"""Named queries over a folder of tables, each a function ``(spark, folder)``.

The folder holds one Parquet table per name (``trips``, ``trip_files``,
``run_requests``, ``scored_slots``).  Queries with parameters use the
defaults below; the library functions they call take any value.  Stored
outputs (feature partitions, models, forecast files) go under the session's
shared work folder (``spark.checkpoint.dir``), in a subfolder per input
folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexcast.operators import demand as dm
from hexcast.operators import model as mdl
from hexcast.operators import reviews as rv
from hexcast.operators.demand import SlotRange
from hexcast.plans import jobs
from hexcast.session import prepare, work_root
from hexcast.sources import trips as tr
from hexcast.sources.trip_store import exists

# Default parameters.
LOG_SLOTS = SlotRange(dt.datetime(2024, 1, 1), dt.datetime(2025, 7, 1))  # the whole trip log
LOG_FIRST_DAY, LOG_LAST_DAY = dt.date(2024, 1, 1), dt.date(2025, 6, 30)
ID_DATE = "2025-05-01"           # a monthly training day
SCORE_AT = dt.datetime(2025, 5, 1, 14, 7)
BACKTEST_MONTH = "2025-05"
REVIEW_MONTH = "2025-03"
LATENESS_SECONDS = 7200
TOP_K = 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def trips(spark, folder) -> DataFrame:
    return table(spark, folder, "trips")


def reviewed(spark, folder) -> DataFrame:
    return table(spark, folder, "scored_slots")


def work(spark: SparkSession, folder: str, *parts: str) -> str:
    """A path for stored outputs of this input folder.  When its trips are replaced, the path
    changes too, so that no output of other trips is taken for theirs."""
    trips_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/trips.parquet")
    status = trips_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(trips_path)
    path = os.path.normpath(folder)
    version = f"{path} {status.getModificationTime()} {status.getLen()}"
    name = f"{os.path.basename(path) or 'data'}-{hashlib.sha256(version.encode()).hexdigest()[:12]}"
    return "/".join([work_root(spark), name, *parts])


def model_root(spark, folder) -> str:
    return work(spark, folder, "models")


def ensure_current_model(spark, folder) -> str:
    """The model folder, training the default run first when it has no model."""
    root = model_root(spark, folder)
    if not exists(spark, mdl.current_path(root)):
        jobs.train_demand_model(trips(spark, folder), ID_DATE, root).collect()
    return root


def counting(spark, folder) -> DataFrame:
    return tr.counting_trips(trips(spark, folder))


# ------------------------------------------------------------ trip parsing and quality


def assign_hex_cells(spark, folder):
    return tr.with_cell(trips(spark, folder).select("TripId", "LatitudeStart", "LongitudeStart"))


def missing_trip_months(spark, folder):
    return jobs.missing_months(table(spark, folder, "trip_files"), trips(spark, folder), LOG_FIRST_DAY,
                               dt.date(2025, 7, 31))


def ingest_trip_months(spark, folder):
    return jobs.ingest_trip_months(trips(spark, folder), table(spark, folder, "trip_files"),
                                   LOG_FIRST_DAY, LOG_LAST_DAY, work(spark, folder, "trips_enriched"))


# ------------------------------------------------------------ counts and features

def window_counts(spark, folder):
    return dm.window_counts(dm.bucket_counts(counting(spark, folder)))


def _log_build(spark, folder) -> dm.FeatureBuild:
    return jobs.feature_build(trips(spark, folder), LOG_SLOTS)


def _slot_id(t):
    from hexcast.functions import timeparts as tp
    return tp.slot_id(tp.bucket_start(t)).alias("id_timestamp")


def lag_counts(spark, folder):
    st = _log_build(spark, folder).slot_table().where(F.col("p1") > 0)
    return st.select("h3_cell", _slot_id(F.col("t")), F.col("p1").alias("prev_1_hour_cnt"),
                     F.col("p2").alias("prev_2_hour_cnt"), F.col("p3").alias("prev_3_hour_cnt"))


def weekly_window_samples(spark, folder):
    s = _log_build(spark, folder).samples()
    return s.select("h3_cell", _slot_id(F.col("t")), "weeks_back",
                    F.date_from_unix_date("sample_day").alias("sample_date"), "days_ago",
                    F.col("n").alias("trip_count"))


def weekly_moving_averages(spark, folder):
    st = _log_build(spark, folder).slot_table().where(F.col("by_past_weeks"))
    return st.select("h3_cell", _slot_id(F.col("t")), *[f"{s}_weeks_back_moving_avg" for s in (1, 2, 3, 4)])


def popularity_by_day(spark, folder):
    return _log_build(spark, folder).popularity().select(
        "h3_cell", "day", "h3_cell_1_month_popularity", "h3_cell_1_week_popularity")


def year_back_counts(spark, folder):
    st = _log_build(spark, folder).slot_table().where(F.col("yb") > 0)
    return st.select("h3_cell", _slot_id(F.col("t")), F.col("yb").alias("trip_count_1_year_back"))


def target_counts(spark, folder):
    st = _log_build(spark, folder).slot_table().where(F.col("lab") > 0)
    return st.select("h3_cell", _slot_id(F.col("t")), F.col("lab").alias("trip_count"))


def active_cells(spark, folder):
    st = _log_build(spark, folder).slot_table().where(F.col("by_last_hour") | F.col("by_past_weeks"))
    return st.select("h3_cell", _slot_id(F.col("t")), "by_last_hour", "by_past_weeks")


def uncovered_demand(spark, folder):
    st = _log_build(spark, folder).slot_table().where(F.col("lab") > 0)
    covered = F.col("by_last_hour") | F.col("by_past_weeks")
    agg = st.groupBy("t").agg(
        F.sum("lab").cast("long").alias("n_target_trips"),
        F.coalesce(F.sum(F.when(covered, F.col("lab"))), F.lit(0)).cast("long").alias("n_covered_trips"),
        F.count(F.when(~covered, 1)).alias("n_uncovered_cells"),
    )
    return agg.select(_slot_id(F.col("t")), "n_target_trips", "n_covered_trips", "n_uncovered_cells",
                      (F.lit(1.0) - F.try_divide(F.col("n_covered_trips").cast("double"),
                                                 F.col("n_target_trips").cast("double"))).alias("uncovered_share"))


def cell_coverage_gaps(spark, folder):
    """Cells that had trips but no forecast row, by day and part of day."""
    from hexcast.functions import timeparts as tp
    st = _log_build(spark, folder).slot_table().where(F.col("lab") > 0)
    gap = ~(F.col("by_last_hour") | F.col("by_past_weeks"))
    start = tp.bucket_start(F.col("t"))
    rows = st.groupBy(F.to_date(start).alias("day"), tp.part_of_day(start).alias("part_of_day"), "h3_cell").agg(
        F.count_if(gap).alias("n_gap_slots"), F.count(F.lit(1)).alias("n_target_slots"),
        F.coalesce(F.sum(F.when(gap, F.col("lab"))), F.lit(0)).cast("long").alias("missed_slot_trips"))
    # Every trip lies in the target hours of six slots.
    return rows.where("n_gap_slots > 0").withColumn("missed_trips", F.col("missed_slot_trips") / F.lit(6.0))


def slot_features(spark, folder):
    return _log_build(spark, folder).features(labelled=False)


def labelled_slot_features(spark, folder):
    return _log_build(spark, folder).features(labelled=True)


def build_training_features(spark, folder):
    return jobs.build_training_features(trips(spark, folder), ID_DATE, work(spark, folder, "features_train"))


def build_scoring_features(spark, folder):
    return jobs.build_scoring_features(trips(spark, folder), SCORE_AT, work(spark, folder, "features_score"))


def point_in_time_training_features(spark, folder):
    return jobs.point_in_time_features(trips(spark, folder), ID_DATE)


def refresh_features_after_delivery(spark, folder):
    """The newest monthly file arrives at a store that holds the three months before it."""
    t, root = trips(spark, folder), work(spark, folder, f"features_refreshed-{uuid.uuid4().hex}")
    month = t.agg(F.max("FileMonth")).first()[0]
    first, _ = jobs.month_days(month)
    before = SlotRange.days(jobs.add_months(first, -3), first - dt.timedelta(days=1))
    jobs.write_training_features(jobs.labelled_features(t.where(F.col("FileMonth") < month), before), root, before)
    return jobs.refresh_training_features(t, month, root)


def grid_resolution_comparison(spark, folder):
    return jobs.grid_resolution_comparison(trips(spark, folder), BACKTEST_MONTH)


def slot_range_features(spark, folder):
    """Features of the slots that the scoring requests fall in."""
    return jobs.slot_range_features(trips(spark, folder), jobs.requested_instants(table(spark, folder, "run_requests")))


def stage_row_counts(spark, folder):
    return jobs.stage_row_counts(trips(spark, folder), table(spark, folder, "trip_files"), ID_DATE)


def label_histogram(spark, folder):
    f = jobs.build_training_features(trips(spark, folder), ID_DATE)
    counts = f.groupBy("trip_count").agg(F.count(F.lit(1)).alias("n_rows"))
    total = f.agg(F.count(F.lit(1)).alias("total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "trip_count", "n_rows", (F.col("n_rows") / F.col("total")).alias("share"))


def write_feature_partitions(spark, folder):
    """Two overlapping training runs and one scoring run; the later run's days win."""
    t = trips(spark, folder)
    root = work(spark, folder, "features_runs_train")
    score_root = work(spark, folder, "features_runs_score")
    runs = [
        ("train", SlotRange.days(dt.date(2025, 4, 1), dt.date(2025, 4, 20))),
        ("score", SlotRange.single(SCORE_AT)),
        ("train", SlotRange.days(dt.date(2025, 4, 15), dt.date(2025, 4, 30))),
    ]
    counted = jobs.feature_build(t, SlotRange(min(r.first for _, r in runs), max(r.last for _, r in runs)))
    counted.store_buckets()
    for mode, rng in runs:
        b = counted.within(rng)
        if mode == "train":
            jobs.write_training_features(b.features(labelled=True), root, rng)
        else:
            jobs.write_scoring_features(b.features(labelled=False), score_root, rng.first.strftime("%Y_%m_%d_%H_%M_%S"))
    return spark.read.parquet(root).where(F.col("h3_cell").isNotNull()).select(*jobs.TRAIN_COLUMNS)


def read_feature_slots(spark, folder):
    root = work(spark, folder, "features_runs_train")
    if not exists(spark, root):
        write_feature_partitions(spark, folder)
    days = [dt.date(2025, 4, 10), dt.date(2025, 4, 16), dt.date(2025, 5, 10)]
    return jobs.read_training_features(spark, root, days)


# ------------------------------------------------------------ model

def train_demand_model(spark, folder):
    return jobs.train_demand_model(trips(spark, folder), ID_DATE, model_root(spark, folder))


def save_model_versions(spark, folder):
    """A model of the default run in its two places: the dated and the current folder, each with
    the quality that the model loaded from there has on the run's held-out rows."""
    root = ensure_current_model(spark, folder)
    held_out = jobs.build_training_features(trips(spark, folder), ID_DATE).where(mdl.split_flag())
    saved = None
    for version, path in (("dated", mdl.dated_path(root, ID_DATE)), ("current", mdl.current_path(root))):
        quality = mdl.evaluate(mdl.predict(mdl.PipelineModel.load(path), held_out))
        row = quality.select(F.lit(ID_DATE).alias("id_date"), F.lit(version).alias("version"), F.lit(path).alias("model_file"), "mae", "rmse", "r2")
        saved = row if saved is None else saved.union(row)
    return saved


def load_current_model(spark, folder):
    """The current model's scoring of the training run's held-out rows."""
    root = ensure_current_model(spark, folder)
    rows = jobs.build_training_features(trips(spark, folder), ID_DATE).where(mdl.split_flag())
    return jobs.with_rounded(mdl.predict(mdl.load_current(root), rows)).select(*jobs.PREDICTION_COLUMNS)


def model_matrix(spark, folder):
    return mdl.model_matrix(reviewed(spark, folder), mdl.REVIEWED_NAMES)


def train_test_split(spark, folder):
    return mdl.train_test_split(jobs.build_training_features(trips(spark, folder), ID_DATE))


def feature_importance(spark, folder):
    root = ensure_current_model(spark, folder)
    return mdl.importance(spark, mdl.load_current(root))


def top_features(spark, folder):
    return mdl.top_features(feature_importance(spark, folder), TOP_K)


def score_next_hour(spark, folder):
    root = ensure_current_model(spark, folder)
    return jobs.score_next_hour(trips(spark, folder), SCORE_AT, root, work(spark, folder, "predictions"),
                                work(spark, folder, "features_score"))


def score_requested_slots(spark, folder):
    root = ensure_current_model(spark, folder)
    return jobs.score_requested_slots(trips(spark, folder), table(spark, folder, "run_requests"), root,
                                      work(spark, folder, "predictions_requested"))


def settle_requested_forecasts(spark, folder):
    score_requested_slots(spark, folder)
    return jobs.settle_requested_forecasts(trips(spark, folder), table(spark, folder, "run_requests"),
                                           work(spark, folder, "predictions_requested"))


def train_test_quality(spark, folder):
    return jobs.train_test_quality(trips(spark, folder), ID_DATE, ensure_current_model(spark, folder))


def backtest_month(spark, folder):
    root = ensure_current_model(spark, folder)
    return jobs.backtest_month(trips(spark, folder), BACKTEST_MONTH, root, work(spark, folder, "reviewed"))


def monthly_retraining(spark, folder):
    return jobs.monthly_retraining(trips(spark, folder), table(spark, folder, "run_requests"),
                                   work(spark, folder, "models_monthly"))


def retraining_drift_report(spark, folder):
    """Trains the requested days first where their models aren't there yet."""
    root, days = work(spark, folder, "models_monthly"), jobs.training_days(table(spark, folder, "run_requests"))
    if not all(exists(spark, f"{mdl.dated_path(root, d.isoformat())}_importance/_SUCCESS") for d in days):
        monthly_retraining(spark, folder)
    return jobs.retraining_drift_report(spark, root, days)


def time_split_evaluation(spark, folder):
    root = ensure_current_model(spark, folder)
    return jobs.time_split_evaluation(trips(spark, folder), ID_DATE, root)


def naive_baseline_backtest(spark, folder):
    return jobs.naive_baseline_backtest(trips(spark, folder), BACKTEST_MONTH)


def rescore_reviewed_slots(spark, folder):
    root = ensure_current_model(spark, folder)
    return jobs.rescore_reviewed(reviewed(spark, folder), root)


# ------------------------------------------------------------ reviewed forecasts

def read_scored_month(spark, folder):
    r = rv.read_month(reviewed(spark, folder), REVIEW_MONTH)
    return r.select("h3_cell", "id_timestamp", "prediction_date_time_start", "trip_count",
                    "trip_count_predict", "model_version", "score_month")


def write_prediction_files(spark, folder):
    r = reviewed(spark, folder).where(F.col("trip_count_predict").isNotNull())
    out = work(spark, folder, "prediction_files")
    pred = r.select("id_timestamp", "h3_cell", F.col("trip_count_predict").alias("trip_count_predict_raw"))
    pred = jobs.with_rounded(pred)
    # A slot's rows are brought together first, or each task would add a small file to every folder.
    pred.withColumn("slot", F.col("id_timestamp")).hint("rebalance", "slot").write.mode("overwrite").partitionBy("slot").json(out)
    slots = pred.select(F.col("id_timestamp").alias("slot")).distinct()
    written = spark.read.schema(f"{jobs.PREDICTION_SCHEMA}, slot string").json(out)
    return written.join(slots, "slot", "left_semi").select(*jobs.PREDICTION_COLUMNS)


def round_predictions(spark, folder):
    return rv.round_predictions(reviewed(spark, folder))


def proximity_scores(spark, folder):
    return rv.proximity_scores(reviewed(spark, folder))


def monthly_accuracy(spark, folder):
    return rv.monthly_accuracy(reviewed(spark, folder))


def slot_accuracy(spark, folder):
    return rv.slot_accuracy(reviewed(spark, folder))


def list_slots(spark, folder):
    return rv.list_slots(reviewed(spark, folder))


def slot_neighbours(spark, folder):
    return rv.slot_neighbours(reviewed(spark, folder))


def _busiest_slot(r: DataFrame) -> str | None:
    row = r.groupBy("id_timestamp").count().orderBy(F.desc("count"), "id_timestamp").first()
    return row.id_timestamp if row else None


def slot_view(spark, folder):
    """Rows of the reviewed slot with the most rows (ties: the earliest)."""
    r = reviewed(spark, folder)
    return rv.slot_view(r, _busiest_slot(r) or "")


def cell_detail(spark, folder):
    """Side panel of the busiest cell of the busiest reviewed slot."""
    r = reviewed(spark, folder)
    slot = _busiest_slot(r) or ""
    row = r.where(F.col("id_timestamp") == slot).groupBy("h3_cell").count() \
        .orderBy(F.desc("count"), "h3_cell").first()
    return rv.cell_detail(r, slot, row.h3_cell if row else "")


def evaluate_predictions(spark, folder):
    return rv.evaluate_predictions(reviewed(spark, folder))


def actual_vs_predicted(spark, folder):
    return rv.actual_vs_predicted(reviewed(spark, folder))


def accuracy_by_part_of_day(spark, folder):
    return rv.accuracy_by_part_of_day(reviewed(spark, folder))


def cell_accuracy_by_month(spark, folder):
    return rv.cell_accuracy_by_month(reviewed(spark, folder))


def forecast_bias_by_hour(spark, folder):
    return rv.forecast_bias_by_hour(reviewed(spark, folder))


def duplicate_forecast_report(spark, folder):
    return rv.duplicate_forecasts(reviewed(spark, folder))


def cell_boundaries(spark, folder):
    return rv.cell_boundaries(reviewed(spark, folder))


def boundary_lat_lon(spark, folder):
    return rv.boundary_lat_lon(rv.cell_boundaries(reviewed(spark, folder)))


def cell_labels(spark, folder):
    return rv.cell_labels(reviewed(spark, folder))


def floor_requests_to_slots(spark, folder):
    from hexcast.functions import timeparts as tp
    r = table(spark, folder, "run_requests")
    at = F.col("requested_at").cast("timestamp")
    return r.select("request_id", "mode", at.alias("requested_at"), tp.slot_of(at).alias("slot"),
                    tp.slot_id(tp.slot_of(at)).alias("id_timestamp"))


def run_periods(spark, folder):
    r = table(spark, folder, "run_requests")
    d = F.to_date(F.col("requested_at").cast("timestamp"))
    cutoff = F.when(F.col("mode") == "train", F.date_sub(d, 1)).otherwise(d)
    first = F.add_months(cutoff, -3)
    hist = F.add_months(cutoff, -24)
    return r.select(
        "request_id", "mode", d.alias("id_date"), cutoff.alias("cutoff"), first.alias("first_slot_day"),
        hist.alias("history_start"), F.date_format(hist, "yyyy-MM").alias("first_file_month"),
        F.date_format(cutoff, "yyyy-MM").alias("last_file_month"),
        (F.datediff(cutoff, first) + 1).cast("int").alias("n_slot_days"),
    )

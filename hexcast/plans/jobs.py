"""End-to-end jobs: ingest, feature builds, training, scoring and backtests.

Each job is one Spark plan over the trip log (plus a fitted model where it
scores).  Stored outputs are partitioned so that a rerun replaces exactly
the partitions it covers (dynamic partition overwrite): training features by
slot day, scoring features and forecast files by slot, reviewed forecasts by
month, enriched trips by monthly file and start day.
"""

from __future__ import annotations

import calendar
import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hexcast.functions import timeparts as tp
from hexcast.functions.h3 import with_h3_boundary
from hexcast.operators import model as mdl
from hexcast.operators import seen_demand as seen
from hexcast.operators.demand import CELL, FEATURE_COLUMNS, FeatureBuild, SlotRange, bucket_counts, history_ranges, window_counts_b
from hexcast.session import stored
from hexcast.sources import trip_store
from hexcast.sources import trips as tr

log = logging.getLogger(__name__)


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def add_months(d: dt.date, months: int) -> dt.date:
    """Calendar-month shift with the day clamped to the month's end."""
    m = d.month - 1 + months
    y, m = d.year + m // 12, m % 12 + 1
    return dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))


def month_of(d: dt.date) -> str:
    return f"{d.year:04d}-{d.month:02d}"


def month_days(month: str) -> tuple[dt.date, dt.date]:
    y, m = (int(x) for x in month.split("-"))
    return dt.date(y, m, 1), dt.date(y, m, calendar.monthrange(y, m)[1])


# ---------------------------------------------------------------- periods

class TrainingPeriod:
    """Dates of a training run for id_date: cutoff the day before, three
    months of slot days up to it, and 24 months of monthly files."""

    def __init__(self, id_date: str | dt.date):
        self.id_date = as_date(id_date)
        self.cutoff = self.id_date - dt.timedelta(days=1)
        self.first_slot_day = add_months(self.cutoff, -3)
        self.history_start = add_months(self.cutoff, -24)
        self.first_file_month = month_of(self.history_start)
        self.last_file_month = month_of(self.cutoff)
        self.slots = SlotRange.days(self.first_slot_day, self.cutoff)

    @property
    def n_slot_days(self) -> int:
        return (self.cutoff - self.first_slot_day).days + 1


def training_trips(trips: DataFrame, period: TrainingPeriod) -> DataFrame:
    """Trips of the run's monthly files whose start date is on or before the cutoff."""
    df = tr.with_start(tr.in_file_months(trips, period.first_file_month, period.last_file_month))
    return df.where(F.to_date(F.col(tr.START_COL)) <= F.lit(period.cutoff)).drop(tr.STATUS_COL, tr.START_COL)


def scoring_trips(trips: DataFrame, at: dt.datetime) -> DataFrame:
    d = at.date()
    return tr.in_file_months(trips, month_of(add_months(d, -24)), month_of(d))


def feature_build(trips: DataFrame, slots: SlotRange, slot_keys: DataFrame | None = None) -> FeatureBuild:
    counting = tr.counting_trips(trips, history_ranges(slots.first, slots.last))
    return FeatureBuild(counting, slots, slot_keys)


# ---------------------------------------------------------------- ingest

def missing_months(trip_files: DataFrame, trips: DataFrame, first_day, last_day) -> DataFrame:
    """(month, has_file, n_rows) for every month of the range."""
    spark = trips.sparkSession
    months = tr.months_between(as_date(first_day), as_date(last_day))
    wanted = spark.createDataFrame([(m,) for m in months], "month string")
    files = trip_files.select(F.col("file_month").alias("month"), F.lit(True).alias("has_file")).distinct()
    counts = tr.in_file_months(trips, months[0], months[-1]).groupBy(F.col("FileMonth").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    return (wanted.join(files, "month", "left").join(counts, "month", "left")
            .select("month", F.coalesce("has_file", F.lit(False)).alias("has_file"),
                    F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))


def ingest_trip_months(trips: DataFrame, trip_files: DataFrame, first_day, last_day,
                       out_dir: str | None = None) -> DataFrame:
    """Enriched trips of the range's monthly files, start date up to last_day.

    Warns for every month without a file and fails when there is none.
    When ``out_dir`` is given the rows are stored by monthly file and start
    date, and read back.  A rerun replaces all that its files brought before.
    """
    first_day, last_day = as_date(first_day), as_date(last_day)
    months = tr.months_between(first_day, last_day)
    present = {r.file_month for r in trip_files.where(F.col("file_month").isin(months))
               .select("file_month").distinct().collect()}
    for m in months:
        if m not in present:
            log.warning("no trip file for %s", m)
    if not present:
        raise tr.NoTripFilesError(f"no trip file for {months[0]}..{months[-1]}")
    df = tr.enriched(tr.in_file_months(trips, months[0], months[-1]))
    df = df.where(F.col("start_date") <= F.lit(last_day)).select(*tr.ENRICHED_COLUMNS)
    if out_dir:
        # Spark splits days of many rows and joins those of few, by size.
        trip_store.deliver(df.hint("rebalance", "start_date"), months, out_dir)
        df = trip_store.delivered(df.sparkSession, out_dir, df.schema, months)
    return df


def ingest_monthly_files(spark: SparkSession, folder: str, first_day, last_day, out_dir: str, json_lines: bool = False) -> list[str]:
    """Store the trips of the monthly JSON files of a range as delivered, with start and cell.

    Each file replaces what an earlier delivery of it brought.  Months without a file are warned
    about and keep what they have; no file at all is an error.  Returns the months found.
    """
    trips, months = tr.read_monthly_files(spark, folder, as_date(first_day), as_date(last_day), json_lines)
    # One task may have read a whole file, so rows are spread by day before their cells are computed.
    spread = tr.with_start_date(trips).hint("rebalance", "start_date")
    trip_store.deliver(tr.with_cell(spread).select(*tr.DELIVERED_COLUMNS), months, out_dir)
    return months


def ingested_trips(spark: SparkSession, out_dir: str) -> DataFrame:
    """All that the monthly files stored under ``out_dir`` hold now."""
    return trip_store.delivered(spark, out_dir, tr.DELIVERED_SCHEMA)


# ---------------------------------------------------------------- features

TRAIN_COLUMNS = FEATURE_COLUMNS + ["trip_count", "slot_date"]


def with_slot_date(features: DataFrame) -> DataFrame:
    return features.withColumn("slot_date", F.to_date("prediction_date_time_start"))


def with_markers(rows: DataFrame, column: str, values: list) -> DataFrame:
    """Add one row per partition value that holds nothing else.

    A partition overwrite leaves partitions alone that it has no rows for.
    With a marker in each, every covered partition is replaced, also by
    nothing.  Readers skip rows without a cell.
    """
    marks = rows.sparkSession.createDataFrame([(v,) for v in values], T.StructType([rows.schema[column]]))
    return rows.unionByName(marks, allowMissingColumns=True)


def write_training_features(features: DataFrame, train_root: str, slots: SlotRange) -> None:
    """Store rows by slot_date; the days of ``slots`` are replaced, others kept."""
    covered = [slots.first_day + dt.timedelta(days=i) for i in range((slots.last_day - slots.first_day).days + 1)]
    days = with_markers(with_slot_date(features).select(*TRAIN_COLUMNS), "slot_date", covered)
    # Spark splits days of many rows and joins those of few, by size.
    days.hint("rebalance", "slot_date").write.mode("overwrite").partitionBy("slot_date").parquet(train_root)


def write_scoring_features(features: DataFrame, score_root: str, slot: str) -> None:
    """Store the rows of one slot by id_timestamp, replacing what it held."""
    with_markers(features.select(*FEATURE_COLUMNS), "id_timestamp", [slot]).write.mode("overwrite").partitionBy("id_timestamp").parquet(score_root)


def read_training_features(spark: SparkSession, train_root: str, days) -> DataFrame:
    """Stored rows of the given slot days (only those partitions are read)."""
    days = [as_date(d) for d in days]
    df = spark.read.parquet(train_root).where(F.col("slot_date").isin(days) & F.col("h3_cell").isNotNull())
    found = {r.slot_date for r in df.select("slot_date").distinct().collect()}
    for d in days:
        if d not in found:
            log.warning("no stored features for %s", d)
    return df.select(*TRAIN_COLUMNS)


def read_scoring_features(spark: SparkSession, score_root: str, id_timestamp: str) -> DataFrame:
    df = spark.read.parquet(score_root).where((F.col("id_timestamp") == id_timestamp) & F.col("h3_cell").isNotNull())
    return df.select(*FEATURE_COLUMNS)


def labelled_features(trips: DataFrame, slots: SlotRange) -> DataFrame:
    return feature_build(trips, slots).features(labelled=True)


def build_training_features(trips: DataFrame, id_date, train_root: str | None = None) -> DataFrame:
    """Labelled features for every slot of the three months before id_date.

    When stored, the numbers of trips read, trips kept and feature rows are
    recorded beside the features.
    """
    period = TrainingPeriod(id_date)
    if train_root is None:
        return with_slot_date(labelled_features(training_trips(trips, period), period.slots)).select(*TRAIN_COLUMNS)
    # The trips are counted on the way into the build's 10-minute counts, which are all that it
    # reads afterwards.
    seen_rows = Observation("trip rows")
    in_range = tr.with_start(tr.in_file_months(trips, period.first_file_month, period.last_file_month))
    used = in_range.observe(seen_rows, *trip_counts(period)).where(F.to_date(tr.START_COL) <= F.lit(period.cutoff))
    build = feature_build(used, period.slots)
    build.store_buckets()
    write_training_features(build.features(labelled=True), train_root, period.slots)
    days = [period.first_slot_day + dt.timedelta(days=i) for i in range(period.n_slot_days)]
    rows = read_training_features(trips.sparkSession, train_root, days)
    record = {"id_date": period.id_date.isoformat(), **seen_rows.get, "n_feature_rows": rows.count()}
    mdl.write_record(trips.sparkSession, record, f"{train_root.rstrip('/')}_row_counts_{period.id_date.isoformat()}")
    return rows


def point_in_time_features(trips: DataFrame, id_date) -> DataFrame:
    """Training rows of id_date whose features know only the records received before their slot.

    Labels count every trip, whenever it became known.  A model trained on these rows has seen
    the past as scoring sees it, with late records still missing.
    """
    period = TrainingPeriod(id_date)
    counting = tr.counting_trips(training_trips(trips, period), history_ranges(period.slots.first, period.slots.last))
    buckets = stored(seen.seen_buckets(counting.withColumns(seen.received_before(F.col("ReceivedAt")))), "received_counts")
    return with_slot_date(seen.SeenBuild(buckets, period.slots).features(labelled=True)).select(*TRAIN_COLUMNS)


def refresh_training_features(trips: DataFrame, month: str, train_root: str) -> DataFrame:
    """Bring stored training features up to date after the monthly file ``month`` was delivered.

    Besides the month's own slots this touches those of the three months before: the file holds
    trips filed late, and completes the last labels.  Only days with a new or changed row are
    written again, so a repeated delivery writes nothing.  Returns the new and changed rows with
    their ``change``, 'added' or 'changed'.
    """
    first, last = month_days(month)
    slots = SlotRange.days(add_months(first, -3), last)
    build = feature_build(trips.where(F.col("FileMonth") <= month), slots)
    build.store_buckets()
    wanted = stored(with_slot_date(build.features(labelled=True)).select(*TRAIN_COLUMNS), "wanted_features")
    keys, values = ["slot_date", CELL, "id_timestamp"], [c for c in TRAIN_COLUMNS if c not in ("slot_date", CELL, "id_timestamp")]
    old = wanted.limit(0)
    if trip_store.exists(trips.sparkSession, train_root):
        days = [slots.first_day + dt.timedelta(days=i) for i in range((last - slots.first_day).days + 1)]
        old = read_training_features(trips.sparkSession, train_root, days)
    old = old.select(*keys, F.struct(*[F.col(f"`{c}`") for c in values]).alias("old"))
    now = F.struct(*[F.col(f"`{c}`") for c in values])
    change = F.when(F.col("old").isNull(), "added").when(~now.eqNullSafe(F.col("old")), "changed")
    changes = stored(wanted.join(old, keys, "left").withColumn("change", change).where("change is not null").drop("old"), "changed_features")
    # At most four months of days.
    days = F.broadcast(changes.select("slot_date").distinct())
    rewritten = wanted.join(days, "slot_date", "left_semi").select(*TRAIN_COLUMNS).hint("rebalance", "slot_date")
    rewritten.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slot_date").parquet(train_root)
    return changes.select(*FEATURE_COLUMNS, "trip_count", "change")


def slots_of(instants: DataFrame) -> DataFrame:
    """(t, id_timestamp) of each different slot that the instants in the first column fall in."""
    t = tp.bucket_of(F.col(instants.columns[0]).cast("timestamp"))
    return instants.select(t.alias("t")).where("t is not null").distinct().withColumn("id_timestamp", tp.slot_id(tp.bucket_start(F.col("t"))))


def slot_bounds(slots: DataFrame) -> SlotRange:
    """The range from the first slot to the last.  Slot numbers don't depend on a time zone."""
    lo, hi = slots.agg(F.min("t"), F.max("t")).first()
    return SlotRange.numbers(lo or 0, hi or 0)


def slot_range_features(trips: DataFrame, instants: DataFrame) -> DataFrame:
    """Unlabelled features of every slot that one of the instants falls in, in one plan.

    Each slot reads the monthly files from 24 months before its own month to that month, so
    the counts are kept by file until it is known which slots read them.
    """
    slots = slots_of(instants)
    span = slot_bounds(slots)
    files = tr.in_file_months(trips, month_of(add_months(span.first_day, -24)), month_of(span.last_day))
    counting = tr.counting_trips(files, history_ranges(span.first, span.last)).withColumns(seen.in_files_of(F.col("FileMonth")))
    buckets = stored(seen.seen_buckets(counting), "file_counts")
    return seen.SeenBuild(buckets, span, slots.select("t")).features(labelled=False).select(*FEATURE_COLUMNS)


def build_scoring_features(trips: DataFrame, at: dt.datetime, score_root: str | None = None) -> DataFrame:
    """Unlabelled features of the slot containing ``at``."""
    slots = SlotRange.single(at)
    feats = feature_build(scoring_trips(trips, at), slots).features(labelled=False).select(*FEATURE_COLUMNS)
    if score_root is None:
        return feats
    slot = slots.first.strftime("%Y_%m_%d_%H_%M_%S")
    write_scoring_features(feats, score_root, slot)
    return read_scoring_features(trips.sparkSession, score_root, slot)


def trip_counts(period: TrainingPeriod) -> list:
    """Aggregates over the trips of the period's files: all, and those up to its cutoff."""
    return [F.count(F.lit(1)).alias("n_trip_rows_read"),
            F.count(F.when(F.to_date(tr.START_COL) <= F.lit(period.cutoff), 1)).alias("n_trip_rows_kept")]


def trip_row_counts(trips: DataFrame, period: TrainingPeriod) -> DataFrame:
    """One row: trips in the period's monthly files, and those up to its cutoff."""
    return tr.with_start(tr.in_file_months(trips, period.first_file_month, period.last_file_month)).agg(*trip_counts(period))


def stage_row_counts(trips: DataFrame, trip_files: DataFrame, id_date) -> DataFrame:
    """Sizes of the stages of a training build, as one row."""
    period = TrainingPeriod(id_date)
    read_kept = trip_row_counts(trips, period)
    files = trip_files.where((F.col("file_month") >= period.first_file_month)
                             & (F.col("file_month") <= period.last_file_month)).agg(
        F.countDistinct("file_month").alias("n_files"))
    feats = build_training_features(trips, id_date).agg(
        F.count(F.lit(1)).alias("n_feature_rows"),
        F.count(F.when(F.col("trip_count") > 0, 1)).alias("n_nonzero_labels"),
    )
    return files.crossJoin(read_kept).crossJoin(feats).select(
        F.lit(period.id_date.isoformat()).alias("id_date"),
        F.col("n_files").cast("long"), F.col("n_trip_rows_read").cast("long"),
        F.col("n_trip_rows_kept").cast("long"),
        F.lit(144 * period.n_slot_days).cast("long").alias("n_slots"),
        F.col("n_feature_rows").cast("long"), F.col("n_nonzero_labels").cast("long"),
    )


# ---------------------------------------------------------------- model runs

METRIC_COLUMNS = ["id_date", "mae", "rmse", "r2", "n_test_samples", "model_file"]


def train_demand_model(trips: DataFrame, id_date, model_root: str, train_root: str | None = None,
                       **gbt_overrides) -> DataFrame:
    """Train on a random 80% of the run's features; metrics on the other 20%.

    Saves the dated and current model, the metrics record (JSON) beside the
    dated model, and the importance of each input.
    """
    model, metrics = fit_and_measure(trips, as_date(id_date), train_root or f"{model_root.rstrip('/')}/features_train", **gbt_overrides)
    return publish_model(trips.sparkSession, model, metrics, as_date(id_date), model_root)


def fit_and_measure(trips: DataFrame, id_date: dt.date, train_root: str, **gbt_overrides) -> tuple[PipelineModel, dict]:
    rows = build_training_features(trips, id_date, train_root).withColumn("is_test", mdl.split_flag())
    model = mdl.fit(rows.where(~F.col("is_test")), **gbt_overrides)
    m = mdl.evaluate(mdl.predict(model, rows.where(F.col("is_test")))).first()
    return model, {"mae": m.mae, "rmse": m.rmse, "r2": m.r2, "n_test_samples": int(m.n)}


def publish_model(spark: SparkSession, model: PipelineModel, metrics: dict, id_date: dt.date, model_root: str) -> DataFrame:
    path = mdl.save_versions(model, model_root, id_date.isoformat())
    record = {"id_date": id_date.isoformat(), **metrics, "model_file": path}
    mdl.write_record(spark, record, f"{path}_metrics")
    mdl.importance(spark, model).coalesce(1).write.mode("overwrite").json(f"{path}_importance")
    return metrics_frame(spark, [record])


def metrics_frame(spark: SparkSession, records: list[dict]) -> DataFrame:
    schema = "id_date string, mae double, rmse double, r2 double, n_test_samples bigint, model_file string"
    return spark.createDataFrame([tuple(r[c] for c in METRIC_COLUMNS) for r in records], schema)


def training_days(run_requests: DataFrame) -> list[dt.date]:
    """The different days of the training requests, in order; a model is trained at most once a day."""
    day = F.to_date(F.col("requested_at").cast("timestamp")).alias("day")
    return sorted(r.day for r in run_requests.where(F.col("mode") == "train").select(day).distinct().collect())


def monthly_retraining(trips: DataFrame, run_requests: DataFrame, model_root: str, **gbt_overrides) -> DataFrame:
    """One training per distinct requested training day.

    A boosting round is a chain of short jobs that leaves most of a cluster
    idle, so the days train side by side.  Models are published in date
    order: the last becomes the current one.
    """
    days = training_days(run_requests)
    if not days:
        return metrics_frame(trips.sparkSession, [])
    roots = [f"{model_root.rstrip('/')}/features_train_{d.isoformat()}" for d in days]
    with ThreadPoolExecutor(len(days)) as pool:
        fitted = list(pool.map(lambda d, root: fit_and_measure(trips, d, root, **gbt_overrides), days, roots))
    frames = [publish_model(trips.sparkSession, model, metrics, d, model_root) for d, (model, metrics) in zip(days, fitted)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def run_values(spark: SparkSession, model_root: str, days: list[dt.date]) -> DataFrame:
    """(id_date, kind, name, value): what the training runs of the days recorded beside their
    models, their metrics on held-out rows and the share of each input."""
    paths = [mdl.dated_path(model_root, d.isoformat()) for d in days]
    names = ["mae", "rmse", "r2", "n_test_samples"]
    metrics = spark.read.schema("id_date string, " + ", ".join(f"{n} double" for n in names)).json([f"{p}_metrics" for p in paths])
    shares = spark.read.schema("feature string, importance_pct double").json([f"{p}_importance" for p in paths])
    day = F.regexp_extract(F.input_file_name(), mdl.dated_path("", r"(\d{4}-\d{2}-\d{2})") + "_importance", 1)
    return metrics.unpivot("id_date", names, "name", "value").select("id_date", F.lit("metric").alias("kind"), "name", "value").union(
        shares.select(day, F.lit("importance"), "feature", "importance_pct"))


def retraining_drift_report(spark: SparkSession, model_root: str, days: list[dt.date]) -> DataFrame:
    """Each training run's metrics and input shares beside those of the month before.

    A month can have several runs; the latest one stands for it.  A run without any in the month
    before has nothing to compare with.
    """
    schema = "id_date string, previous_id_date string, kind string, name string, value double, previous_value double, change double"
    if not days:
        return spark.createDataFrame([], schema)
    values = stored(run_values(spark, model_root, days), "run_values")
    month = F.trunc(F.to_date("id_date"), "month")
    runs = values.select("id_date", month.alias("month")).distinct()
    latest = runs.groupBy(F.add_months("month", 1).alias("month")).agg(F.max("id_date").alias("previous_id_date"))
    before = values.select(F.col("id_date").alias("previous_id_date"), "kind", "name", F.col("value").alias("previous_value"))
    return (values.join(runs.join(latest, "month", "left").drop("month"), "id_date").join(before, ["previous_id_date", "kind", "name"], "left")
            .withColumn("change", F.col("value") - F.col("previous_value"))
            .select("id_date", "previous_id_date", "kind", "name", "value", "previous_value", "change"))


PREDICTION_COLUMNS = ["id_timestamp", "h3_cell", "trip_count_predict_raw", "trip_count_predict"]


def with_rounded(pred: DataFrame) -> DataFrame:
    """Add trip_count_predict: the raw forecast rounded half to even."""
    return pred.withColumn("trip_count_predict", tp.round_half_even(F.col(mdl.RAW)))


def write_predictions(pred: DataFrame, out_root: str, slot: str) -> None:
    """JSON Lines for one slot into its own folder, id_timestamp kept in each record."""
    pred.select(*PREDICTION_COLUMNS).write.mode("overwrite").json(f"{out_root.rstrip('/')}/{slot}")


def score_next_hour(trips: DataFrame, at: dt.datetime, model_root: str, out_root: str | None = None,
                    score_root: str | None = None) -> DataFrame:
    """Forecast of the hour after the slot containing ``at``, with the current model."""
    feats = build_scoring_features(trips, at, score_root)
    pred = with_rounded(mdl.predict(mdl.load_current(model_root), feats)).select(*PREDICTION_COLUMNS)
    if out_root is None:
        return pred
    slot = SlotRange.single(at).first.strftime("%Y_%m_%d_%H_%M_%S")
    write_predictions(pred, out_root, slot)
    return trips.sparkSession.read.schema(
        "id_timestamp string, h3_cell string, trip_count_predict_raw double, trip_count_predict bigint"
    ).json(f"{out_root.rstrip('/')}/{slot}")


PREDICTION_SCHEMA = "id_timestamp string, h3_cell string, trip_count_predict_raw double, trip_count_predict bigint"


def requested_instants(run_requests: DataFrame, mode: str = "score") -> DataFrame:
    return run_requests.where(F.col("mode") == mode).select("requested_at")


def score_requested_slots(trips: DataFrame, run_requests: DataFrame, model_root: str,
                          out_root: str | None = None) -> DataFrame:
    """Next-hour forecasts for every requested slot, with one model and one feature plan for all.

    When stored, each slot has its own folder of JSON Lines.  Every requested slot's folder is
    replaced, also by nothing: a blank record stands in it then.  Folders of other slots are
    left alone, and not read.
    """
    feats = slot_range_features(trips, requested_instants(run_requests))
    out = with_rounded(mdl.predict(mdl.load_current(model_root), feats)).select(*PREDICTION_COLUMNS)
    if out_root is None:
        return out
    slots = slots_of(requested_instants(run_requests)).select(F.col("id_timestamp").alias("slot_folder"))
    out = out.withColumn("slot_folder", F.col("id_timestamp")).unionByName(slots, allowMissingColumns=True)
    out.hint("rebalance", "slot_folder").write.mode("overwrite").partitionBy("slot_folder").json(out_root)
    return read_requested_forecasts(trips.sparkSession, run_requests, out_root)


def read_requested_forecasts(spark: SparkSession, run_requests: DataFrame, out_root: str) -> DataFrame:
    """The written forecasts of the requested slots."""
    slots = slots_of(requested_instants(run_requests)).select(F.col("id_timestamp").alias("slot_folder"))
    written = spark.read.schema(f"{PREDICTION_SCHEMA}, slot_folder string").json(out_root).where("h3_cell is not null")
    # At most 144 slots a day are asked for.
    return written.join(F.broadcast(slots), "slot_folder", "left_semi").select(*PREDICTION_COLUMNS)


def actual_counts(trips: DataFrame, slots: DataFrame) -> DataFrame:
    """(id_timestamp, h3_cell, trip_count): trips that started in the hour of each slot of ``slots_of``."""
    span = slot_bounds(slots)
    counting = tr.counting_trips(trips, [(span.first, span.last + dt.timedelta(hours=1))])
    hours = window_counts_b(bucket_counts(counting)).withColumnRenamed("s", "t")
    return hours.join(F.broadcast(slots), "t").select("id_timestamp", CELL, F.col("n").alias("trip_count"))


def settle_requested_forecasts(trips: DataFrame, run_requests: DataFrame, predictions_root: str) -> DataFrame:
    """The written forecasts of all requested slots beside the trips that then started.

    Cells without a forecast have a row too if they had trips, so that a slot's trip counts add
    up to all its demand.
    """
    written = read_requested_forecasts(trips.sparkSession, run_requests, predictions_root).withColumn("has_forecast", F.lit(True))
    actual = actual_counts(trips, slots_of(requested_instants(run_requests)))
    rows = written.join(actual, ["id_timestamp", CELL], "full").withColumns({
        "has_forecast": F.coalesce("has_forecast", F.lit(False)), "trip_count": F.coalesce("trip_count", F.lit(0)).cast("long")})
    score = lambda p: F.when(F.col("has_forecast"), tp.proximity(F.col("trip_count"), F.col(p)))
    return rows.select("id_timestamp", CELL, "has_forecast", "trip_count_predict_raw", "trip_count_predict", "trip_count",
                       score("trip_count_predict_raw").alias("raw_accuracy"), score("trip_count_predict").alias("round_accuracy"))


def accuracy_columns(actual: str = "trip_count", predicted: str = "trip_count_predict") -> dict:
    r = tp.round_half_even(F.col(predicted))
    return {
        "trip_count_predict_round": r,
        "trip_count_predict_accuracy": tp.proximity(F.col(actual), F.col(predicted)),
        "trip_count_predict_round_accuracy": tp.proximity(F.col(actual), r),
    }


BACKTEST_COLUMNS = FEATURE_COLUMNS + [
    "trip_count", "trip_count_predict", "trip_count_predict_round", "trip_count_predict_accuracy",
    "trip_count_predict_round_accuracy", "boundary", "score_month",
]


def backtest_month(trips: DataFrame, month: str, model_root: str, out_root: str | None = None) -> DataFrame:
    """Score every slot of a past month and attach accuracy and cell outline."""
    first_day, last_day = month_days(month)
    feats = labelled_features(trips, SlotRange.days(first_day, last_day))
    scored = mdl.predict(mdl.load_current(model_root), feats).withColumnRenamed(mdl.RAW, "trip_count_predict")
    scored = scored.withColumns(accuracy_columns())
    cells = with_h3_boundary(scored.select("h3_cell").distinct(), "h3_cell")
    out = scored.join(cells, "h3_cell", "left").withColumn("score_month", F.lit(month)).select(*BACKTEST_COLUMNS)
    if out_root is None:
        return out
    out.write.mode("overwrite").partitionBy("score_month").parquet(out_root)
    return trips.sparkSession.read.parquet(out_root).where(F.col("score_month") == month).select(*BACKTEST_COLUMNS)


def next_month_start(d: dt.date) -> dt.date:
    return d if d.day == 1 else add_months(d.replace(day=1), 1)


def train_test_quality(trips: DataFrame, id_date, model_root: str) -> DataFrame:
    """Quality of the model of id_date on the rows that it was trained on and on those held out.

    A model that does much better on the former has learned them by heart.
    """
    d = as_date(id_date).isoformat()
    rows = build_training_features(trips, id_date).withColumn("side", F.when(mdl.split_flag(), "test").otherwise("train"))
    scored = mdl.predict(PipelineModel.load(mdl.dated_path(model_root, d)), rows)
    return mdl.evaluate(scored, by=("side",)).select(F.lit(d).alias("id_date"), "side", F.col("n").alias("n_rows"), "mae", "rmse", "r2")


def time_split_evaluation(trips: DataFrame, id_date, model_root: str) -> DataFrame:
    """Model of id_date measured on every slot of the following calendar month."""
    d = as_date(id_date)
    start = next_month_start(d)
    _, end = month_days(month_of(start))
    test = labelled_features(trips, SlotRange.days(start, end))
    m = mdl.evaluate(mdl.predict(mdl.PipelineModel.load(mdl.dated_path(model_root, d.isoformat())), test))
    return m.select(F.lit(d.isoformat()).alias("id_date"), "mae", "rmse", "r2",
                    F.col("n").cast("long").alias("n_test_samples"))


def naive_baseline_backtest(trips: DataFrame, month: str) -> DataFrame:
    """Last week's same-hour average as the forecast, measured over a month."""
    first_day, last_day = month_days(month)
    feats = labelled_features(trips, SlotRange.days(first_day, last_day))
    a, p = F.col("trip_count").cast("double"), F.col("1_weeks_back_moving_avg")
    agg = feats.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.abs(a - p)).alias("mae"),
        F.avg((a - p) * (a - p)).alias("mse"),
        F.var_pop(a).alias("var"),
        F.avg(tp.proximity(a, p)).alias("mean_accuracy"),
    )
    return agg.select(
        F.lit(month).alias("score_month"), F.col("n_rows").cast("long"), "mae",
        F.sqrt("mse").alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.col("mse"), F.when(F.col("var") > 0, F.col("var")))).alias("r2"),
        "mean_accuracy",
    )


def grid_resolution_comparison(trips: DataFrame, month: str, resolutions: tuple[int, ...] = (6, 7, 8)) -> DataFrame:
    """What a forecast of the month would deal with at each hexagon size: its rows, how many of them
    stay empty, the demand they cover, and how well last week's average does on them."""
    slots = SlotRange.days(*month_days(month))
    active = F.col("by_last_hour") | F.col("by_past_weeks")
    n, p = F.when(active, F.col("lab")), F.col("1_weeks_back_moving_avg")
    out = None
    for res in resolutions:
        rows = FeatureBuild(tr.counting_trips(trips, history_ranges(slots.first, slots.last), res), slots).slot_table()
        totals = rows.agg(F.count_distinct(F.when(active, F.col(CELL))).alias("n_cells"), F.count(n).alias("n_rows"), F.avg((n == 0).cast("double")).alias("zero_share"),
                          F.avg(n).alias("mean_trip_count"), F.try_divide(F.sum(n), F.sum("lab")).cast("double").alias("covered_share"),
                          F.avg(F.abs(n - p)).alias("baseline_mae"), F.avg((n - p) * (n - p)).alias("mse"), F.var_pop(n).alias("var"))
        r2 = F.lit(1.0) - F.try_divide(F.col("mse"), F.when(F.col("var") > 0, F.col("var")))
        row = totals.where("n_rows > 0").select(F.lit(res).alias("resolution"), "n_cells", "n_rows", "zero_share", "mean_trip_count", "covered_share", "baseline_mae", r2.alias("baseline_r2"))
        out = row if out is None else out.union(row)
    return out


def rescore_reviewed(scored: DataFrame, model_root: str) -> DataFrame:
    """Reviewed forecast rows scored again with the current model."""
    pred = mdl.predict(mdl.load_current(model_root), scored, mdl.REVIEWED_NAMES)
    return pred.select(
        "h3_cell", "id_timestamp", "model_version",
        F.col("trip_count_predict").alias("old_predict"),
        F.col(mdl.RAW).alias("new_predict"),
        tp.round_half_even(F.col(mdl.RAW)).alias("new_predict_round"),
    )


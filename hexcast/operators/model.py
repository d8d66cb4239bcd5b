"""The next-hour demand model: inputs, split, fit, scoring and evaluation.

The model is MLlib gradient-boosted regression trees over 24 inputs: ten
counts and rates, then 14 calendar flags taken from the slot start.  All
steps are DataFrame operations; the trees are grown on the executors (see
``boosting``).  The fitted ``PipelineModel`` is stored twice, under a path named
by the training date and as the *current* model that scoring loads.
"""

from __future__ import annotations

import json
import logging

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hexcast.functions import timeparts as tp
from hexcast.operators.boosting import boost
from hexcast.session import stored

log = logging.getLogger(__name__)

NUMERIC_INPUTS = [
    "prev_1_hour_cnt", "prev_2_hour_cnt", "prev_3_hour_cnt",
    "1_weeks_back_moving_avg", "2_weeks_back_moving_avg", "3_weeks_back_moving_avg",
    "4_weeks_back_moving_avg", "h3_cell_1_week_popularity", "h3_cell_1_month_popularity",
    "trip_count_1_year_back",
]
# Calendar flags in model order: weekend, parts of day 1 and 3-8 (2, early
# morning, is the reference level), weekdays Monday-Friday and Sunday
# (Saturday is implied by weekend).
FLAG_INPUTS = [
    "is_weekend", "is_late_night", "is_morning", "is_late_morning", "is_midday", "is_afternoon",
    "is_evening", "is_late_evening", "is_monday", "is_tuesday", "is_wednesday", "is_thursday",
    "is_friday", "is_sunday",
]
MODEL_INPUTS = NUMERIC_INPUTS + FLAG_INPUTS
PART_OF_DAY_FLAGS = {
    "is_late_night": 1, "is_morning": 3, "is_late_morning": 4, "is_midday": 5,
    "is_afternoon": 6, "is_evening": 7, "is_late_evening": 8,
}
WEEKDAY_FLAGS = {"is_monday": 0, "is_tuesday": 1, "is_wednesday": 2, "is_thursday": 3, "is_friday": 4, "is_sunday": 6}

# Names the reviewed-forecast table uses for the weekly averages.
REVIEWED_NAMES = {f"{s}_weeks_back_moving_avg": f"moving_avg_weeks_back_{s}" for s in (1, 2, 3, 4)}

LABEL = "trip_count"
VECTOR = "features_vec"
RAW = "trip_count_predict_raw"

# Boosting settings: 500 rounds at learning rate 0.05, trees of depth 6
# (at most 64 leaves), 80% of the inputs tried at each split, seed 42.
GBT_PARAMS = dict(maxIter=500, stepSize=0.05, maxDepth=6, featureSubsetStrategy="0.8",
                  maxBins=255, subsamplingRate=1.0, seed=42)
MIN_ROWS_PER_LEAF = 20
WEIGHT = "n_rows"
TEST_FRACTION = 0.2
SPLIT_SEED = 42


def calendar_flags(start: Column) -> dict[str, Column]:
    """The 14 calendar flags (0.0 or 1.0) from a slot start instant."""
    pod = tp.part_of_day(start)
    dow = tp.weekday(start)
    flags = {"is_weekend": dow.isin(5, 6)}
    flags.update({name: pod == code for name, code in PART_OF_DAY_FLAGS.items()})
    flags.update({name: dow == code for name, code in WEEKDAY_FLAGS.items()})
    return {k: v.cast("double") for k, v in flags.items()}


def with_model_inputs(features: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """Add the 24 model inputs as double columns ``in_<name>``.

    ``names`` maps a model input to the column holding it when the table
    uses other names (the reviewed-forecast table does).
    """
    names = names or {}
    cols = {f"in_{n}": F.col(f"`{names.get(n, n)}`").cast("double") for n in NUMERIC_INPUTS}
    cols.update({f"in_{k}": v for k, v in calendar_flags(F.col("prediction_date_time_start")).items()})
    return features.withColumns(cols)


def input_columns() -> list[str]:
    return [f"in_{n}" for n in MODEL_INPUTS]


def model_matrix(features: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """(h3_cell, id_timestamp, features array<double> in model order, label)."""
    df = with_model_inputs(features, names)
    return df.select(
        "h3_cell", "id_timestamp",
        F.array(*[F.col(c) for c in input_columns()]).alias("features"),
        F.col(LABEL).cast("long").alias("label"),
    )


def split_flag(fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED) -> Column:
    """True for the held-out side: a seeded hash of (h3_cell, id_timestamp).

    Unlike ``randomSplit`` it does not depend on partitioning or row order.
    """
    h = F.pmod(F.xxhash64(F.col("h3_cell"), F.col("id_timestamp"), F.lit(seed)), F.lit(1_000_000))
    return (h.cast("double") / 1_000_000.0) < fraction


def train_test_split(features: DataFrame, fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED) -> DataFrame:
    return features.select("h3_cell", "id_timestamp", split_flag(fraction, seed).alias("is_test"))


def fit(train_rows: DataFrame, **overrides) -> PipelineModel:
    """Fit on feature rows (with ``trip_count``); inputs are derived here.

    Quiet cells give the same inputs and label again and again.  Equal rows
    become one row weighted by their number, which trains the same trees.
    """
    df = with_model_inputs(train_rows).select(*input_columns(), F.col(LABEL).cast("double").alias(LABEL))
    df = stored(df.groupBy(*df.columns).agg(F.count(F.lit(1)).cast("double").alias(WEIGHT)), "training_rows")
    n_rows = df.agg(F.sum(WEIGHT)).first()[0] or 1.0
    gbt = GBTRegressor(featuresCol=VECTOR, labelCol=LABEL, predictionCol=RAW, weightCol=WEIGHT,
                       minWeightFractionPerNode=min(MIN_ROWS_PER_LEAF / n_rows, 0.49), **{**GBT_PARAMS, **overrides})
    assembler = VectorAssembler(inputCols=input_columns(), outputCol=VECTOR, handleInvalid="keep")
    flags = [f"in_{n}" for n in FLAG_INPUTS]
    return PipelineModel([assembler, boost(df, [f"in_{n}" for n in NUMERIC_INPUTS], flags, gbt)])


def predict(model: PipelineModel, rows: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """Rows plus trip_count_predict_raw, the model's output for their inputs."""
    keep = rows.columns
    scored = model.transform(with_model_inputs(rows, names))
    return scored.select(*[F.col(f"`{c}`") for c in keep], F.col(RAW))


def evaluate(scored: DataFrame, actual: str = LABEL, predicted: str = RAW, by: tuple[str, ...] = ()) -> DataFrame:
    """n, mae, rmse, r2 (null when all labels are equal), in one row or one for each value of ``by``."""
    a, p = F.col(actual).cast("double"), F.col(predicted).cast("double")
    agg = scored.where(a.isNotNull() & p.isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(a - p)).alias("mae"),
        F.avg((a - p) * (a - p)).alias("mse"),
        F.var_pop(a).alias("var"),
    )
    return agg.select(
        *by, "n", "mae", F.sqrt("mse").alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.col("mse"), F.when(F.col("var") > 0, F.col("var")))).alias("r2"),
    )


def importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """(feature, importance, importance_pct) for the 24 inputs."""
    values = model.stages[-1].featureImportances.toArray().tolist()
    total = sum(values)
    rows = [(n, float(v), (100.0 * v / total) if total > 0 else 0.0) for n, v in zip(MODEL_INPUTS, values)]
    schema = T.StructType([
        T.StructField("feature", T.StringType()),
        T.StructField("importance", T.DoubleType()),
        T.StructField("importance_pct", T.DoubleType()),
    ])
    return spark.createDataFrame(rows, schema)


def top_features(imp: DataFrame, k: int = 20) -> DataFrame:
    """The k inputs with the greatest importance, ties by name, ranked 1..k."""
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return imp.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance",
                      "importance_pct").where(F.col("rank") <= k)


def dated_path(model_root: str, id_date: str) -> str:
    return f"{model_root.rstrip('/')}/model_train_{id_date}_id"


def current_path(model_root: str) -> str:
    return f"{model_root.rstrip('/')}/current"


def save_versions(model: PipelineModel, model_root: str, id_date: str) -> str:
    """Store the model under its training date and as the current model."""
    path = dated_path(model_root, id_date)
    model.write().overwrite().save(path)
    model.write().overwrite().save(current_path(model_root))
    return path


def load_current(model_root: str) -> PipelineModel:
    return PipelineModel.load(current_path(model_root))


def write_record(spark: SparkSession, record: dict, path: str) -> None:
    """Write one JSON record (metrics of a run) as a one-row table."""
    spark.createDataFrame([json.dumps(record)], "string").coalesce(1).write.mode("overwrite").text(path)

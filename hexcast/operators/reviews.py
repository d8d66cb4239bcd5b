"""Reports over reviewed forecasts: accuracy, error, bias, slot navigation
and the per-cell map data (outline, pop-up text, side panel).

Accuracy of a forecast p against the actual a is the proximity score
``1 - |a - p| / max(|a|, |p|, 1)`` (see :func:`timeparts.proximity`); r is p
rounded half to even.  Repeated rows count each time.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexcast.functions import timeparts as tp
from hexcast.functions.h3 import with_h3_boundary

log = logging.getLogger(__name__)


def _a() -> Column:
    return F.col("trip_count")


def _p() -> Column:
    return F.col("trip_count_predict")


def rounded() -> Column:
    return tp.round_half_even(_p())


def acc_raw() -> Column:
    return tp.proximity(_a(), _p())


def acc_round() -> Column:
    return tp.proximity(_a(), rounded())


def read_month(reviewed: DataFrame, month: str) -> DataFrame:
    """All rows of one month (a partition filter when stored by score_month); warns if
    there are none."""
    rows = reviewed.where(F.col("score_month") == month)
    if rows.isEmpty():
        log.warning("no reviewed forecasts for %s", month)
    return rows


def round_predictions(reviewed: DataFrame) -> DataFrame:
    return reviewed.select("h3_cell", "id_timestamp", "trip_count_predict",
                           rounded().alias("trip_count_predict_round"))


def proximity_scores(reviewed: DataFrame) -> DataFrame:
    return reviewed.select("h3_cell", "id_timestamp", acc_raw().alias("trip_count_predict_accuracy"),
                           acc_round().alias("trip_count_predict_round_accuracy"))


def monthly_accuracy(reviewed: DataFrame) -> DataFrame:
    return reviewed.groupBy("score_month").agg(
        F.count(acc_raw()).alias("n_rows"),
        F.avg(acc_raw()).alias("avg_accuracy"),
        F.avg(acc_round()).alias("avg_round_accuracy"),
    )


def slot_accuracy(reviewed: DataFrame) -> DataFrame:
    return reviewed.groupBy("id_timestamp").agg(
        F.max("score_month").alias("score_month"),
        F.count(acc_raw()).alias("n_rows"),
        F.avg(acc_raw()).alias("avg_accuracy"),
        F.avg(acc_round()).alias("avg_round_accuracy"),
    ).select("id_timestamp", "score_month", "n_rows", "avg_accuracy", "avg_round_accuracy")


def list_slots(reviewed: DataFrame) -> DataFrame:
    """Distinct slots per month with their 0-based place and cell count."""
    per_slot = reviewed.groupBy("score_month", "id_timestamp").agg(F.countDistinct("h3_cell").alias("n_cells"))
    w = Window.partitionBy("score_month").orderBy("id_timestamp")
    return per_slot.select("score_month", "id_timestamp", (F.row_number().over(w) - 1).cast("int").alias("position"),
                           "n_cells")


def slot_neighbours(reviewed: DataFrame) -> DataFrame:
    """Previous and next slot within the month; the ends point to themselves."""
    slots = reviewed.select("score_month", "id_timestamp").distinct()
    w = Window.partitionBy("score_month").orderBy("id_timestamp")
    me = F.col("id_timestamp")
    return slots.select("score_month", me,
                        F.coalesce(F.lag(me).over(w), me).alias("previous_id"),
                        F.coalesce(F.lead(me).over(w), me).alias("next_id"))


def slot_view(reviewed: DataFrame, slot: str) -> DataFrame:
    return reviewed.where(F.col("id_timestamp") == slot).select(
        "h3_cell", "id_timestamp", "trip_count", "trip_count_predict",
        rounded().alias("trip_count_predict_round"),
        acc_raw().alias("trip_count_predict_accuracy"),
        acc_round().alias("trip_count_predict_round_accuracy"),
    )


DETAIL_FIELDS = [
    "prediction_date_time_start", "prediction_date_time_end", "trip_count", "trip_count_predict",
    "trip_count_predict_accuracy", "trip_count_predict_round", "trip_count_predict_round_accuracy",
    "trip_count_1_year_back", "prev_1_hour_cnt", "prev_2_hour_cnt", "prev_3_hour_cnt",
    "moving_avg_weeks_back_1", "moving_avg_weeks_back_2", "moving_avg_weeks_back_3",
    "moving_avg_weeks_back_4", "h3_cell_1_week_popularity", "h3_cell_1_month_popularity", "is_weekend",
]
_TIMESTAMP_FIELDS = {"prediction_date_time_start", "prediction_date_time_end"}
_DOUBLE_FIELDS = {
    "trip_count_predict", "trip_count_predict_accuracy", "trip_count_predict_round_accuracy",
    "moving_avg_weeks_back_1", "moving_avg_weeks_back_2", "moving_avg_weeks_back_3",
    "moving_avg_weeks_back_4", "h3_cell_1_week_popularity", "h3_cell_1_month_popularity",
}


def double_text(x: Column) -> Column:
    """Shortest decimal that reads back to the same double, with a point and
    a digit after it and no exponent ('null' for null)."""
    s = x.cast("string")
    mant = F.regexp_extract(s, r"^(-?)(\d)(?:\.(\d+))?E(-?\d+)$", 0)
    sign = F.regexp_extract(s, r"^(-?)\d", 1)
    digits = F.concat(F.regexp_extract(s, r"^-?(\d)", 1), F.regexp_extract(s, r"^-?\d\.?(\d*)E", 1))
    digits = F.regexp_replace(digits, r"0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    exp = F.regexp_extract(s, r"E(-?\d+)$", 1).try_cast("int")
    n = F.length(digits)
    # Value = 0.d1d2...dn * 10^(exp + 1): place the point exp + 1 digits in.
    point = exp + 1
    int_part = F.when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n))) \
        .when(point > 0, F.substring(digits, 1, point)).otherwise(F.lit("0"))
    frac_part = F.when(point >= n, F.lit("0")) \
        .when(point > 0, F.substring(digits, point + 1, 1000)) \
        .otherwise(F.concat(F.repeat(F.lit("0"), -point), digits))
    sci = F.concat(sign, int_part, F.lit("."), frac_part)
    plain = F.when(s.contains("."), s).otherwise(F.concat(s, F.lit(".0")))
    out = F.when(mant != "", sci).otherwise(plain)
    return F.when(x.isNotNull(), out)


def cell_detail(reviewed: DataFrame, slot: str, cell: str) -> DataFrame:
    """Field and value pairs of one cell at one slot (greatest model_version)."""
    rows = reviewed.where((F.col("id_timestamp") == slot) & (F.col("h3_cell") == cell))
    w = Window.partitionBy("h3_cell", "id_timestamp").orderBy(F.desc("model_version"))
    one = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).withColumns({
        "trip_count_predict_round": rounded(),
        "trip_count_predict_accuracy": acc_raw(),
        "trip_count_predict_round_accuracy": acc_round(),
    })

    def text(name: str) -> Column:
        c = F.col(name)
        if name in _TIMESTAMP_FIELDS:
            return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        if name in _DOUBLE_FIELDS:
            return double_text(c.cast("double"))
        return c.cast("string")

    pairs = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("field"), text(n).alias("value"))
        for i, n in enumerate(DETAIL_FIELDS)
    ])
    return one.select(F.inline(pairs)).select(F.col("position").cast("int"), "field", "value")


def known(reviewed: DataFrame) -> DataFrame:
    return reviewed.where(_a().isNotNull() & _p().isNotNull())


def evaluate_predictions(reviewed: DataFrame) -> DataFrame:
    a, p = _a().cast("double"), _p()
    agg = known(reviewed).groupBy("score_month", "model_version").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.abs(a - p)).alias("mae"),
        F.avg((a - p) * (a - p)).alias("mse"),
        F.var_pop(a).alias("var"),
        F.avg(F.abs(a - rounded())).alias("mae_round"),
    )
    return agg.select("score_month", "model_version", "n_rows", "mae", F.sqrt("mse").alias("rmse"),
                      (F.lit(1.0) - F.try_divide(F.col("mse"), F.when(F.col("var") > 0, F.col("var")))).alias("r2"),
                      "mae_round")


def actual_vs_predicted(reviewed: DataFrame) -> DataFrame:
    k = known(reviewed)
    pairs = k.groupBy("trip_count", rounded().alias("predicted_round")).agg(F.count(F.lit(1)).alias("n_rows"))
    bounds = k.agg(F.min("trip_count").alias("min_actual"), F.max("trip_count").alias("max_actual"))
    # One-row side: broadcast to every pair.
    return pairs.crossJoin(F.broadcast(bounds))


def accuracy_by_part_of_day(reviewed: DataFrame) -> DataFrame:
    return known(reviewed).groupBy(
        "score_month", tp.part_of_day(F.col("prediction_date_time_start")).alias("part_of_day")
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(acc_raw()).alias("avg_accuracy"),
        F.avg(F.abs(_a() - _p())).alias("mae"),
        F.avg(_a().cast("double")).alias("mean_actual"),
        F.avg(_p()).alias("mean_predicted"),
    )


def cell_accuracy_by_month(reviewed: DataFrame) -> DataFrame:
    per = known(reviewed).groupBy("score_month", "h3_cell").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(acc_raw()).alias("avg_accuracy"),
        F.avg(F.abs(_a() - _p())).alias("mae"),
        F.sum("trip_count").cast("long").alias("total_actual"),
        F.sum(_p()).alias("total_predicted"),
    )
    w = Window.partitionBy("score_month").orderBy("avg_accuracy")
    return per.withColumn("rank", F.rank().over(w).cast("int"))


def forecast_bias_by_hour(reviewed: DataFrame) -> DataFrame:
    return known(reviewed).groupBy(
        F.hour("prediction_date_time_start").cast("int").alias("hour"), F.col("is_weekend")
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(_p() - _a()).alias("bias"),
        F.avg((_p() < 0).cast("double")).alias("share_negative"),
    )


def duplicate_forecasts(reviewed: DataFrame) -> DataFrame:
    """(cell, slot) pairs reviewed more than once and how far the copies differ."""
    cols = [F.col(f"`{c}`") for c in reviewed.columns]
    return reviewed.groupBy("h3_cell", "id_timestamp").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*cols)).alias("n_distinct_rows"),
        F.count_distinct("model_version").alias("n_models"),
        (F.max(_p()) - F.min(_p())).alias("forecast_spread"),
    ).where(F.col("n_rows") > 1)


def cell_boundaries(reviewed: DataFrame) -> DataFrame:
    """One outline per distinct cell (computed once per cell, not per row)."""
    return with_h3_boundary(reviewed.select("h3_cell").distinct(), "h3_cell")


def boundary_lat_lon(boundaries: DataFrame) -> DataFrame:
    return boundaries.select("h3_cell", F.transform("boundary", lambda p: F.array(p[1], p[0])).alias("boundary_lat_lon"))


def _integer_text(x: Column) -> Column:
    return F.coalesce(x.cast("string"), F.lit("null"))


def two_decimals(x: Column) -> Column:
    """The double with two decimals, correctly rounded from its exact binary
    value (exact ties to even).

    The shortest decimal text of a double rounds the same way as the double
    itself unless it is a three-decimal tie such as 2.675; then the sign of
    ``x * 1000 - 2675`` is found exactly with Dekker's product split, so the
    tie goes to the side the stored binary value lies on.
    """
    s = x.cast("string")
    v = s.try_cast("decimal(38,18)")
    tie = s.rlike(r"^-?\d+\.\d\d5$")
    p = x * 1000.0
    t = F.round(p, 0)
    c = x * 134217729.0
    hi = c - (c - x)
    lo = x - hi
    err = (hi * 1000.0 - p) + lo * 1000.0
    side = (p - t) + err
    half = F.lit(0.005).cast("decimal(38,18)")
    tied = F.when(side > 0, v + half).when(side < 0, v - half).otherwise(F.bround(v, 2))
    out = F.when(tie, tied).otherwise(F.bround(v, 2)).cast("decimal(38,2)").cast("string")
    # A negative forecast keeps its sign when it rounds to zero.
    signed = F.when((x < 0) & ~out.startswith("-"), F.concat(F.lit("-"), out)).otherwise(out)
    return F.coalesce(signed, F.lit("null"))


def cell_labels(reviewed: DataFrame) -> DataFrame:
    text = F.concat(
        F.lit("A: "), _integer_text(_a()), F.lit("\nPr: "), _integer_text(rounded()),
        F.lit(" ("), two_decimals(_p()), F.lit(")"),
    )
    return reviewed.select("h3_cell", "id_timestamp", text.alias("label"))

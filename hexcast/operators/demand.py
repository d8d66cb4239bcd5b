"""Demand counts per cell and time, and the forecasting features built on them.

Plan: count once, then shift.  Counting trips are aggregated to
``(h3_cell, b, n, n_edge)`` where ``b`` is the 10-minute bucket number and
``n_edge`` counts starts exactly on the bucket's opening mark.  Everything
else is derived from these buckets with integer shifts and small explodes,
so the cost follows the number of occupied buckets (at most 144 per cell
and day), not slots times trips:

* one-hour windows sliding by 10 minutes: each bucket feeds the six windows
  that contain it;
* lags, label and year-back count: each window count is sent forward to the
  slots that read it (1, 2, 3 hours later; the slot itself; 12 calendar
  months later);
* weekly samples: the closed hour ``[T - 7k days, T - 7k days + 1 h]`` is the
  six buckets plus the starts exactly on the closing mark, split by UTC date;
* popularity: daily counts spread over the following month.

Every keyed stage includes time in its key, so a busy cell (an airport stand
holding a tenth of all trips) spreads over many partitions instead of one.
"""

from __future__ import annotations

import copy
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexcast.functions import timeparts as tp
from hexcast.session import stored

CELL = "h3_cell"
B = "b"
DAY_OF_BUCKET = 144


def bucket_number(value: dt.datetime) -> int:
    epoch = dt.datetime(1970, 1, 1)
    return int((value - epoch).total_seconds() // tp.SLOT_SECONDS)


def history_ranges(first: dt.datetime, last: dt.datetime) -> list[tuple[dt.datetime, dt.datetime]]:
    """Start ranges a feature build for slots [first, last) reads.

    Recent history (seven weeks of weekly samples, a month of popularity and
    the label hour) plus the same period a year earlier, with a day of slack
    for month-end clamping.
    """
    def back_year(x: dt.datetime) -> dt.datetime:
        y = x.year - 1
        day = x.day
        while True:
            try:
                return x.replace(year=y, day=day)
            except ValueError:
                day -= 1

    return [
        (first - dt.timedelta(days=50), last + dt.timedelta(hours=1)),
        (back_year(first) - dt.timedelta(days=1), back_year(last) + dt.timedelta(days=1, hours=1)),
    ]


def bucket_counts(counting: DataFrame) -> DataFrame:
    """(h3_cell, b, n, n_edge) from counting trips (h3_cell, start)."""
    us = F.unix_micros(F.col("start"))
    return counting.groupBy(CELL, F.floor(us / tp.SLOT_MICROS).cast("long").alias(B)).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(us % tp.SLOT_MICROS == 0, 1).otherwise(0)).cast("long").alias("n_edge"),
    )


def window_counts_b(buckets: DataFrame) -> DataFrame:
    """(h3_cell, s, n): trips in [s, s + 6) buckets, for every s with any."""
    return (
        buckets.select(CELL, B, "n", F.explode(F.sequence(F.lit(0), F.lit(5))).alias("j"))
        .groupBy(CELL, (F.col(B) - F.col("j")).alias("s"))
        .agg(F.sum("n").alias("n"))
    )


def window_counts(buckets: DataFrame) -> DataFrame:
    """Trips per cell in every one-hour window opening at a 10-minute mark."""
    wc = window_counts_b(buckets)
    start = tp.bucket_start(F.col("s"))
    return wc.select(
        CELL,
        start.alias("window_start"),
        (start + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        F.col("n").alias("trip_count"),
    )


def shifted_counts(wc: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(h3_cell, t, kind, n): window counts sent to the slots that read them, with
    the columns named in ``keep``.

    kinds: p1, p2, p3 (the hour ending 1, 2, 3 hours before t), lab (the
    hour starting at t) and yb (the hour starting 12 calendar months before
    t; two slots can share one such hour, 28 and 29 February).
    """
    s = F.col("s")
    start = tp.bucket_start(s)
    y1 = start + F.make_ym_interval(F.lit(1), F.lit(0))
    y2 = y1 + F.expr("INTERVAL 1 DAY")

    def entry(kind: str, t: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), t.cast("long").alias("t"))

    year_entries = [
        F.when(tp.minus_months(y, 12) == start, entry("yb", tp.bucket_of(y))) for y in (y1, y2)
    ]
    arr = F.array(
        entry("p1", s + 6), entry("p2", s + 12), entry("p3", s + 18), entry("lab", s), *year_entries
    )
    return (
        wc.select(CELL, "n", *keep, F.explode(arr).alias("e"))
        .where(F.col("e").isNotNull())
        .select(CELL, F.col("e.t").alias("t"), F.col("e.kind").alias("kind"), "n", *keep)
    )


def weekly_hours(buckets: DataFrame) -> DataFrame:
    """(h3_cell, s, spill, n): trips in the closed hour [s, s + 1 h], per UTC date.

    spill is 1 for the part after midnight when the hour crosses it.
    Zero counts are left out.
    """
    j = F.col("j")
    s = F.col(B) - j
    spill = (F.floor(F.col(B) / DAY_OF_BUCKET) != F.floor(s / DAY_OF_BUCKET)).cast("int")
    return (
        buckets.select(CELL, B, "n", "n_edge", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("j"))
        .select(CELL, s.alias("s"), spill.alias("spill"),
                F.when(j < 6, F.col("n")).otherwise(F.col("n_edge")).alias("c"))
        .groupBy(CELL, "s", "spill")
        .agg(F.sum("c").alias("n"))
        .where(F.col("n") > 0)
    )


def weekly_samples_b(weekly: DataFrame, lo_b: int, hi_b: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """(h3_cell, t, weeks_back, days_ago, sample_day, n) for slots t in [lo_b, hi_b), with
    the columns named in ``keep``."""
    k = F.col("k")
    t = F.col("s") + k * tp.SLOTS_PER_WEEK
    # Only hours that can reach a requested slot are expanded.
    src = weekly.where((F.col("s") >= lo_b - 7 * tp.SLOTS_PER_WEEK) & (F.col("s") < hi_b - tp.SLOTS_PER_WEEK))
    return (
        src.select(CELL, "s", "spill", "n", *keep, F.explode(F.sequence(F.lit(1), F.lit(7))).alias("k"))
        .select(
            CELL,
            t.alias("t"),
            k.cast("int").alias("weeks_back"),
            (k * 7 - F.col("spill")).cast("int").alias("days_ago"),
            (F.floor(F.col("s") / DAY_OF_BUCKET) + F.col("spill")).cast("int").alias("sample_day"),
            "n",
            *keep,
        )
        .where((F.col("t") >= lo_b) & (F.col("t") < hi_b))
    )


def daily_counts(buckets: DataFrame) -> DataFrame:
    """(h3_cell, day, n): trips per cell and UTC date."""
    day = F.date_from_unix_date(F.floor(F.col(B) / DAY_OF_BUCKET).cast("int"))
    return buckets.groupBy(CELL, day.alias("day")).agg(F.sum("n").alias("n"))


def popularity(daily: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Cell popularity for each day D in [first_day, last_day].

    m counts a cell's trips dated in [D - 1 calendar month, D), w those in
    [D - 7 days, D); each is divided by the largest value over all cells for
    that D.  One row per (cell, D) with m > 0.
    """
    o = F.col("o")
    d_target = F.date_add(F.col("day"), o)
    src = daily.where(
        (F.col("day") >= F.lit(first_day - dt.timedelta(days=32))) & (F.col("day") < F.lit(last_day))
    )
    spread = (
        src.select(CELL, "day", "n", F.explode(F.sequence(F.lit(1), F.lit(31))).alias("o"))
        .select(CELL, "day", "n", d_target.alias("D"))
        .where((F.col("D") >= F.lit(first_day)) & (F.col("D") <= F.lit(last_day))
               & (F.col("day") >= F.add_months(F.col("D"), -1)))
    )
    sums = spread.groupBy(CELL, "D").agg(
        F.sum("n").alias("m"),
        F.sum(F.when(F.col("day") >= F.date_sub(F.col("D"), 7), F.col("n")).otherwise(0)).alias("w"),
    )
    # The per-day maxima are one row per day: a small side that the join
    # broadcasts, so the per-cell sums are not shuffled again.
    peaks = sums.groupBy("D").agg(F.max("m").alias("m_max"), F.max("w").alias("w_max"))
    return sums.join(F.broadcast(peaks), "D").select(
        CELL,
        F.col("D").alias("day"),
        (F.col("m") / F.col("m_max")).alias("h3_cell_1_month_popularity"),
        F.coalesce(F.try_divide(F.col("w"), F.col("w_max")), F.lit(0.0)).cast("double")
        .alias("h3_cell_1_week_popularity"),
    )


@dataclass
class SlotRange:
    """Slots [first, last): 10-minute marks, naive UTC datetimes."""

    first: dt.datetime
    last: dt.datetime

    @property
    def lo_b(self) -> int:
        return bucket_number(self.first)

    @property
    def hi_b(self) -> int:
        return bucket_number(self.last)

    @property
    def first_day(self) -> dt.date:
        return self.first.date()

    @property
    def last_day(self) -> dt.date:
        return (self.last - dt.timedelta(microseconds=1)).date()

    @staticmethod
    def days(first_day: dt.date, last_day: dt.date) -> SlotRange:
        """All 144 slots of each day first_day..last_day."""
        return SlotRange(dt.datetime.combine(first_day, dt.time()),
                         dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time()))

    @staticmethod
    def single(at: dt.datetime) -> SlotRange:
        """The one slot containing an instant."""
        floored = at.replace(minute=at.minute - at.minute % 10, second=0, microsecond=0)
        return SlotRange(floored, floored + dt.timedelta(minutes=10))

    @staticmethod
    def numbers(first: int, last: int) -> SlotRange:
        """The slots numbered first to last, both included."""
        epoch = dt.datetime(1970, 1, 1)
        return SlotRange(epoch + dt.timedelta(seconds=first * tp.SLOT_SECONDS), epoch + dt.timedelta(seconds=(last + 1) * tp.SLOT_SECONDS))


class FeatureBuild:
    """The parts of one feature build over counting trips and a slot range."""

    def __init__(self, counting: DataFrame, slots: SlotRange, slot_keys: DataFrame | None = None):
        """``slot_keys`` (a column ``t`` of slot numbers) optionally keeps only
        some slots of the range; it is one row per requested slot, so it is
        broadcast into the per-slot inputs before their aggregate."""
        self.slots = slots
        self.slot_keys = slot_keys
        self.buckets = bucket_counts(counting)
        self.wc = window_counts_b(self.buckets)

    def store_buckets(self) -> None:
        """Count the trips now, and read only their counts from then on."""
        self.buckets = stored(self.buckets, "bucket_counts")
        self.wc = window_counts_b(self.buckets)

    def within(self, slots: SlotRange) -> FeatureBuild:
        """A build for a part of the range, from the same counts."""
        part = copy.copy(self)
        part.slots = slots
        return part

    def _only_requested(self, df: DataFrame) -> DataFrame:
        if self.slot_keys is None:
            return df
        return df.join(F.broadcast(self.slot_keys.select("t").distinct()), "t", "left_semi")

    def shifted(self) -> DataFrame:
        sh = shifted_counts(self.wc)
        sh = sh.where((F.col("t") >= self.slots.lo_b) & (F.col("t") < self.slots.hi_b))
        return self._only_requested(sh)

    def samples(self) -> DataFrame:
        return self._only_requested(weekly_samples_b(weekly_hours(self.buckets), self.slots.lo_b, self.slots.hi_b))

    def popularity(self) -> DataFrame:
        return popularity(daily_counts(self.buckets), self.slots.first_day, self.slots.last_day)

    def slot_table(self) -> DataFrame:
        """One row per (cell, slot) with any lag, label, year-back or weekly input.

        A single aggregate over the union of shifted window counts and weekly
        samples: one shuffle keyed by (cell, slot) for every per-slot feature.
        """
        sh = self.shifted().select(CELL, "t", "kind", "n", F.lit(None).cast("int").alias("days_ago"))
        wk = self.samples().select(CELL, "t", F.lit("w").alias("kind"), "n", "days_ago")
        u = sh.unionByName(wk)
        kind, n, ago = F.col("kind"), F.col("n"), F.col("days_ago")

        def total(k: str) -> Column:
            return F.coalesce(F.sum(F.when(kind == k, n)), F.lit(0)).cast("long")

        def avg_step(s: int) -> Column:
            return F.coalesce(
                F.avg(F.when((kind == "w") & ago.between(7 * s, 7 * (s + 3)), n)), F.lit(0.0)
            ).cast("double")

        return u.groupBy(CELL, "t").agg(
            total("p1").alias("p1"),
            total("p2").alias("p2"),
            total("p3").alias("p3"),
            total("lab").alias("lab"),
            total("yb").alias("yb"),
            *[avg_step(s).alias(f"{s}_weeks_back_moving_avg") for s in (1, 2, 3, 4)],
            F.coalesce(F.max(F.when((kind == "w") & ago.between(7, 49), F.lit(True))), F.lit(False))
            .alias("by_past_weeks"),
        ).withColumn("by_last_hour", F.col("p1") > 0)

    def with_popularity(self, rows: DataFrame) -> DataFrame:
        """Rows with a cell, slot and day, and the cell's popularity where it has any."""
        return rows.join(self.popularity(), [CELL, "day"], "left")

    def features(self, labelled: bool) -> DataFrame:
        """The feature row of every active (cell, slot); with the label if asked."""
        st = self.slot_table().where(F.col("by_last_hour") | F.col("by_past_weeks"))
        st = st.withColumn("day", F.date_from_unix_date(F.floor(F.col("t") / DAY_OF_BUCKET).cast("int")))
        joined = self.with_popularity(st)
        start = tp.bucket_start(F.col("t"))
        cols = [
            CELL,
            tp.slot_id(start).alias("id_timestamp"),
            F.col("p1").alias("prev_1_hour_cnt"),
            F.when(F.col("p1") > 0, F.col("p2")).otherwise(F.lit(0)).cast("long").alias("prev_2_hour_cnt"),
            F.when(F.col("p1") > 0, F.col("p3")).otherwise(F.lit(0)).cast("long").alias("prev_3_hour_cnt"),
            "1_weeks_back_moving_avg", "2_weeks_back_moving_avg",
            "3_weeks_back_moving_avg", "4_weeks_back_moving_avg",
            F.coalesce(F.col("h3_cell_1_week_popularity"), F.lit(0.0)).alias("h3_cell_1_week_popularity"),
            F.coalesce(F.col("h3_cell_1_month_popularity"), F.lit(0.0)).alias("h3_cell_1_month_popularity"),
            F.col("yb").alias("trip_count_1_year_back"),
            start.alias("prediction_date_time_start"),
            (start + F.expr("INTERVAL 1 HOUR")).alias("prediction_date_time_end"),
            tp.is_weekend(start).alias("is_weekend"),
            tp.is_sunday(start).alias("is_sunday"),
            tp.part_of_day(start).alias("part_of_day"),
        ]
        if labelled:
            cols.append(F.col("lab").alias("trip_count"))
        return joined.select(*cols)


FEATURE_COLUMNS = [
    "h3_cell", "id_timestamp", "prev_1_hour_cnt", "prev_2_hour_cnt", "prev_3_hour_cnt",
    "1_weeks_back_moving_avg", "2_weeks_back_moving_avg", "3_weeks_back_moving_avg",
    "4_weeks_back_moving_avg", "h3_cell_1_week_popularity", "h3_cell_1_month_popularity",
    "trip_count_1_year_back", "prediction_date_time_start", "prediction_date_time_end",
    "is_weekend", "is_sunday", "part_of_day",
]

"""Forecasting features from the records that each slot could see.

A forecast made at a slot knows only what had been received, or delivered in monthly files, by
then.  So every count carries two more slot numbers: ``since``, the first slot that sees it, and
``until``, the first that no longer does.  Counts are shifted to the slots that read them as in
``demand``, and kept where the slot lies in between; one plan serves any list of slots.

Most records are there before any slot reads them.  ``since`` is therefore raised to the first
reader at each step, which lets such counts merge again and leaves only late ones apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexcast.functions import timeparts as tp
from hexcast.operators.demand import (
    B, CELL, DAY_OF_BUCKET, FeatureBuild, SlotRange, shifted_counts, weekly_samples_b)

SEEN = ("since", "until")
NEVER = 1 << 40
#: Days back that a weekly sample can have: whole weeks, and one less after midnight.
DAYS_AGO = [d for k in range(1, 8) for d in (7 * k - 1, 7 * k)][1:]


def received_before(received: Column) -> dict[str, Column]:
    """``since`` and ``until`` of records seen by all slots after their arrival."""
    return {"since": tp.bucket_of(received.cast("timestamp")) + 1, "until": F.lit(NEVER)}


def in_files_of(month: Column, months: int = 24) -> dict[str, Column]:
    """``since`` and ``until`` of records in the monthly file ``month`` (YYYY-MM), which slots of
    that month and of the ``months`` after it read."""
    first = F.to_date(F.concat(month, F.lit("-01")))
    slot = lambda day: tp.bucket_of(day.cast("timestamp"))
    return {"since": slot(first), "until": slot(F.add_months(first, months + 1))}


def both(a: dict[str, Column], b: dict[str, Column]) -> dict[str, Column]:
    """Records seen where both conditions hold."""
    return {"since": F.greatest(a["since"], b["since"]), "until": F.least(a["until"], b["until"])}


def seen_buckets(counting: DataFrame) -> DataFrame:
    """(h3_cell, b, since, until, n, n_edge) from counting trips with ``since`` and ``until``."""
    us = F.unix_micros("start")
    b = F.floor(us / tp.SLOT_MICROS).cast("long")
    return counting.groupBy(CELL, b.alias(B), F.greatest("since", b + 1).alias("since"), "until").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(us % tp.SLOT_MICROS == 0).alias("n_edge"))


class SeenBuild(FeatureBuild):
    """The parts of a feature build over ``seen_buckets``, for a range of slots or, with
    ``slot_keys`` (a column ``t``), some of its slots; these are at most 144 a day."""

    def __init__(self, buckets: DataFrame, slots: SlotRange, slot_keys: DataFrame | None = None):
        self.buckets, self.slots, self.slot_keys = buckets, slots, slot_keys

    def _seen(self, rows: DataFrame, always: Column | None = None) -> DataFrame:
        seen = (F.col("t") >= F.col("since")) & (F.col("t") < F.col("until"))
        return self._only_requested(rows.where(seen if always is None else seen | always))

    def shifted(self) -> DataFrame:
        """Labels are what happened, whether it was known at the time or not."""
        s = F.col(B) - F.col("j")
        hours = (self.buckets.withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(5))))
                 .groupBy(CELL, s.alias("s"), F.greatest("since", s + 6).alias("since"), "until").agg(F.sum("n").alias("n")))
        rows = shifted_counts(hours, SEEN).where((F.col("t") >= self.slots.lo_b) & (F.col("t") < self.slots.hi_b))
        return self._seen(rows, F.col("kind") == "lab")

    def samples(self) -> DataFrame:
        j, s = F.col("j"), F.col(B) - F.col("j")
        spill = (F.floor(F.col(B) / DAY_OF_BUCKET) != F.floor(s / DAY_OF_BUCKET)).cast("int")
        hours = (self.buckets.withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(6))))
                 .groupBy(CELL, s.alias("s"), spill.alias("spill"), F.greatest("since", s + tp.SLOTS_PER_WEEK).alias("since"), "until")
                 .agg(F.sum(F.when(j < 6, F.col("n")).otherwise(F.col("n_edge"))).alias("n")).where("n > 0"))
        return self._seen(weekly_samples_b(hours, self.slots.lo_b, self.slots.hi_b, SEEN))

    def slot_table(self) -> DataFrame:
        """As in the parent, but the parts of one count can come with different ``since``."""
        rows = self.shifted().select(CELL, "t", "kind", "n", F.lit(None).cast("int").alias("days_ago")).unionByName(
            self.samples().select(CELL, "t", F.lit("w").alias("kind"), "n", "days_ago"))
        total = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).cast("long")
        sums = rows.groupBy(CELL, "t").agg(
            *[total(F.col("kind") == k).alias(k) for k in ("p1", "p2", "p3", "lab", "yb")],
            *[total(F.col("days_ago") == d).alias(f"ago_{d}") for d in DAYS_AGO])

        def average(step: int) -> Column:
            days = [F.col(f"ago_{d}") for d in DAYS_AGO if 7 * step <= d <= 7 * (step + 3)]
            n = sum(((d > 0).cast("int") for d in days), F.lit(0))
            return F.coalesce(F.try_divide(sum(days, F.lit(0)), n), F.lit(0.0)).cast("double").alias(f"{step}_weeks_back_moving_avg")

        return sums.select(CELL, "t", "p1", "p2", "p3", "lab", "yb", *map(average, (1, 2, 3, 4)),
                           (F.greatest(*[f"ago_{d}" for d in DAYS_AGO]) > 0).alias("by_past_weeks"), (F.col("p1") > 0).alias("by_last_hour"))

    def popularity_steps(self) -> tuple[DataFrame, DataFrame]:
        """How a cell's month and week counts grow over a day as late records come in, and how
        the busiest cell's do: arrays of at most 144 steps (since, m, w)."""
        day = F.floor(F.col(B) / DAY_OF_BUCKET).cast("int")
        daily = self.buckets.groupBy(CELL, day.alias("counted"), F.greatest("since", (day + 1) * DAY_OF_BUCKET).alias("since"), "until").agg(F.sum("n").alias("n"))
        first, date = F.col("reader") * DAY_OF_BUCKET, F.date_from_unix_date("reader")
        last_day = (self.slots.hi_b - 1) // DAY_OF_BUCKET
        spread = (daily.withColumn("reader", F.explode(F.sequence(F.col("counted") + 1, F.col("counted") + 31)))
                  .where(F.col("reader").between(self.slots.lo_b // DAY_OF_BUCKET, last_day) & (F.date_from_unix_date("counted") >= F.add_months(date, -1)))
                  .where((F.col("since") < first + DAY_OF_BUCKET) & (first < F.col("until"))))
        if self.slot_keys is not None:
            days = self.slot_keys.select(F.floor(F.col("t") / DAY_OF_BUCKET).cast("int").alias("reader")).distinct()
            spread = spread.join(F.broadcast(days), "reader", "left_semi")
        grown = spread.groupBy(CELL, "reader", F.greatest("since", first).alias("since")).agg(
            F.sum("n").alias("m"), F.coalesce(F.sum(F.when(F.col("counted") >= F.col("reader") - 7, F.col("n"))), F.lit(0)).alias("w"))
        so_far = Window.partitionBy(CELL, "reader").orderBy("since")
        grown = grown.select(CELL, date.alias("day"), "since", F.sum("m").over(so_far).alias("m"), F.sum("w").over(so_far).alias("w"))
        steps = F.collect_list(F.struct("since", "m", "w"))
        # Counts only grow within a day, so the greatest so far is the busiest cell's.
        peaks = grown.groupBy("day", "since").agg(F.max("m").alias("m"), F.max("w").alias("w"))
        return grown.groupBy(CELL, "day").agg(steps.alias("steps")), peaks.groupBy("day").agg(steps.alias("peaks"))

    def with_popularity(self, rows: DataFrame) -> DataFrame:
        steps, peaks = self.popularity_steps()

        def reached(column: str, count: str) -> Column:
            return F.array_max(F.transform(F.filter(column, lambda x: x["since"] <= F.col("t")), lambda x: x[count]))

        # The busiest cell has one row a day.
        joined = rows.join(steps, [CELL, "day"], "left").join(F.broadcast(peaks), "day", "left")
        return joined.withColumns({f"h3_cell_1_{span}_popularity": F.try_divide(reached("steps", c).cast("double"), reached("peaks", c).cast("double"))
                                   for span, c in (("month", "m"), ("week", "w"))})

"""Features from what each slot could see, against a plain count over every trip for every slot."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from hexcast.operators import seen_demand as seen
from hexcast.operators.demand import SlotRange
from hexcast.plans import jobs

HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)


def shares(trips, first, day):
    counts = Counter(cell for cell, start in trips if first <= start.date() < day)
    return {cell: n / max(counts.values()) for cell, n in counts.items()}


def plain_rows(trips, slot):
    """The features of one slot by cell, from its (cell, start) trips, straight from their definitions."""
    day, out = slot.date(), {}
    month, week = shares(trips, jobs.add_months(day, -1), day), shares(trips, day - 7 * DAY, day)
    year = dt.datetime.combine(jobs.add_months(day, -12), slot.time())
    for cell in {c for c, _ in trips}:
        starts = [s for c, s in trips if c == cell]
        hour = lambda lo: sum(lo <= s < lo + HOUR for s in starts)
        samples = Counter((day - s.date()).days for s in starts for k in range(1, 8) if slot - 7 * k * DAY <= s <= slot - 7 * k * DAY + HOUR)
        last = [hour(slot - k * HOUR) for k in (1, 2, 3)]
        if not last[0] and not any(7 <= ago <= 49 for ago in samples):
            continue
        steps = [[n for ago, n in samples.items() if 7 * s <= ago <= 7 * (s + 3)] for s in (1, 2, 3, 4)]
        out[cell] = (*(last if last[0] else (0, 0, 0)), *(sum(n) / len(n) if n else 0.0 for n in steps), week.get(cell, 0.0), month.get(cell, 0.0), hour(year))
    return out


def features(row):
    return (*(row[f"prev_{k}_hour_cnt"] for k in (1, 2, 3)), *(row[f"{s}_weeks_back_moving_avg"] for s in (1, 2, 3, 4)),
            row["h3_cell_1_week_popularity"], row["h3_cell_1_month_popularity"], row["trip_count_1_year_back"])


def close(a, b):
    return a.keys() == b.keys() and all(abs(x - y) < 1e-9 for k in a for x, y in zip(a[k], b[k]))


def late_log(days=430, n=1500, seed=11):
    """A made-up log: trips near midnight of some weekdays, received long before to long after their start."""
    r, first, out = random.Random(seed), dt.datetime(2024, 3, 1), []
    for _ in range(n):
        back = r.choice([r.randrange(60), r.randrange(60), 365 + r.randrange(5)])
        start = dt.datetime(2025, 5, 2) - back * DAY + dt.timedelta(minutes=10 * r.randrange(-12, 13), seconds=r.choice([0, 0, 59]))
        received = start + r.choice([-2 * DAY, -HOUR, dt.timedelta(0), dt.timedelta(minutes=5), 3 * HOUR, 2 * DAY, 20 * DAY]) + dt.timedelta(minutes=r.randrange(90))
        out.append((r.choice("aab") if r.random() < 0.9 else "c", start, received))
    return [t for t in out if t[1] >= first]


def test_features_know_only_what_was_received(spark):
    log = late_log()
    rows = spark.createDataFrame(log, "h3_cell string, start timestamp_ntz, received timestamp_ntz").withColumn("start", F.col("start").cast("timestamp"))
    span = SlotRange(dt.datetime(2025, 5, 1, 20), dt.datetime(2025, 5, 2, 5))
    build = seen.SeenBuild(seen.seen_buckets(rows.withColumns(seen.received_before(F.col("received")))), span)
    got = {}
    for row in build.features(labelled=True).collect():
        got.setdefault(row["id_timestamp"], {})[row["h3_cell"]] = (*features(row), row["trip_count"])
    slot, n = span.first, 0
    while slot < span.last:
        want = plain_rows([(c, s) for c, s, r in log if r < slot], slot)
        labels = Counter(c for c, s, _ in log if slot <= s < slot + HOUR)
        assert close(got.get(slot.strftime("%Y_%m_%d_%H_%M_%S"), {}), {c: (*f, labels[c]) for c, f in want.items()}), slot
        slot, n = slot + dt.timedelta(minutes=10), n + len(want)
    assert n > 50


def test_slots_read_their_own_monthly_files(spark):
    log = [(c, s, jobs.month_of((s + r.choice([0, 0, 31]) * DAY).date())) for r in [random.Random(3)] for c, s, _ in late_log()]
    # A file of 25 months before May holds trips of a year ago: only April's slots read it.
    log += [("b", dt.datetime(2024, 4, 30, 23, 40), "2023-04")] * 3 + [("b", dt.datetime(2024, 5, 1, 0, 10), "2023-04")]
    rows = spark.createDataFrame(log, "h3_cell string, start timestamp_ntz, file string").withColumn("start", F.col("start").cast("timestamp"))
    asked = [dt.datetime(2025, 5, 1, 0, 7), dt.datetime(2025, 4, 30, 23, 40), dt.datetime(2025, 5, 1, 0, 1), dt.datetime(2025, 5, 2, 22, 59, 59)]
    slots = jobs.slots_of(spark.createDataFrame([(a,) for a in asked], "at timestamp_ntz"))
    buckets = seen.seen_buckets(rows.withColumns(seen.in_files_of(F.col("file"))))
    got = {}
    for row in seen.SeenBuild(buckets, jobs.slot_bounds(slots), slots.select("t")).features(labelled=False).collect():
        got.setdefault(row["id_timestamp"], {})[row["h3_cell"]] = features(row)
    want = {}
    for slot in {a.replace(minute=a.minute // 10 * 10, second=0) for a in asked}:
        first, last = jobs.month_of(jobs.add_months(slot.date(), -24)), jobs.month_of(slot.date())
        want[slot.strftime("%Y_%m_%d_%H_%M_%S")] = plain_rows([(c, s) for c, s, f in log if first <= f <= last], slot)
    assert got.keys() == want.keys() and len(want) == 3 and all(want.values())
    assert all(close(got[k], want[k]) for k in want)


def trip_rows(spark, log):
    """Trips at one place from (start, received, file)."""
    rows = [(i, f"{s.isoformat()}Z", -6.8, 39.2, f, r) for i, (s, r, f) in enumerate(log)]
    return spark.createDataFrame(rows, "TripId long, SpecifiedStartDate string, LatitudeStart double, LongitudeStart double, FileMonth string, ReceivedAt timestamp_ntz")


def test_training_rows_are_the_same_when_nothing_is_late(spark):
    log = [(s, s - HOUR, jobs.month_of(s.date())) for _, s, _ in late_log(n=300)]
    trips = trip_rows(spark, log)
    assert_same = lambda a, b: a.exceptAll(b).count() + b.exceptAll(a).count() == 0
    assert assert_same(jobs.point_in_time_features(trips, "2025-05-01"), jobs.build_training_features(trips, "2025-05-01"))


def test_a_slot_alone_equals_itself_in_a_list(spark):
    trips = trip_rows(spark, [(s, r, jobs.month_of(s.date())) for _, s, r in late_log(n=400)])
    at = [dt.datetime(2025, 4, 30, 23, 47), dt.datetime(2025, 5, 1, 0, 12)]
    listed = jobs.slot_range_features(trips, spark.createDataFrame([(a,) for a in at], "at timestamp_ntz")).collect()
    alone = [row for a in at for row in jobs.build_scoring_features(trips, a).collect()]
    assert listed and sorted(map(tuple, listed)) == sorted(map(tuple, alone))
    none = spark.createDataFrame([], "at timestamp_ntz")
    assert jobs.slot_range_features(trips, none).count() == 0

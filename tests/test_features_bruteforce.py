"""The feature plan against brute-force range joins over given cells.

Trips come from a deterministic view of the events table that spreads it
over 90 days plus the January before and assigns one of eight cells, so the
features can be checked apart from the grid.
"""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from hexcast.operators.demand import FeatureBuild, SlotRange

TRIPS_VIEW = """
SELECT event_id AS trip_id,
       date_trunc('minute', ts)
         - (CASE event_id % 4 WHEN 0 THEN 0 WHEN 1 THEN 30 WHEN 2 THEN 60 ELSE 365 END)
           * INTERVAL '1' DAY AS ts,
       concat('c', user_id % 8) AS cell
FROM events
"""

# Brute force: every slot of the range against every trip, as plain range conditions.
BRUTE = """
WITH t AS ({view}),
slots AS (SELECT s AS T FROM range(TIMESTAMP '2024-01-26', TIMESTAMP '2024-01-29', INTERVAL 10 MINUTE) r(s)),
cells AS (SELECT DISTINCT cell FROM t),
grid AS (SELECT * FROM slots, cells),
lag AS (
  SELECT g.T, g.cell,
         count(*) FILTER (WHERE t.ts >= g.T - INTERVAL 1 HOUR AND t.ts < g.T) AS p1,
         count(*) FILTER (WHERE t.ts >= g.T - INTERVAL 2 HOUR AND t.ts < g.T - INTERVAL 1 HOUR) AS p2,
         count(*) FILTER (WHERE t.ts >= g.T - INTERVAL 3 HOUR AND t.ts < g.T - INTERVAL 2 HOUR) AS p3,
         count(*) FILTER (WHERE t.ts >= g.T AND t.ts < g.T + INTERVAL 1 HOUR) AS lab,
         count(*) FILTER (WHERE t.ts >= g.T - INTERVAL 12 MONTH AND t.ts < g.T - INTERVAL 12 MONTH + INTERVAL 1 HOUR) AS yb
  FROM grid g LEFT JOIN t ON t.cell = g.cell AND t.ts >= g.T - INTERVAL 13 MONTH AND t.ts < g.T + INTERVAL 1 HOUR
  GROUP BY 1, 2
),
samples AS (
  SELECT g.T, g.cell, CAST(t.ts AS DATE) AS x, count(*) AS n
  FROM grid g JOIN t ON t.cell = g.cell
  JOIN range(1, 8) k(k) ON t.ts >= g.T - k.k * INTERVAL 7 DAY AND t.ts <= g.T - k.k * INTERVAL 7 DAY + INTERVAL 1 HOUR
  GROUP BY 1, 2, 3
),
avgs AS (
  SELECT T, cell,
         coalesce(avg(n) FILTER (WHERE CAST(T AS DATE) - x BETWEEN 7 AND 28), 0) AS a1,
         coalesce(avg(n) FILTER (WHERE CAST(T AS DATE) - x BETWEEN 14 AND 35), 0) AS a2,
         coalesce(avg(n) FILTER (WHERE CAST(T AS DATE) - x BETWEEN 21 AND 42), 0) AS a3,
         coalesce(avg(n) FILTER (WHERE CAST(T AS DATE) - x BETWEEN 28 AND 49), 0) AS a4,
         bool_or(CAST(T AS DATE) - x BETWEEN 7 AND 49) AS wk
  FROM samples GROUP BY 1, 2
)
SELECT l.cell, strftime(l.T, '%Y_%m_%d_%H_%M_%S') AS id_timestamp,
       p1, CASE WHEN p1 > 0 THEN p2 ELSE 0 END AS p2, CASE WHEN p1 > 0 THEN p3 ELSE 0 END AS p3,
       coalesce(a1, 0) AS a1, coalesce(a2, 0) AS a2, coalesce(a3, 0) AS a3, coalesce(a4, 0) AS a4, yb, lab
FROM lag l LEFT JOIN avgs a ON a.T = l.T AND a.cell = l.cell
WHERE l.p1 > 0 OR coalesce(a.wk, false)
"""


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def features(spark, folder):
    spark.read.parquet(f"{folder}/events.parquet").createOrReplaceTempView("events")
    trips = spark.sql(TRIPS_VIEW).select(F.col("cell").alias("h3_cell"), F.col("ts").cast("timestamp").alias("start"))
    slots = SlotRange(dt.datetime(2024, 1, 26), dt.datetime(2024, 1, 29))
    return FeatureBuild(trips, slots).features(labelled=True).collect()


def test_known_counts(features):
    assert len(features) == 3363
    def nz(c):
        return sum(1 for r in features if r[c] != 0)

    assert [nz("prev_1_hour_cnt"), nz("prev_2_hour_cnt"), nz("prev_3_hour_cnt")] == [1247, 476, 498]
    assert [nz(f"{s}_weeks_back_moving_avg") for s in (1, 2, 3, 4)] == [2870, 2919, 2871, 2880]
    assert nz("h3_cell_1_week_popularity") == 3363 and nz("h3_cell_1_month_popularity") == 3363
    assert nz("trip_count_1_year_back") == 1171 and nz("trip_count") == 1222


def test_equals_brute_force(features, folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW events AS SELECT * FROM read_parquet('{folder}/events.parquet')")
    brute = {(r[0], r[1]): r[2:] for r in con.execute(BRUTE.format(view=TRIPS_VIEW)).fetchall()}
    got = {(r.h3_cell, r.id_timestamp): (r.prev_1_hour_cnt, r.prev_2_hour_cnt, r.prev_3_hour_cnt,
                                         r["1_weeks_back_moving_avg"], r["2_weeks_back_moving_avg"],
                                         r["3_weeks_back_moving_avg"], r["4_weeks_back_moving_avg"],
                                         r.trip_count_1_year_back, r.trip_count) for r in features}
    assert set(got) == set(brute)
    for k, v in got.items():
        b = brute[k]
        assert v[:3] == tuple(b[:3]) and v[7:] == tuple(b[7:]), k
        assert all(abs(x - y) < 1e-9 for x, y in zip(v[3:7], b[3:7])), k

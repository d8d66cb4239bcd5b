"""Plain SQL statements of what some queries return, over the same tables.

Each statement restates a query independently, in DuckDB's dialect, over
tables registered under their names (``trips``, ``trip_files``,
``run_requests``, ``scored_slots``).  Tests compare the Spark queries with
them.  Queries that need H3 cell ids have no statement here: DuckDB has no
H3 functions, and those queries are checked against hand-worked cases and
brute-force restatements over given cells instead.
"""

# Parsed start of every trip: status and UTC instant (see timeparts.parse_start).
PARSED_TRIPS = r"""
parsed_raw AS (
  SELECT *,
         regexp_replace(SpecifiedStartDate, '^\s+|\s+$', '', 'g') AS t_txt
  FROM trips
),
parsed_parts AS (
  SELECT *,
         regexp_matches(t_txt, '^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.(\d+))?(Z|[+-]\d{2}:\d{2})?$') AS m,
         regexp_extract(t_txt, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})', 1) AS d_txt,
         regexp_extract(t_txt, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})', 2) AS h_txt,
         regexp_extract(t_txt, '\.(\d+)', 1) AS f_txt,
         regexp_extract(t_txt, '(Z|[+-]\d{2}:\d{2})$', 1) AS o_txt
  FROM parsed_raw
),
parsed AS (
  SELECT *,
         CASE WHEN SpecifiedStartDate IS NULL OR t_txt = '' THEN 'missing'
              WHEN m AND try_strptime(d_txt || ' ' || h_txt, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'ok'
              ELSE 'unparseable' END AS parse_status,
         CASE WHEN SpecifiedStartDate IS NOT NULL AND t_txt <> '' AND m
                   AND try_strptime(d_txt || ' ' || h_txt, '%Y-%m-%d %H:%M:%S') IS NOT NULL
              THEN try_strptime(d_txt || ' ' || h_txt, '%Y-%m-%d %H:%M:%S')
                   + to_microseconds(CAST(CASE WHEN f_txt = '' THEN '0' ELSE rpad(substr(f_txt, 1, 6), 6, '0') END AS BIGINT))
                   - to_seconds(CASE WHEN o_txt IN ('', 'Z') THEN 0
                                     ELSE (CASE WHEN substr(o_txt, 1, 1) = '-' THEN -1 ELSE 1 END)
                                          * (CAST(substr(o_txt, 2, 2) AS BIGINT) * 3600 + CAST(substr(o_txt, 5, 2) AS BIGINT) * 60)
                                END)
         END AS start_date_full
  FROM parsed_parts
)
"""

START_STATUS_PER_TRIP = "WITH " + PARSED_TRIPS + """
SELECT TripId, SpecifiedStartDate, parse_status, start_date_full FROM parsed
"""

LATE_FILED_TRIP_COUNTS = "WITH " + PARSED_TRIPS + """
SELECT FileMonth, strftime(start_date_full, '%Y-%m') AS start_month,
       count(*) AS n_rows, count(DISTINCT TripId) AS n_trip_ids
FROM parsed
WHERE parse_status = 'ok' AND FileMonth <> strftime(start_date_full, '%Y-%m')
GROUP BY 1, 2
"""

ARRIVAL_LATENESS_PER_FILE = "WITH " + PARSED_TRIPS + """,
late AS (
  SELECT FileMonth, epoch_us(ReceivedAt) - epoch_us(start_date_full) AS us FROM parsed WHERE parse_status = 'ok'
)
SELECT FileMonth, count(*) AS n_rows,
       count(*) FILTER (WHERE us < 0) AS n_before_start,
       count(*) FILTER (WHERE us > 3600000000) AS n_late_1h,
       count(*) FILTER (WHERE us > 86400000000) AS n_late_1d,
       CAST(max(floor(us / 1000000.0)) AS BIGINT) AS max_lateness_seconds
FROM late GROUP BY 1
"""

TRIP_VALIDATION_PER_FILE = "WITH " + PARSED_TRIPS + """,
counts AS (
  SELECT FileMonth, count(*) AS n_rows,
         count(*) FILTER (WHERE parse_status = 'missing') AS n_start_missing,
         count(*) FILTER (WHERE parse_status = 'unparseable') AS n_start_unparseable,
         count(*) FILTER (WHERE LatitudeStart IS NULL OR LongitudeStart IS NULL) AS n_position_missing,
         count(*) FILTER (WHERE LatitudeStart IS NOT NULL AND LongitudeStart IS NOT NULL
                          AND (abs(LatitudeStart) > 90 OR abs(LongitudeStart) > 180)) AS n_position_out_of_range,
         count(*) FILTER (WHERE parse_status = 'ok' AND LatitudeStart IS NOT NULL AND LongitudeStart IS NOT NULL
                          AND abs(LatitudeStart) <= 90 AND abs(LongitudeStart) <= 180) AS n_counting,
         count(DISTINCT TripId) AS n_trip_ids
  FROM parsed GROUP BY 1
),
distinct_rows AS (SELECT FileMonth, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM trips) GROUP BY 1)
SELECT c.FileMonth, n_rows, n_start_missing, n_start_unparseable, n_position_missing, n_position_out_of_range,
       n_counting, n_rows - n_distinct AS n_exact_repeats, n_trip_ids
FROM counts c JOIN distinct_rows d USING (FileMonth)
"""

QUARANTINED_TRIPS = "WITH " + PARSED_TRIPS + """,
reasons AS (
  SELECT *, CASE WHEN parse_status = 'missing' THEN 'start_missing'
                 WHEN parse_status = 'unparseable' THEN 'start_unparseable'
                 WHEN LatitudeStart IS NULL OR LongitudeStart IS NULL THEN 'position_missing'
                 WHEN abs(LatitudeStart) > 90 OR abs(LongitudeStart) > 180 THEN 'position_out_of_range'
            END AS reason
  FROM parsed
)
SELECT TripId, FileMonth, ReceivedAt, SpecifiedStartDate, reason FROM reasons WHERE reason IS NOT NULL
"""

REPEATED_TRIP_IDS = """
SELECT TripId, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM trips t2 WHERE t2.TripId = t.TripId)) AS n_distinct_rows,
       count(DISTINCT Status) AS n_statuses, min(ReceivedAt) AS first_received, max(ReceivedAt) AS last_received,
       count(DISTINCT FileMonth) AS n_files
FROM trips t GROUP BY TripId HAVING count(*) > 1
"""

MONTHS_WITHOUT_FILES = """
WITH months AS (
  SELECT strftime(m, '%Y-%m') AS month FROM range(DATE '2024-01-01', DATE '2025-08-01', INTERVAL 1 MONTH) r(m)
)
SELECT month, EXISTS (SELECT 1 FROM trip_files f WHERE f.file_month = month) AS has_file,
       (SELECT count(*) FROM trips t WHERE t.FileMonth = month) AS n_rows
FROM months
"""

REQUEST_SLOTS = """
SELECT request_id, mode, requested_at,
       to_timestamp(floor(epoch_us(requested_at) / 600000000) * 600) AS slot,
       strftime(to_timestamp(floor(epoch_us(requested_at) / 600000000) * 600), '%Y_%m_%d_%H_%M_%S') AS id_timestamp
FROM run_requests
"""

REQUEST_PERIODS = """
WITH d AS (
  SELECT request_id, mode, CAST(requested_at AS DATE) AS id_date,
         CASE WHEN mode = 'train' THEN CAST(requested_at AS DATE) - 1 ELSE CAST(requested_at AS DATE) END AS cutoff
  FROM run_requests
)
SELECT request_id, mode, id_date, cutoff,
       CAST(cutoff - INTERVAL 3 MONTH AS DATE) AS first_slot_day,
       CAST(cutoff - INTERVAL 24 MONTH AS DATE) AS history_start,
       strftime(cutoff - INTERVAL 24 MONTH, '%Y-%m') AS first_file_month,
       strftime(cutoff, '%Y-%m') AS last_file_month,
       CAST(cutoff - CAST(cutoff - INTERVAL 3 MONTH AS DATE) + 1 AS INTEGER) AS n_slot_days
FROM d
"""

# Reviewed forecasts with rounding and both accuracies.
SCORED = """
scored AS (
  SELECT *, CAST(round_even(trip_count_predict, 0) AS BIGINT) AS r,
         1 - abs(trip_count - trip_count_predict)
             / greatest(abs(trip_count), abs(trip_count_predict), 1.0) AS acc,
         1 - abs(trip_count - round_even(trip_count_predict, 0))
             / greatest(abs(trip_count), abs(round_even(trip_count_predict, 0)), 1.0) AS acc_r
  FROM scored_slots
)
"""

ROUNDED_FORECASTS = "WITH " + SCORED + """
SELECT h3_cell, id_timestamp, trip_count_predict, r AS trip_count_predict_round FROM scored
"""

FORECAST_PROXIMITY = "WITH " + SCORED + """
SELECT h3_cell, id_timestamp, acc AS trip_count_predict_accuracy, acc_r AS trip_count_predict_round_accuracy
FROM scored
"""

ACCURACY_PER_MONTH = "WITH " + SCORED + """
SELECT score_month, count(acc) AS n_rows, avg(acc) AS avg_accuracy, avg(acc_r) AS avg_round_accuracy
FROM scored GROUP BY 1
"""

ACCURACY_PER_SLOT = "WITH " + SCORED + """
SELECT id_timestamp, max(score_month) AS score_month, count(acc) AS n_rows,
       avg(acc) AS avg_accuracy, avg(acc_r) AS avg_round_accuracy
FROM scored GROUP BY 1
"""

SLOTS_PER_MONTH = """
SELECT score_month, id_timestamp,
       CAST(row_number() OVER (PARTITION BY score_month ORDER BY id_timestamp) - 1 AS INTEGER) AS position,
       n_cells
FROM (SELECT score_month, id_timestamp, count(DISTINCT h3_cell) AS n_cells FROM scored_slots GROUP BY 1, 2)
"""

NEIGHBOUR_SLOTS = """
SELECT score_month, id_timestamp,
       coalesce(lag(id_timestamp) OVER w, id_timestamp) AS previous_id,
       coalesce(lead(id_timestamp) OVER w, id_timestamp) AS next_id
FROM (SELECT DISTINCT score_month, id_timestamp FROM scored_slots)
WINDOW w AS (PARTITION BY score_month ORDER BY id_timestamp)
"""

ERROR_PER_MONTH_AND_MODEL = "WITH " + SCORED + """
SELECT score_month, model_version, count(*) AS n_rows,
       avg(abs(trip_count - trip_count_predict)) AS mae,
       sqrt(avg((trip_count - trip_count_predict) ^ 2)) AS rmse,
       CASE WHEN var_pop(trip_count) > 0
            THEN 1 - avg((trip_count - trip_count_predict) ^ 2) / var_pop(trip_count) END AS r2,
       avg(abs(trip_count - r)) AS mae_round
FROM scored WHERE trip_count IS NOT NULL AND trip_count_predict IS NOT NULL GROUP BY 1, 2
"""

ACTUAL_AGAINST_ROUNDED = "WITH " + SCORED + """,
k AS (SELECT * FROM scored WHERE trip_count IS NOT NULL AND trip_count_predict IS NOT NULL)
SELECT trip_count, r AS predicted_round, count(*) AS n_rows,
       (SELECT min(trip_count) FROM k) AS min_actual, (SELECT max(trip_count) FROM k) AS max_actual
FROM k GROUP BY 1, 2
"""

ACCURACY_PER_PART_OF_DAY = "WITH " + SCORED + """
SELECT score_month, CAST(floor(hour(prediction_date_time_start) / 3) + 1 AS INTEGER) AS part_of_day,
       count(*) AS n_rows, avg(acc) AS avg_accuracy, avg(abs(trip_count - trip_count_predict)) AS mae,
       avg(trip_count) AS mean_actual, avg(trip_count_predict) AS mean_predicted
FROM scored WHERE trip_count IS NOT NULL AND trip_count_predict IS NOT NULL GROUP BY 1, 2
"""

ACCURACY_PER_CELL_AND_MONTH = "WITH " + SCORED + """,
per AS (
  SELECT score_month, h3_cell, count(*) AS n_rows, avg(acc) AS avg_accuracy,
         avg(abs(trip_count - trip_count_predict)) AS mae, CAST(sum(trip_count) AS BIGINT) AS total_actual,
         sum(trip_count_predict) AS total_predicted
  FROM scored WHERE trip_count IS NOT NULL AND trip_count_predict IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST(rank() OVER (PARTITION BY score_month ORDER BY avg_accuracy) AS INTEGER) AS rank FROM per
"""

BIAS_PER_HOUR = """
SELECT CAST(hour(prediction_date_time_start) AS INTEGER) AS hour, is_weekend, count(*) AS n_rows,
       avg(trip_count_predict - trip_count) AS bias,
       avg(CASE WHEN trip_count_predict < 0 THEN 1.0 ELSE 0.0 END) AS share_negative
FROM scored_slots WHERE trip_count IS NOT NULL AND trip_count_predict IS NOT NULL GROUP BY 1, 2
"""

REPEATED_FORECASTS = """
SELECT h3_cell, id_timestamp, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM scored_slots s2
                              WHERE s2.h3_cell = s.h3_cell AND s2.id_timestamp = s.id_timestamp)) AS n_distinct_rows,
       count(DISTINCT model_version) AS n_models,
       max(trip_count_predict) - min(trip_count_predict) AS forecast_spread
FROM scored_slots s GROUP BY 1, 2 HAVING count(*) > 1
"""

REVIEWED_MONTH_ROWS = """
SELECT h3_cell, id_timestamp, prediction_date_time_start, trip_count, trip_count_predict, model_version, score_month
FROM scored_slots WHERE score_month = '2025-03'
"""

QUERIES: dict[str, str] = {
    "missing_trip_months": MONTHS_WITHOUT_FILES,
    "floor_requests_to_slots": REQUEST_SLOTS,
    "run_periods": REQUEST_PERIODS,
    "round_predictions": ROUNDED_FORECASTS,
    "proximity_scores": FORECAST_PROXIMITY,
    "monthly_accuracy": ACCURACY_PER_MONTH,
    "slot_accuracy": ACCURACY_PER_SLOT,
    "list_slots": SLOTS_PER_MONTH,
    "slot_neighbours": NEIGHBOUR_SLOTS,
    "evaluate_predictions": ERROR_PER_MONTH_AND_MODEL,
    "actual_vs_predicted": ACTUAL_AGAINST_ROUNDED,
    "accuracy_by_part_of_day": ACCURACY_PER_PART_OF_DAY,
    "cell_accuracy_by_month": ACCURACY_PER_CELL_AND_MONTH,
    "forecast_bias_by_hour": BIAS_PER_HOUR,
    "duplicate_forecast_report": REPEATED_FORECASTS,
    "read_scored_month": REVIEWED_MONTH_ROWS,
}

WITH keyed AS (
    SELECT *,
           split_part(file_path, '/', 3) AS series_id,
           regexp_replace(split_part(file_path, '/', 4), '\.csv$', '') AS field_name
    FROM day_sheets
),
kept AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (PARTITION BY file_path, trade_date ORDER BY line_no DESC) = 1
),
kept_slots AS (SELECT series_id, field_name, trade_date, COLUMNS('^slot_') FROM kept),
cells AS (
    SELECT * FROM kept_slots UNPIVOT INCLUDE NULLS (v FOR slot IN (COLUMNS('^slot_')))
),
candidates AS (
    SELECT series_id, field_name, m,
           CAST(trade_date AS TIMESTAMP) + to_minutes(m) AS ts,
           CASE WHEN isnan(v) THEN NULL ELSE v END AS value
    FROM (SELECT *, CAST(substr(slot, 6, 2) AS INTEGER) * 60 + CAST(substr(slot, 8, 2) AS INTEGER) AS m
          FROM cells)
    WHERE m < 1440 OR (v IS NOT NULL AND NOT isnan(v))
),
sheets AS (
    SELECT series_id, field_name, ts, max(value) AS value
    FROM candidates GROUP BY series_id, field_name, ts
),
run AS (
    SELECT * FROM forecasts
    QUALIFY issued_at = max(issued_at) OVER (PARTITION BY series_id, target_date)
),
attached AS (
    SELECT r.series_id, r.target_date, r.ts, r.predicted, s.value AS actual,
           (r.predicted IS NOT NULL AND s.value IS NOT NULL) AS scored
    FROM run r LEFT JOIN (SELECT series_id, ts, value FROM sheets WHERE field_name = 'target_price') s
         USING (series_id, ts)
),
pairs AS (SELECT series_id, target_date, ts, actual AS y, predicted AS p FROM attached WHERE scored),
prep AS (
    SELECT *, lag(y) OVER (PARTITION BY series_id ORDER BY ts) AS py, lag(p) OVER (PARTITION BY series_id ORDER BY ts) AS pp,
           avg(y) OVER (PARTITION BY series_id) + 2 * stddev_pop(y) OVER (PARTITION BY series_id) AS thr
    FROM pairs
)
SELECT series_id, count(DISTINCT target_date) AS n_days,
    count(*) AS n_samples,
    round(avg(abs(y - p)) + 1e-9, 6) AS mae,
    round(sqrt(avg((y - p) * (y - p))) + 1e-9, 6) AS rmse,
    round(100 * avg(CASE WHEN abs(y) > 1e-8 THEN abs((y - p) / (y + 1e-8)) END) + 1e-9, 6) AS mape,
    round(100 * avg(2 * abs(y - p) / (abs(y) + abs(p) + 1e-8)) + 1e-9, 6) AS smape,
    round(CASE WHEN max(y) = min(y) THEN 0.0 ELSE 1 - sum((y - p) * (y - p)) / (count(*) * var_pop(y)) END + 1e-9, 6) AS r2,
    round(100 * avg(CASE WHEN py IS NOT NULL THEN CAST(sign(y - py) = sign(p - pp) AS DOUBLE) END) + 1e-9, 6) AS direction_accuracy,
    round(any_value(thr) + 1e-9, 6) AS spike_threshold,
    round(CASE WHEN count_if(y > thr) = 0 THEN 1.0 ELSE count_if(y > thr AND p > thr) / count_if(y > thr) END + 1e-9, 6) AS spike_capture_rate,
    round(CASE WHEN count_if(p > thr) = 0 THEN 0.0 ELSE count_if(y <= thr AND p > thr) / count_if(p > thr) END + 1e-9, 6) AS spike_false_alarm_rate,
    round(CASE WHEN count_if(y > thr) = 0 THEN 0.0 ELSE count_if(y > thr AND p <= thr) / count_if(y > thr) END + 1e-9, 6) AS spike_miss_rate
FROM prep GROUP BY series_id

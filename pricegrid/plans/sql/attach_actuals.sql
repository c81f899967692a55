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
)
SELECT * FROM attached

-- Long rows of both feeds except the target price, each value clipped to its series and quantity's
-- interquartile fences (quartiles interpolated linearly, factor 3); nulls stay null.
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
floored AS (
    SELECT *, CAST(CAST(ts AS DATE) AS TIMESTAMP)
              + to_minutes(CAST(floor((hour(ts) * 60 + minute(ts)) / 15) * 15 AS INTEGER)) AS slot_ts
    FROM readings
),
actuals_full AS (
    SELECT series_id, market, field_name, slot_ts AS ts,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value, status, received_at
    FROM floored
    QUALIFY row_number() OVER (PARTITION BY series_id, field_name, slot_ts
                               ORDER BY received_at DESC, reading_id DESC) = 1
),
actuals AS (SELECT series_id, field_name, ts, value FROM actuals_full),
long AS (
    SELECT series_id, field_name, ts, value FROM sheets
    UNION ALL
    SELECT series_id, field_name, ts, value FROM actuals
),
fenced AS (
    SELECT l.*, q[1] - 3 * (q[2] - q[1]) AS lo, q[2] + 3 * (q[2] - q[1]) AS hi
    FROM long l
    JOIN (SELECT series_id, field_name, quantile_cont(value, [0.25, 0.75]) AS q
          FROM long WHERE field_name <> 'target_price' GROUP BY series_id, field_name) USING (series_id, field_name)
)
SELECT series_id, field_name, ts,
       CASE WHEN value IS NULL THEN NULL WHEN value < lo THEN lo WHEN value > hi THEN hi ELSE value END AS value
FROM fenced

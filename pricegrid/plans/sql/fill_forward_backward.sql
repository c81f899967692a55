-- Long rows of both feeds on each series and quantity's complete quarter-hour grid,
-- a gap filled with the last known value, a leading gap with the first known value.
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
bounds AS (SELECT series_id, field_name, min(ts) AS lo, max(ts) AS hi FROM long GROUP BY series_id, field_name),
grid AS (
    SELECT series_id, field_name, unnest(generate_series(lo, hi, INTERVAL 15 MINUTE)) AS ts FROM bounds
),
merged AS (
    SELECT g.series_id, g.field_name, g.ts, max(l.value) AS value
    FROM grid g LEFT JOIN long l USING (series_id, field_name, ts)
    GROUP BY g.series_id, g.field_name, g.ts
)
SELECT series_id, field_name, ts,
       coalesce(value,
                last_value(value IGNORE NULLS) OVER (PARTITION BY series_id, field_name ORDER BY ts
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(value IGNORE NULLS) OVER (PARTITION BY series_id, field_name ORDER BY ts
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
       AS value
FROM merged

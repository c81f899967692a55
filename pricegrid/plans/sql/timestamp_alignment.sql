-- Per series and quantity other than the target price: distinct timestamps holding a value in both the
-- quantity and the target, in the target only, and in the quantity only.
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
present AS (SELECT DISTINCT series_id, field_name, ts FROM long WHERE value IS NOT NULL),
target AS (SELECT series_id, ts FROM present WHERE field_name = 'target_price'),
fields AS (SELECT DISTINCT series_id, field_name FROM long WHERE field_name <> 'target_price'),
n_target AS (SELECT series_id, count(*) AS n FROM target GROUP BY series_id),
per_field AS (
    SELECT p.series_id, p.field_name, count(*) AS n_feature, count(t.ts) AS in_both
    FROM present p LEFT JOIN target t USING (series_id, ts)
    WHERE p.field_name <> 'target_price'
    GROUP BY p.series_id, p.field_name
)
SELECT f.series_id, f.field_name,
       coalesce(pf.in_both, 0)::BIGINT AS in_both,
       (coalesce(nt.n, 0) - coalesce(pf.in_both, 0))::BIGINT AS only_target,
       (coalesce(pf.n_feature, 0) - coalesce(pf.in_both, 0))::BIGINT AS only_feature
FROM fields f
LEFT JOIN per_field pf USING (series_id, field_name)
LEFT JOIN n_target nt USING (series_id)

WITH floored AS (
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
actuals AS (SELECT series_id, field_name, ts, value FROM actuals_full)
SELECT reading_id, ts, slot_ts, ts <> slot_ts AS off_grid FROM floored

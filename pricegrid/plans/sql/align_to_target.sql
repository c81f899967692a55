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
long AS (SELECT * FROM sheets UNION ALL SELECT * FROM actuals),
bounds AS (SELECT series_id, min(ts) AS lo, max(ts) AS hi FROM long GROUP BY series_id),
grid AS (SELECT series_id, unnest(generate_series(lo, hi, INTERVAL 15 MINUTE)) AS ts FROM bounds),
wide AS (
    SELECT series_id, ts,
           max(value) FILTER (WHERE field_name = 'target_price') AS target,
           max(value) FILTER (WHERE field_name = 'sys_load_pred') AS sys_load_pred,
           max(value) FILTER (WHERE field_name = 'wind_power_pred') AS wind_power_pred,
           max(value) FILTER (WHERE field_name = 'solar_power_pred') AS solar_power_pred,
           max(value) FILTER (WHERE field_name = 'power_import_plan') AS power_import_plan,
           max(value) FILTER (WHERE field_name = 'coal_gen_plan') AS coal_gen_plan,
           max(value) FILTER (WHERE field_name = 'gas_gen_plan') AS gas_gen_plan,
           max(value) FILTER (WHERE field_name = 'storage_plan') AS storage_plan,
           max(value) FILTER (WHERE field_name = 'reserve_pos') AS reserve_pos,
           max(value) FILTER (WHERE field_name = 'reserve_neg') AS reserve_neg,
           max(value) FILTER (WHERE field_name = 'renewable_capacity') AS renewable_capacity,
           max(value) FILTER (WHERE field_name = 'actual_sys_load') AS actual_sys_load,
           max(value) FILTER (WHERE field_name = 'actual_wind') AS actual_wind,
           max(value) FILTER (WHERE field_name = 'actual_solar') AS actual_solar,
           bool_or(field_name IN ('actual_wind', 'actual_solar')) AS has_ws
    FROM long GROUP BY series_id, ts
),
raw AS (
    SELECT g.series_id, g.ts, w.* EXCLUDE (series_id, ts, has_ws),
           CASE WHEN w.has_ws THEN coalesce(w.actual_wind, 0) + coalesce(w.actual_solar, 0) END
               AS actual_wind_solar
    FROM grid g LEFT JOIN wide w USING (series_id, ts)
),
panel AS (
    SELECT series_id, ts,
           coalesce(last_value(target IGNORE NULLS) OVER run, first_value(target IGNORE NULLS) OVER whole) AS target,
           target IS NOT NULL AS target_observed,
           coalesce(last_value(sys_load_pred IGNORE NULLS) OVER run, first_value(sys_load_pred IGNORE NULLS) OVER whole) AS sys_load_pred,
           coalesce(wind_power_pred, 0.0) AS wind_power_pred,
           coalesce(solar_power_pred, 0.0) AS solar_power_pred,
           coalesce(last_value(power_import_plan IGNORE NULLS) OVER run, first_value(power_import_plan IGNORE NULLS) OVER whole) AS power_import_plan,
           coalesce(last_value(coal_gen_plan IGNORE NULLS) OVER run, first_value(coal_gen_plan IGNORE NULLS) OVER whole) AS coal_gen_plan,
           coalesce(last_value(gas_gen_plan IGNORE NULLS) OVER run, first_value(gas_gen_plan IGNORE NULLS) OVER whole) AS gas_gen_plan,
           coalesce(last_value(storage_plan IGNORE NULLS) OVER run, first_value(storage_plan IGNORE NULLS) OVER whole) AS storage_plan,
           coalesce(last_value(reserve_pos IGNORE NULLS) OVER run, first_value(reserve_pos IGNORE NULLS) OVER whole) AS reserve_pos,
           coalesce(last_value(reserve_neg IGNORE NULLS) OVER run, first_value(reserve_neg IGNORE NULLS) OVER whole) AS reserve_neg,
           coalesce(last_value(renewable_capacity IGNORE NULLS) OVER run, first_value(renewable_capacity IGNORE NULLS) OVER whole) AS renewable_capacity,
           coalesce(last_value(actual_sys_load IGNORE NULLS) OVER run, first_value(actual_sys_load IGNORE NULLS) OVER whole) AS actual_sys_load,
           coalesce(last_value(actual_wind IGNORE NULLS) OVER run, first_value(actual_wind IGNORE NULLS) OVER whole) AS actual_wind,
           coalesce(last_value(actual_solar IGNORE NULLS) OVER run, first_value(actual_solar IGNORE NULLS) OVER whole) AS actual_solar,
           coalesce(last_value(actual_wind_solar IGNORE NULLS) OVER run, first_value(actual_wind_solar IGNORE NULLS) OVER whole) AS actual_wind_solar
    FROM raw
    WINDOW run AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           whole AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT series_id, ts, target FROM panel WHERE target_observed

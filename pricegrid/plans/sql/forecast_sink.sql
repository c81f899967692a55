-- The current run (latest issued_at) of every series and forecast day, one row per slot.
SELECT series_id, target_date, ts, predicted, model_version, issued_at
FROM forecasts
QUALIFY issued_at = max(issued_at) OVER (PARTITION BY series_id, target_date)

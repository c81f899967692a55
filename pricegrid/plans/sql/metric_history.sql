WITH hist AS (
    SELECT * FROM metric_log
    QUALIFY row_number() OVER (PARTITION BY series_id, eval_date ORDER BY recorded_at DESC, record_id DESC) = 1
)
SELECT series_id, eval_date, mape, direction_accuracy, mae, rmse, n_samples, recorded_at FROM hist

WITH hist AS (
    SELECT * FROM metric_log
    QUALIFY row_number() OVER (PARTITION BY series_id, eval_date ORDER BY recorded_at DESC, record_id DESC) = 1
)
SELECT series_id, eval_date,
       list_filter([CASE WHEN mape > 20 THEN 'mape_high' END,
                    CASE WHEN direction_accuracy < 55 THEN 'direction_low' END], lambda x: x IS NOT NULL) AS alerts
FROM hist

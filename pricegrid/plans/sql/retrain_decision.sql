WITH hist AS (
    SELECT * FROM metric_log
    QUALIFY row_number() OVER (PARTITION BY series_id, eval_date ORDER BY recorded_at DESC, record_id DESC) = 1
),
s AS (
    SELECT series_id, eval_date,
           row_number() OVER w AS n,
           count_if(mape > 20) OVER w5 AS mape_hi,
           count_if(direction_accuracy < 55) OVER w5 AS da_lo,
           direction_accuracy < lag(direction_accuracy) OVER w AS fell
    FROM hist
    WINDOW w AS (PARTITION BY series_id ORDER BY eval_date),
           w5 AS (PARTITION BY series_id ORDER BY eval_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
),
f AS (SELECT *, count_if(fell) OVER (PARTITION BY series_id ORDER BY eval_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS falls FROM s),
r AS (
    SELECT series_id, eval_date,
           CASE WHEN n < 5 THEN []::VARCHAR[] ELSE
           list_filter([CASE WHEN mape_hi = 5 THEN 'mape' END,
                        CASE WHEN n >= 6 AND falls = 5 THEN 'direction_falling' END,
                        CASE WHEN da_lo = 5 THEN 'direction_low' END], lambda x: x IS NOT NULL) END AS reasons
    FROM f
)
SELECT series_id, eval_date, len(reasons) > 0 AS retrain, reasons FROM r

WITH msgs AS (
    SELECT any_value(series_id) AS series_id, any_value(field_name) AS field_name,
           any_value(CAST(CAST(ts AS DATE) AS TIMESTAMP)
                     + to_minutes(CAST(floor((hour(ts) * 60 + minute(ts)) / 15) * 15 AS INTEGER))) AS ts,
           any_value(CASE WHEN isnan(value) THEN NULL ELSE value END) AS value
    FROM readings GROUP BY reading_id
),
c AS (SELECT series_id, field_name, count(*) AS rows_, count(DISTINCT ts) AS nd,
       CASE WHEN count(*) = 0 THEN 0 ELSE CAST(date_diff('minute', min(ts), max(ts)) / 15 AS BIGINT) + 1 END AS expected_periods FROM msgs GROUP BY ALL)
SELECT series_id, field_name, expected_periods,
       CASE WHEN rows_ < 2 THEN 0 ELSE expected_periods - rows_ END AS missing_periods,
       expected_periods - nd AS true_gaps
FROM c

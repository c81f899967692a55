-- Per source file of the day sheets: the summary figures, the described column names in table order,
-- and the first three non-empty slot_0000 values in line order with 4 decimals.
WITH described AS (
    SELECT file_path, trade_date AS day_, COLUMNS(* EXCLUDE (sheet_row_id, file_path))::VARCHAR
    FROM day_sheets
), cells AS (
    SELECT file_path, day_, [*COLUMNS(* EXCLUDE (file_path, day_))] AS l
    FROM described
), summary AS (
    SELECT file_path, count(*)::BIGINT AS n_rows, sum(len(l) - list_count(l))::BIGINT AS missing_cells,
           min(day_) AS first_date, max(day_) AS last_date
    FROM cells GROUP BY file_path
), ranked AS (
    SELECT file_path, slot_0000,
           row_number() OVER (PARTITION BY file_path ORDER BY line_no, sheet_row_id) AS r
    FROM day_sheets
    WHERE slot_0000 IS NOT NULL AND NOT isnan(slot_0000)
), samples AS (
    SELECT file_path, string_agg(printf('%.4f', slot_0000), ', ' ORDER BY r) AS sample
    FROM ranked WHERE r <= 3 GROUP BY file_path
), names AS (
    SELECT list(column_name) AS column_names
    FROM (DESCRIBE day_sheets) WHERE column_name NOT IN ('sheet_row_id', 'file_path')
)
SELECT regexp_extract(s.file_path, '^(.*)/[^/]*$', 1) AS folder,
       regexp_extract(s.file_path, '[^/]*$', 0) AS name,
       s.n_rows, s.missing_cells, s.first_date, s.last_date, n.column_names,
       coalesce(p.sample, '') AS sample, NULL::VARCHAR AS error
FROM summary s CROSS JOIN names n LEFT JOIN samples p USING (file_path)

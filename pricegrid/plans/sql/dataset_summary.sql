-- Per source file of the day sheets: lines, described columns, slot columns, null cells, date span.
WITH described AS (
    SELECT file_path, trade_date AS day_, COLUMNS(* EXCLUDE (sheet_row_id, file_path))::VARCHAR
    FROM day_sheets
), cells AS (
    SELECT file_path, day_, [*COLUMNS(* EXCLUDE (file_path, day_))] AS l
    FROM described
)
SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder,
       regexp_extract(file_path, '[^/]*$', 0) AS name,
       count(*)::BIGINT AS n_rows,
       max(len(l))::INT AS n_columns,
       97::INT AS n_numeric,
       sum(len(l) - list_count(l))::BIGINT AS missing_cells,
       min(day_) AS first_date,
       max(day_) AS last_date
FROM cells
GROUP BY file_path

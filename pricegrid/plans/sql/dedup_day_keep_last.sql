SELECT sheet_row_id, file_path, line_no, trade_date, updated_at FROM day_sheets
QUALIFY row_number() OVER (PARTITION BY file_path, trade_date ORDER BY line_no DESC) = 1

SELECT load_id, line_no, reason FROM cells(raw_rows) WHERE kind = 'text' AND reason IS NOT NULL

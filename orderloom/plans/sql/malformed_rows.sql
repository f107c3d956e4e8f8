SELECT load_id, line_no, order_id FROM checked_rows(raw_rows) WHERE reasons LIKE 'malformed_row%'

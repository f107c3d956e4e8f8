SELECT load_id, line_no, reason, text AS bad_value
FROM cells(raw_rows)
WHERE kind = 'integer' AND reason IS NOT NULL

SELECT load_id, batch_id, checked.* EXCLUDE (load_id, line_no, reasons)
FROM checked_rows(raw_rows) AS checked
LEFT JOIN order_loads USING (load_id)
WHERE reasons = ''

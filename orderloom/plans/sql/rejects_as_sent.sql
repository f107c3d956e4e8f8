SELECT sender, file_name, load_id, line_no, reasons,
       order_rows.* EXCLUDE (load_id, line_no, extra_cells)
FROM checked_rows(raw_rows)
JOIN order_rows USING (load_id, line_no)
LEFT JOIN order_loads USING (load_id)
WHERE reasons <> ''

SELECT * FROM checked_rows(raw_rows) JOIN order_loads USING (load_id) WHERE reasons = ''

SELECT * RENAME (load_id AS file_id) FROM file_rows

SELECT checked.*, batch_id
FROM checked_rows(file_rows) AS checked
JOIN file_verdicts ON file_id = load_id

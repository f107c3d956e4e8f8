SELECT batch_id, order_id, reasons
FROM checked_records
WHERE reasons <> '' AND load_id IN (SELECT max(file_id) FROM file_verdicts GROUP BY batch_id)

SELECT batch_id, order_id, reasons
FROM quality_rejects
ANTI JOIN order_loads USING (batch_id)
UNION ALL
SELECT batch_id, order_id, reasons
FROM checked_rows(raw_rows)
JOIN (SELECT batch_id, max(load_id) AS load_id FROM order_loads GROUP BY batch_id) USING (load_id)
WHERE reasons <> ''

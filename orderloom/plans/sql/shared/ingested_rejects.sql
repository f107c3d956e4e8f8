SELECT batch_id, order_id, reasons
FROM quality_rejects
WHERE batch_id NOT IN (SELECT batch_id FROM file_verdicts WHERE status = 'ok')
UNION ALL
SELECT * FROM new_rejects

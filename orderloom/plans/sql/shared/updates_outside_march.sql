SELECT * FROM order_updates
WHERE batch_id NOT IN (
    SELECT batch_id FROM order_updates WHERE date_trunc('month', received_at) = '2026-03-01'
)

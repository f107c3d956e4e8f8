SELECT order_id, void.batch_id AS withdrawn_batch_id,
       CASE WHEN repaired.batch_id IS NULL THEN 'removed' ELSE 'restored' END AS action,
       repaired.batch_id AS restored_batch_id,
       (coalesce(repaired.quantity * repaired.unit_price::DECIMAL(25, 2), 0)
           - void.quantity * void.unit_price::DECIMAL(25, 2))::DECIMAL(38, 2) AS revenue_change
FROM (
    SELECT * FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_id DESC) = 1
) AS void
LEFT JOIN upserted(updates_outside_march) AS repaired USING (order_id)
WHERE void.batch_id NOT IN (SELECT batch_id FROM updates_outside_march)

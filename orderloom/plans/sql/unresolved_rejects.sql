SELECT order_id, count(*) AS reject_rows, count(DISTINCT batch_id) AS batches,
       coalesce(any_value(all_codes), '') AS reasons
FROM quality_rejects
ANTI JOIN fact_orders USING (order_id)
LEFT JOIN (
    SELECT order_id, string_agg(DISTINCT reason, ',' ORDER BY reason) AS all_codes
    FROM coded_rejects
    GROUP BY order_id
) USING (order_id)
WHERE order_id <> ''
GROUP BY order_id

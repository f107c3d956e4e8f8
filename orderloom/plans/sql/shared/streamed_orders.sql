-- The updates on top of the loaded files.
SELECT * FROM merged_orders SEMI JOIN order_updates USING (order_id)
UNION ALL BY NAME
SELECT * FROM ingested_orders ANTI JOIN order_updates USING (order_id)

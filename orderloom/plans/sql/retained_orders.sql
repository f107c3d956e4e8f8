SELECT batch_id, * EXCLUDE (batch_id) FROM fact_orders ANTI JOIN order_updates USING (order_id)

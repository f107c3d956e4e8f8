SELECT * FROM accepted_records
QUALIFY load_id = max(load_id) OVER (PARTITION BY order_id)

SELECT row_number() OVER (PARTITION BY order_id ORDER BY state_no) AS version_no,
       batch_id, order_id, order_date, store_id, product_id, category, quantity, unit_price,
       unit_cost, inventory_on_hand, reorder_level, fulfillment_days
FROM steps(order_updates)
WHERE (state_no = 1 OR content <> content_before)
  AND (load_id IS NULL
       OR load_id <= (SELECT max(load_id) FROM order_updates WHERE received_at < '2026-04-01'))
QUALIFY state_no = max(state_no) OVER (PARTITION BY order_id)

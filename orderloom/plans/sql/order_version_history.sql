SELECT row_number() OVER history AS version_no, load_id AS from_load_id,
       lead(load_id) OVER history AS to_load_id,
       batch_id, order_id, order_date, store_id, product_id, category, quantity, unit_price,
       unit_cost, inventory_on_hand, reorder_level, fulfillment_days
FROM steps(order_updates)
WHERE state_no = 1 OR content <> content_before
WINDOW history AS (PARTITION BY order_id ORDER BY state_no)

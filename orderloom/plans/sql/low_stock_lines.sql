SELECT order_id, order_date, store_id, product_id, inventory_on_hand, reorder_level, stock_gap
FROM measured(fact_orders)
WHERE is_low

SELECT store_id, product_id, order_id, order_date, category, inventory_on_hand, reorder_level
FROM positions(fact_orders)

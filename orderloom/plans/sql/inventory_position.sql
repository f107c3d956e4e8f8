SELECT store_id, product_id, order_id, order_date, category, inventory_on_hand, reorder_level,
       recent_units, stock_gap
FROM positions(fact_orders)

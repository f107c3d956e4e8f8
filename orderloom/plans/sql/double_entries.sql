SELECT order_id, min(order_id) OVER alike AS original_order_id, count(*) OVER alike AS group_size,
       revenue
FROM measured(fact_orders)
WINDOW alike AS (PARTITION BY order_date, store_id, product_id, category, quantity, unit_price,
                              unit_cost, inventory_on_hand, reorder_level, fulfillment_days)
QUALIFY order_id <> original_order_id

-- The stored orders, which have no load id, and each distinct update.
SELECT *,
       (quantity * unit_price::DECIMAL(25, 2))::DECIMAL(38, 2) AS revenue,
       (quantity * (unit_price - unit_cost)::DECIMAL(25, 2))::DECIMAL(38, 2) AS margin,
       (order_date, store_id, product_id, category, quantity, unit_price, unit_cost,
        inventory_on_hand, reorder_level, fulfillment_days) AS content,
       row_number() OVER (PARTITION BY order_id ORDER BY load_id NULLS FIRST) AS state_no
FROM (
    SELECT DISTINCT load_id, batch_id, order_id, order_date, store_id, product_id, category,
           quantity, unit_price, unit_cost, inventory_on_hand, reorder_level, fulfillment_days
    FROM $input
    UNION ALL BY NAME
    SELECT * FROM fact_orders
)

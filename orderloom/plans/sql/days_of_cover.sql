SELECT *, inventory_on_hand::BIGINT * 28 / nullif(period_units, 0) AS cover_days
FROM (
    SELECT store_id, product_id, max(order_date) AS last_order_date,
           last(inventory_on_hand ORDER BY order_date, order_id) AS inventory_on_hand,
           sum(if(order_date >= DATE '2025-12-01', quantity, 0))::BIGINT AS period_units
    FROM fact_orders
    WHERE order_date <= DATE '2025-12-28'
    GROUP BY store_id, product_id
)
